"""Pack tokenised documents into training sequences with shortest-pack-first packing (Krell et al., 2021).

The packing is planned on the histogram of piece lengths, which has at most one entry per possible
length regardless of corpus size. The plan is a short list of patterns, each shared by many
sequences. A piece is assigned to a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tradegrid.llm import arrays
from tradegrid.llm.columns import valid_text
from tradegrid.llm.tokenizer import ID_TYPE, ByteBpe, broadcast_tokenizer, unpack_ids
from tradegrid.session import get_shuffle_partitions, materialize

Pattern = tuple[int, ...]

_BLOCK_BYTES = 6 * arrays.MEGABYTE
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), append ``end_id`` and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the packed ``ids`` of each piece. A null
    or empty text yields one piece containing only the end id. Duplicate rows are chunked independently. Each
    text is encoded whole, so a very long one needs memory proportional to its length.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = None
        for block in arrays.iter_row_blocks(batches, _BLOCK_BYTES):
            bpe = bpe or ByteBpe(*tokenizer.value)
            ids, offsets = unpack_ids(bpe.encode(block["text"]))
            doc_tokens = np.diff(offsets) + 1
            piece_offsets = arrays.lengths_to_offsets(-(-doc_tokens // max_length))
            doc_indices = arrays.parent_indices(piece_offsets)
            starts = (
                np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            ) * max_length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
            pieces = arrays.binary_array(
                np.insert(ids, offsets[1:], end_id), arrays.lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": pieces.cast(pa.binary()),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", valid_text().alias("text")).mapInArrow(
        chunk_batches, schema
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> dict[Pattern, int]:
    """Return the number of sequences for each packing pattern, given a histogram of piece lengths.

    Lengths are placed in descending order, always into the emptiest packs. When those have no room, only
    the minimum number of new packs is opened, so that short pieces of equal length also share sequences.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= max_length:
                used_length, pattern, count = heapq.heappop(packs)
            else:
                used_length = 0
                pattern = ()
                count = -(-remaining // (max_length // length))
            num_placed = min(remaining, count)
            heapq.heappush(
                packs, (used_length + length, (*pattern, length), num_placed)
            )
            if num_placed < count:
                heapq.heappush(packs, (used_length, pattern, count - num_placed))
            remaining -= num_placed
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in packs:
        plan[pattern] += count
    return dict(sorted(plan.items(), reverse=True))


def _build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build one row per pattern and length, with the range of piece ranks assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, count in plan.items():
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            end_rank = next_rank[length] + count * per_sequence
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    first_sequence,
                    offset,
                    per_sequence,
                )
            )
            next_rank[length] = end_rank
            offset += length * per_sequence
        first_sequence += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` as a struct, with its ``length`` and its 0-based ``rank`` within that length.

    Lengths are skewed: full-length pieces alone can be half of all rows. Each length is therefore salted into
    buckets (``share``) smaller than one task, and ranks within a bucket are offset by the earlier buckets' sizes.
    """
    spark = pieces.sparkSession
    bucket_size = sum(histogram.values()) // (4 * get_shuffle_partitions(spark)) + 1
    counts = {
        "length": list(histogram),
        "shares": [-(-count // bucket_size) for count in histogram.values()],
    }
    bucket_counts = spark.createDataFrame(pa.table(counts), "length long, shares long")
    salted = (
        pieces.select(struct("*").alias("piece"), "length")
        .join(broadcast(bucket_counts), "length")
        .withColumn("share", pmod(xxhash64("piece"), "shares"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_count.alias("before"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "share").orderBy("piece")) - 1
    )
    ranked = salted.withColumn("within", rank_in_bucket).join(
        bucket_offsets, ["length", "share"]
    )
    return ranked.select(
        "piece", "length", (col("before") + col("within")).alias("rank")
    )


def assign_pieces_to_sequences(pieces: DataFrame, max_length: int) -> DataFrame:
    """Add the 0-based ``sequence_id`` and the ``offset`` at which each of ``pieces`` is packed.

    Every piece must have a ``length`` from 1 to ``max_length``. Sequences are filled contiguously from
    offset 0. Duplicate pieces each get their own slot, and an empty input gives an empty result. The
    broadcast plan has at most two patterns per length.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, max_length))
    )

    assigned_pieces = (
        _rank_within_length(pieces, histogram)
        .join(broadcast(slots), "length")
        .where((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
    )
    return assigned_pieces.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(
    assigned_pieces: DataFrame, max_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with its packed ``ids`` padded to ``max_length`` and its piece ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = rpad(concatenated_ids, max_length * ID_TYPE.itemsize, padding)
    sequences = assigned_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )
