"""Count which ids of two tokenizers cover the same text across a corpus of ``align_tokens`` rows.

Every A token is *linked* with every B token in its group. A one-to-one group almost always links an A id to
the B id with the same bytes, which is precomputed in the identity map. These identity links are counted and
looked up by A id alone, in dense vectors sized to A's vocabulary. Only the other links are shuffled as pairs.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    posexplode,
)

from tradegrid.llm import arrays
from tradegrid.llm.token_alignment import (
    ALIGNMENT_COLUMNS,
    TokenizerPair,
    Tokens,
    align_tokens,
)
from tradegrid.session import materialize, staged_briefly, tuned

SCORE_COLUMNS = ("n_groups", "n_links", "n_best", "count_sum")
MAX_BROADCAST_PAIRS = 4_000_000

_SCORE_TYPE = "struct<n_groups: long, n_links: long, n_best: long, count_sum: long>"
_BLOCK_BYTES = arrays.MEGABYTE
_PAIRS_PER_TALLY = 500_000
_DOCUMENTS_PER_LOOKUP = 512


class _Links(NamedTuple):
    """Links in a block: the ``document`` index, ``key`` (an A id or encoded id pair) and ``weight`` (multiplicity)."""

    document: np.ndarray
    key: np.ndarray
    weight: np.ndarray

    def holders(self, documents: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys and their document frequencies, given the number of ``documents`` in the block."""
        composite_keys = np.sort(self.key * documents + self.document)
        keys = composite_keys[arrays.run_offsets(composite_keys)[:-1]] // documents
        runs = arrays.run_offsets(keys)
        return keys[runs[:-1]], np.diff(runs)


class _Counts(NamedTuple):
    """Sorted id pairs, each with its document frequency and whether that is the maximum for its A id."""

    pair: np.ndarray
    documents: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Counts":
        rows = rows.sort_by("pair")
        return cls(*(rows[name].to_numpy() for name in cls._fields))


def small_batch_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small batches and zstd for alignments, which are several times larger than their texts."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * arrays.MEGABYTE),
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return tuned(spark, settings)


def _iter_blocks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    for start, end in arrays.block_bounds(
        np.diff(arrays.to_byte_buffers(columns[0])[1]), _BLOCK_BYTES
    ):
        yield [column[start:end] for column in columns]


def _apply_alignment_udf(
    func: Callable[[list[pa.Array]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the alignments as an Arrow UDF. Spark evaluates all such UDFs for a row in one Python worker."""

    def apply_per_block(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in _iter_blocks(columns)])

    return arrow_udf(apply_per_block, return_type)(*ALIGNMENT_COLUMNS)


def _count_distinct_ids(
    side: Tokens, group_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ids in each selected group, their occurrence counts, and the group offsets."""
    sizes = np.diff(side.groups)[group_indices]
    ids = side.ids[arrays.concat_ranges(side.groups[group_indices], sizes)]
    keys, counts = np.unique(
        np.repeat(group_indices, sizes) << 32 | ids, return_counts=True
    )
    return keys & 0xFFFFFFFF, counts, arrays.run_offsets(keys >> 32)


def _extract_links(
    block: Sequence[pa.Array], identity: np.ndarray, b_size: int
) -> tuple[_Links, _Links]:
    """Return the identity links, keyed by A id, and all other links, keyed by id pair."""
    side_a, side_b = map(Tokens.of, block)
    documents = arrays.parent_indices(side_a.groups.searchsorted(side_a.documents))
    first_a, first_b = (side.ids[side.groups[:-1]] for side in (side_a, side_b))
    is_exact = (np.diff(side_a.groups + side_b.groups) == 2) & (
        identity[first_a] == first_b
    )

    # A repeated syllable can keep the tokenizers misaligned for a long run, so deduplicate ids before pairing them.
    inexact_groups = np.flatnonzero(~is_exact)
    ids_a, counts_a, offsets_a = _count_distinct_ids(side_a, inexact_groups)
    ids_b, counts_b, offsets_b = _count_distinct_ids(side_b, inexact_groups)
    group = arrays.parent_indices(offsets_a)
    fanout = np.diff(offsets_b)[group]
    left = np.repeat(np.arange(len(ids_a)), fanout)
    right = arrays.concat_ranges(offsets_b[group], fanout)
    document = documents[inexact_groups][group][left]
    ids_a = ids_a[left]
    ids_b = ids_b[right]
    weight = counts_a[left] * counts_b[right]

    # Larger groups can also contain identity links. Merge them so a document counts only once for that pair.
    is_identity = identity[ids_a] == ids_b
    parts = (
        (documents[is_exact], document[is_identity]),
        (first_a[is_exact], ids_a[is_identity]),
        (is_exact[is_exact], weight[is_identity]),
    )
    return _Links(*map(np.concatenate, parts)), _Links(
        document[~is_identity],
        (ids_a * b_size + ids_b)[~is_identity],
        weight[~is_identity],
    )


class _LinkCounter:
    """Accumulates a task's document frequencies: a dense vector for identity links and sparse arrays for the rest."""

    def __init__(self, a_size: int):
        self.same = np.zeros(a_size, np.int64)
        self.pairs = self.documents = np.zeros(0, np.int64)

    def add(self, same: _Links, other: _Links, documents: int) -> None:
        ids, doc_counts = same.holders(documents)
        self.same[ids] += doc_counts
        pairs, counts = map(
            np.concatenate, zip((self.pairs, self.documents), other.holders(documents))
        )
        order = pairs.argsort(kind="stable")
        runs = arrays.run_offsets(pairs[order])
        self.pairs, self.documents = pairs[order[runs[:-1]]], arrays.list_sums(
            counts[order], runs
        )

    def as_row(self) -> pa.RecordBatch:
        columns = {"same": self.same, "pair": self.pairs, "documents": self.documents}
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )


def count_links(aligned_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count the ``documents`` (rows) containing each link between an ``a_id`` and a ``b_id``.

    ``best`` flags the highest count for each A id, including ties. ``same_bytes`` flags pairs in the identity map.
    """
    identity, b_size = pair.identity, pair.b_size

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _LinkCounter(len(identity))
        for block in (
            block for batch in batches for block in _iter_blocks(batch.columns)
        ):
            if len(counter.pairs) > _PAIRS_PER_TALLY:
                yield counter.as_row()
                counter = _LinkCounter(len(identity))
            counter.add(*_extract_links(block, identity, b_size), len(block[0]))
        yield counter.as_row()

    mapped_ids = np.flatnonzero(identity >= 0)
    identity_df = aligned_df.sparkSession.createDataFrame(
        pa.table({"a_id": mapped_ids, "b_id": identity[mapped_ids].astype(np.int64)})
    )
    total = F.sum("documents").alias("documents")
    schema = "same array<long>, pair array<long>, documents array<long>"
    with staged_briefly(
        aligned_df.select(*ALIGNMENT_COLUMNS).mapInArrow(count_partition, schema)
    ) as partial_counts_df:
        exploded_df = partial_counts_df.select(
            posexplode("same").alias("a_id", "documents")
        ).where(col("documents") > 0)
        same_df = (
            exploded_df.groupBy("a_id")
            .agg(total)
            .join(identity_df, "a_id")
            .withColumn("same_bytes", lit(True))
        )
        other_df = (
            partial_counts_df.select(inline(arrays_zip("pair", "documents")))
            .groupBy("pair")
            .agg(total)
        )
        other_df = other_df.selectExpr(
            f"pair div {b_size} a_id",
            f"pair % {b_size} b_id",
            "documents",
            "false same_bytes",
        )
        # Each window partition is bounded by B's vocabulary size.
        max_count = F.max("documents").over(Window.partitionBy("a_id"))
        return materialize(
            other_df.unionByName(same_df).withColumn(
                "best", col("documents") == max_count
            )
        )


class _Scorer:
    """Scores blocks of documents. Keeps identity link counts in memory, bounded by A's vocabulary size."""

    def __init__(self, counts: DataFrame, pair: TokenizerPair):
        self._identity = pair.identity
        self._b_size = pair.b_size
        identity_counts = counts.where("same_bytes").toArrow()
        self._documents = np.zeros(len(pair.identity), np.int64)
        self._best = np.zeros(len(pair.identity), bool)
        self._documents[identity_counts["a_id"].to_numpy()] = identity_counts[
            "documents"
        ].to_numpy()
        self._best[identity_counts["a_id"].to_numpy()] = identity_counts[
            "best"
        ].to_numpy()

    def links(self, block: Sequence[pa.Array]) -> tuple[_Links, _Links]:
        return _extract_links(block, self._identity, self._b_size)

    def score(self, counts: _Counts, block: Sequence[pa.Array]) -> pa.StructArray:
        """Compute the ``SCORE_COLUMNS`` for each document, given ``counts`` for all of its non-identity pairs."""
        same, other = self.links(block)
        codes, distinct_keys = arrays.factorize(pa.array(other.key))
        indices = counts.pair.searchsorted(distinct_keys.to_numpy())[codes]
        sums = np.zeros((len(SCORE_COLUMNS), len(block[0])), np.int64)
        side = Tokens.of(block[0])
        sums[0] = np.diff(side.groups.searchsorted(side.documents))
        for links, values in (
            (same, (1, self._best[same.key], self._documents[same.key])),
            (other, (1, counts.best[indices], counts.documents[indices])),
        ):
            for total, value in zip(sums[1:], values):
                np.add.at(total, links.document, links.weight * value)
        return pa.StructArray.from_arrays(list(sums), SCORE_COLUMNS)


def _score_by_join(
    aligned_df: DataFrame, pair_counts_df: DataFrame, scorer: _Scorer
) -> DataFrame:
    """Score documents with a join. Pairs are deduplicated per batch of documents to limit skew from common pairs."""
    batched_df = materialize(
        aligned_df.withColumn(
            "batch", expr(f"monotonically_increasing_id() div {_DOCUMENTS_PER_LOOKUP}")
        )
    )

    def extract_join_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *block, batch_ids in (
            block for rows in batches for block in _iter_blocks(rows.columns)
        ):
            _, other = scorer.links(block)
            join_keys = pa.table(
                {"batch": batch_ids.take(other.document), "pair": other.key}
            )
            yield from join_keys.group_by(
                ["batch", "pair"], use_threads=False
            ).aggregate([]).to_batches()

    def score_batch(rows: pa.Table, batch_counts: pa.Table) -> pa.Table:
        blocks = _iter_blocks(
            [rows[name].combine_chunks() for name in ALIGNMENT_COLUMNS]
        )
        scores = pa.concat_arrays(
            list(map(partial(scorer.score, _Counts.of(batch_counts)), blocks))
        )
        return rows.drop_columns("batch").append_column("scores", scores)

    batch_counts_df = (
        batched_df.select(*ALIGNMENT_COLUMNS, "batch")
        .mapInArrow(extract_join_keys, "batch long, pair long")
        .join(pair_counts_df, "pair")
    )
    schema = aligned_df.withColumn("scores", lit(None).cast(_SCORE_TYPE)).schema
    return (
        batched_df.groupBy("batch")
        .cogroup(batch_counts_df.groupBy("batch"))
        .applyInArrow(score_batch, schema)
    )


def score_links(
    aligned_df: DataFrame,
    counts: DataFrame,
    pair: TokenizerPair,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add ``n_groups``, ``n_links``, ``n_best`` (links flagged ``best``) and ``count_sum`` (summed link counts).

    ``counts`` must be the ``count_links`` output for a corpus that includes these rows. Its non-identity pairs are
    broadcast if there are at most ``max_broadcast_pairs`` and joined otherwise, with the same result.
    """
    scorer = _Scorer(counts, pair)
    pair_key = col("a_id") * pair.b_size + col("b_id")
    pair_counts_df = counts.where(~col("same_bytes")).select(
        pair_key.alias("pair"), "documents", "best"
    )
    if pair_counts_df.count() <= max_broadcast_pairs:
        broadcast_counts = aligned_df.sparkSession.sparkContext.broadcast(
            _Counts.of(pair_counts_df.toArrow())
        )
        scores = _apply_alignment_udf(
            lambda block: scorer.score(broadcast_counts.value, block), _SCORE_TYPE
        )
        scored_df = aligned_df.withColumn("scores", scores)
    else:
        scored_df = _score_by_join(aligned_df, pair_counts_df, scorer)
    return scored_df.select(*aligned_df.columns, "scores.*")


def align_corpus(
    docs_df: DataFrame,
    pair: TokenizerPair,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> tuple[DataFrame, DataFrame]:
    """Align ``docs_df`` (``doc_id``, ``text``) and return its ``score_links`` and ``count_links`` results.

    Texts are encoded once. A text with no tokens (see ``align_tokens``) gets all-zero scores, and duplicate rows
    count as separate documents. On small executors, also evaluate the scores inside ``small_batch_scope``.
    """
    with small_batch_scope(docs_df.sparkSession):
        aligned_df = materialize(align_tokens(docs_df, pair))
        counts_df = count_links(aligned_df, pair)
    return score_links(aligned_df, counts_df, pair, max_broadcast_pairs), counts_df


def _unpack_groups(block: Sequence[pa.Array]) -> pa.Array:
    sides = [Tokens.of(packed) for packed in block]
    ids = [
        pa.ListArray.from_arrays(
            side.groups.astype(np.int32), side.ids.astype(np.int32)
        )
        for side in sides
    ]
    offsets = sides[0].groups.searchsorted(sides[0].documents).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(ids, ["a", "b"])
    )


def token_groups() -> Column:
    """Unpack each row's alignment into an array of groups, each with its ``a`` and ``b`` token ids."""
    return _apply_alignment_udf(
        _unpack_groups, "array<struct<a: array<int>, b: array<int>>>"
    )


def _compute_group_digests(labels: pa.Array, block: Sequence[pa.Array]) -> pa.Array:
    (ids_a, groups_a, offsets_a), (ids_b, groups_b, offsets_b) = map(Tokens.of, block)
    side_lengths = np.diff([groups_a, groups_b]).T.ravel()
    is_a = np.repeat(np.tile([True, False], len(groups_a) - 1), side_lengths)
    label_indices = np.empty(len(is_a), np.int32)
    last_positions = arrays.lengths_to_offsets(side_lengths)[1:] - 1
    label_indices[is_a], label_indices[~is_a] = 3 * ids_a, 3 * ids_b
    label_indices[last_positions[::2]] += 1
    label_indices[last_positions[1::2]] += 2
    text, offsets = arrays.to_byte_buffers(
        arrays.joined(labels.take(label_indices), offsets_a + offsets_b)
    )
    bounds = pairwise(offsets.tolist())
    return pa.array(
        [
            hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else ""
            for start, end in bounds
        ]
    )


def groups_digest(pair: TokenizerPair) -> Column:
    """Return the SHA-256 hex digest of a row's groups formatted as ``a1,a2|b1;a3|b2,b3``; empty if it has no tokens."""
    vocab_size = max(len(pair.identity), pair.b_size)
    labels = pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in ",|;"
        ]
    )
    return _apply_alignment_udf(partial(_compute_group_digests, labels), "string")
