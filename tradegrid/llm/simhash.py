"""SimHash near-duplicate detection, with Golay-code fuzzy hashing for candidate generation.

Only distinct fingerprints are compared, so exact duplicates add no comparison cost. There are no false
negatives: the groups are identical to those of an all-pairs comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tradegrid.llm import arrays
from tradegrid.llm.columns import document_key, map_blocks
from tradegrid.llm.components import connected_components
from tradegrid.llm.golay import SEGMENTS, FuzzyKeys, flip_masks
from tradegrid.operators.joins import salted_join, unique_column_name
from tradegrid.session import fits_broadcast, materialize, staged_briefly

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 64
HASH_SEED = 42


def _hash_shingles(
    words: arrays.Words, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. A text shorter than ``shingle_words`` is a single shingle."""
    data, word_offsets = arrays.to_byte_buffers(words.values)
    joined_words = np.insert(data, word_offsets[1:], ord(" ")).tobytes()
    joined_offsets = word_offsets + np.arange(len(word_offsets))
    widths = np.minimum(np.diff(words.offsets), shingle_words)
    shingle_counts = np.diff(words.offsets) - np.maximum(widths - 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    bounds = zip(
        joined_offsets[starts].tolist(),
        (joined_offsets[starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    hashes = [
        xxhash.xxh64_intdigest(joined_words[start:end], HASH_SEED)
        for start, end in bounds
    ]
    return np.array(hashes, "<u8"), arrays.lengths_to_offsets(shingle_counts)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = arrays.to_byte_buffers(texts)
    hashes, offsets = _hash_shingles(
        arrays.split_words(arrays.ascii_lower(data), offsets), shingle_words
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bit_counts = np.array(
        [rows.sum(axis=0, dtype=np.uint32) for rows in np.split(bits, offsets[1:-1])]
    )
    return pa.array(
        np.packbits(bit_counts > np.diff(offsets)[:, None] // 2).view("<i8")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a long, or zero if the text is null or has no words.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words are split on
    ASCII whitespace, and only A-Z are lowercased.
    """
    batch_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_blocks(text.cast("string"), batch_fn, "long", arrays.MEGABYTE // 2)


def _probe_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Pair each ``fingerprint`` with its smaller verified matches in ``near``, which is null for an oversized bucket."""
    fuzzy_keys = FuzzyKeys(max_distance)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in range(len(SEGMENTS)):
                columns = fuzzy_keys.of(batch["fingerprint"].to_numpy(), segment)
                yield pa.record_batch(list(columns), ["fingerprint", "key", "home"])

    keys = fingerprints.select("fingerprint").mapInArrow(
        generate_keys, "fingerprint long, key long, home boolean"
    )
    # Spark also applies this limit before the shuffle. One extra row is enough to detect an oversized bucket.
    row_num = row_number().over(Window.partitionBy("key").orderBy("fingerprint"))
    bucket_rows = (
        keys.where("home")
        .withColumn("place", row_num)
        .where(col("place") <= max_bucket_size + 1)
    )
    members = when(count("*") <= max_bucket_size, collect_list("fingerprint")).alias(
        "members"
    )
    candidates = salted_join(
        keys,
        bucket_rows.groupBy("key").agg(members),
        ["key"],
        col("fingerprint"),
        "inner",
    )
    # Explode instead of filtering with a lambda: Spark can miss a column referenced inside a lambda and push the
    # predicate to the wrong side of the join.
    probe = col("fingerprint")
    candidate = col("near")
    is_match = (candidate < probe) & (
        bit_count(candidate.bitwiseXOR(probe)) <= max_distance
    )
    return candidates.select(probe, explode_outer("members").alias("near")).where(
        candidate.isNull() | is_match
    )


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges connecting the matching fingerprints of oversized buckets, at a cost linear in their number.

    Any two matching fingerprints share a midpoint within half of ``max_distance`` of each (rounded down for one,
    up for the other). Every fingerprint that generates a midpoint therefore matches any fingerprint within the
    rounded-down radius of that midpoint, and is linked to the smallest of them.
    """
    masks = np.array(flip_masks(64, (max_distance + 1) // 2), np.uint64).view(np.int64)
    midpoints = fingerprints.withColumn("mask", explode(lit(masks))).select(
        col("fingerprint").alias("a"),
        col("fingerprint").bitwiseXOR(col("mask")).alias("midpoint"),
        (bit_count("mask") <= max_distance // 2).alias("close"),
    )
    representative = F.min(when(col("close"), col("a"))).over(
        Window.partitionBy("midpoint")
    )
    return midpoints.select("a", representative.alias("b"))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add a ``root`` to each distinct ``fingerprint``: the smallest fingerprint in its connected component.

    Buckets with up to ``max_bucket_size`` members are verified pairwise and larger ones are linked through
    midpoints, so this setting never affects the result.
    """
    with staged_briefly(
        _probe_buckets(fingerprints, max_distance, max_bucket_size)
    ) as probe_results:
        verified_edges = probe_results.dropna().toDF("a", "b")
        oversized_df = (
            probe_results.where(isnull("near")).select("fingerprint").distinct()
        )
        roots = connected_components(
            verified_edges.unionByName(
                _link_oversized_buckets(oversized_df, max_distance)
            )
        )
    joined_df = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``root`` and minimum ``leader`` for each distinct ``fingerprint``."""
    with staged_briefly(
        fingerprints.groupBy("fingerprint").agg(F.min("leader").alias("leader"))
    ) as distinct_df:
        return materialize(group_fingerprints(distinct_df, max_distance))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, or null if all of its IDs are null. Null and empty texts have fingerprint
    zero and are matched like any other. Long texts are not truncated, so memory use is proportional to text length.
    Duplicate rows are preserved, and empty input produces an empty result.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    representatives = _find_group_representatives(
        fingerprints.withColumnRenamed("doc_id", "leader"), max_distance
    )
    component_ids = representatives.groupBy("root").agg(
        F.min("leader").alias("component_id")
    )
    components = salted_join(
        representatives, component_ids, ["root"], col("fingerprint")
    )
    joined_df = salted_join(fingerprints, components, ["fingerprint"], col("doc_id"))
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``find_near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest ID, with nulls last. Ties between rows with the same ID and text are broken
    arbitrarily. Duplicates are identified using keys only, so no text is shuffled as long as their keys are small
    enough to broadcast.
    """
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", document_key().alias("key")
    )
    fingerprints = docs.select(
        sort_key.alias("leader"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    key_col, keep_col = (
        unique_column_name(name, docs) for name in ("document", "wins")
    )
    with staged_briefly(fingerprints) as fingerprints:
        keys_to_keep = (
            _find_group_representatives(fingerprints, max_distance)
            .groupBy("root")
            .agg(F.min("leader")["key"].alias(key_col))
        )
        key_counts = (
            fingerprints.groupBy(col("leader.key").alias(key_col))
            .count()
            .join(keys_to_keep, key_col, "left")
        )
        duplicate_keys = materialize(
            key_counts.where("root IS NULL OR count > 1").select(
                key_col, isnotnull("root").alias(keep_col)
            )
        )

    keyed_df = docs.withColumn(key_col, document_key())
    keys_to_dedupe = duplicate_keys.where(keep_col)
    if not fits_broadcast(duplicate_keys):
        return (
            keyed_df.dropDuplicates([key_col])
            .join(keys_to_keep.select(key_col), key_col)
            .drop(key_col)
        )
    deduped_df = keyed_df.join(broadcast(duplicate_keys), key_col, "left_anti")
    if not keys_to_dedupe.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast(keys_to_dedupe), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)
