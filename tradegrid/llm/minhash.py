"""Near-duplicate document clustering by Jaccard similarity of shingle sets, using min-max hashing and LSH.

Shingle sets are deduplicated before LSH bucketing, so exact duplicates add no comparisons. Sets that match in any
band are candidates. Only candidate texts are read a second time, and every link is verified on the full sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
)

from tradegrid.llm import arrays
from tradegrid.llm.bucket_linking import (
    MAX_BUCKET_SIZE,
    link_buckets,
    find_shared_buckets,
)
from tradegrid.llm.candidate_sets import CandidateSets
from tradegrid.llm.columns import document_key, map_blocks
from tradegrid.llm.shingle_sets import MinMaxHash, ShingleSets
from tradegrid.operators.joins import salted_join
from tradegrid.session import (
    fits_broadcast,
    eager_shuffle_cleanup,
    release_materialized,
    materialize,
    staged_briefly,
)

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80

_BLOCK_BYTES = arrays.MEGABYTE // 2


def _compute_signatures(width: int, hashing: MinMaxHash, texts: pa.Array) -> pa.Array:
    shingles = ShingleSets(texts, width)
    band_keys = hashing.band_keys(hashing.signatures(shingles.hashes, shingles.offsets))
    bands = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * hashing.bands, band_keys.ravel()
    )
    return pa.StructArray.from_arrays(
        [shingles.digests(), np.diff(shingles.offsets), bands],
        ["digest", "size", "bands"],
    )


def _stage_candidate_texts(
    docs: DataFrame, sets_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Materialize one ``text`` for each ``node`` that shares a bucket with another node."""
    with staged_briefly(
        sets_df.join(members_df, "node", "left_semi").select("document", "node", "size")
    ) as candidates_df:
        texts = docs.select(document_key().alias("document"), "text")
        if fits_broadcast(candidates_df):
            return materialize(
                texts.join(broadcast(candidates_df), "document").dropDuplicates(
                    ["document"]
                )
            )
        return materialize(
            texts.dropDuplicates(["document"]).join(candidates_df, "document")
        )


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    hashing: MinMaxHash = MinMaxHash(),
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their shingles (see ``ShingleSets``) is at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and ``kept`` is true for rows with
    that id. There are no false positives. A true link is missed with probability ``hashing.miss_chance``: by default
    8 in a million at 80% similarity, and 1 in 10^8 at 84%.

    A text that is null, empty or has no words has no shingles and is never linked. Long texts are not truncated;
    memory use is proportional to text length. Duplicate rows are preserved. A row with a null id is marked ``kept``
    only if every id in its component is null. Other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    docs = docs.select("doc_id", col("text").cast("string"))
    schema = "struct<digest: binary, size: long, bands: array<long>>"
    signature = map_blocks(
        col("text"),
        partial(_compute_signatures, shingle_words, hashing),
        schema,
        _BLOCK_BYTES,
    )

    with eager_shuffle_cleanup(docs.sparkSession):
        signatures_df = docs.select(
            "doc_id", document_key().alias("document"), signature.alias("signature")
        )
        signatures_df = materialize(
            signatures_df.select("doc_id", "document", "signature.*")
        )
        agg_exprs = [
            any_value(name).alias(name) for name in ("document", "size", "bands")
        ]
        sets_df = (
            signatures_df.where(col("size") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), *agg_exprs)
        )
        sets_df = materialize(sets_df.withColumn("node", monotonically_increasing_id()))

        members_df = find_shared_buckets(
            sets_df.select(explode("bands").alias("bucket"), "node", "size"),
            min_percent,
        )
        texts = _stage_candidate_texts(docs, sets_df, members_df)
        roots_df = link_buckets(
            members_df,
            CandidateSets(texts, shingle_words, min_percent),
            max_bucket_size,
        )

        set_roots_df = sets_df.join(roots_df, "node", "left").select(
            "digest", "first_id", coalesce("root", "node").alias("root")
        )
        min_ids_df = set_roots_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        components_df = materialize(
            salted_join(set_roots_df, min_ids_df, ["root"], col("digest")).select(
                "digest", "component_id"
            )
        )
        release_materialized(sets_df, members_df, texts)

    clustered_df = salted_join(
        signatures_df.select("doc_id", "digest", "size"),
        components_df,
        ["digest"],
        col("doc_id"),
    )
    component_id = coalesce("component_id", "doc_id")
    return clustered_df.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
