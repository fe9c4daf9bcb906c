"""Queries that run the operators on full tables with production settings.

Each query takes a Spark session and the input data directory. Where a result, or its model-independent
part, can be expressed in plain SQL, ``sql/<name>.sql`` provides the DuckDB reference query.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tradegrid.llm.chunk_reuse import encode_documents, round_trip_digests
from tradegrid.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tradegrid.llm.main_text import extract_main_text
from tradegrid.llm.minhash import cluster_by_jaccard
from tradegrid.llm.neighbours import find_nearest_neighbours
from tradegrid.llm.packing import chunk_documents, assign_pieces_to_sequences
from tradegrid.llm.pitman_yor import score_documents
from tradegrid.llm.quality import MEASURES, evaluate_document_quality
from tradegrid.llm.simhash import find_near_duplicate_groups
from tradegrid.llm.spelling_variants import group_variants, extract_word_occurrences
from tradegrid.llm.token_alignment import TokenizerPair
from tradegrid.llm.token_links import (
    SCORE_COLUMNS,
    align_corpus,
    groups_digest,
    small_batch_scope,
)
from tradegrid.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tradegrid.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 1024
END_ID = 0
NUM_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
JACCARD_SHINGLE_WORDS = 2

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def expected_sql(name: str) -> str:
    """Load the DuckDB reference query from ``sql/<name>.sql``."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def default_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """Return the path of a production tokenizer under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(num_folds: int, fold: int = 2) -> Column:
    """Return whether a document is in the held-out fold, based on the CRC32 of its ID. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labels of ``docs``, holding out one of four folds."""
    return fit_language_model(docs.where(~is_held_out(4)))


def build_packing_layout(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the packed position of each chunk of ``docs``, with a checksum of its token IDs and any ``extra_cols``."""
    chunks = chunk_documents(docs, default_tokenizer_path(), SEQUENCE_LENGTH, END_ID)
    checksums_df = chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *extra_cols,
    )
    return assign_pieces_to_sequences(checksums_df, SEQUENCE_LENGTH)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a model trained on six of seven folds."""
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out(7))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    digests = round_trip_digests(spark, col("ids"), default_tokenizer_path())
    return encoded_df.withColumn("digests", digests).select(
        "doc_id", "digests.*", "shared_bytes"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures and filter result, using ``source`` as the host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    quality_df = evaluate_document_quality(docs, col("source"), keep_text=False)
    return quality_df.select(
        "doc_id", *MEASURES, "base_failed", "kept", "host_failure_rate"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and per-language spans."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs, train_language_model(docs))
    return predictions_df.select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score", "spans"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk all documents and pack the chunks into training sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours, among all embeddings, of those whose ID is a multiple of ``QUERY_ID_MODULUS``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBOURS
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the corpus to the more common spelling it is a variant of, if any."""
    return group_variants(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across the two tokenizers and score how typical its links are in the corpus."""
    tokenizers = TokenizerPair.load(
        spark, default_tokenizer_path(), default_tokenizer_path(PIECE_MODEL_FILE)
    )
    scored_df, _ = align_corpus(read_table(spark, data_dir, "documents"), tokenizers)
    with small_batch_scope(spark):
        return materialize(
            scored_df.select(
                "doc_id",
                "n_a",
                "n_b",
                *SCORE_COLUMNS,
                groups_digest(tokenizers).alias("groups_sha256"),
            )
        )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-bigram Jaccard similarity (threshold 0.8) and flag the one kept per cluster."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), JACCARD_SHINGLE_WORDS
    )
