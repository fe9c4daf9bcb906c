"""Turn raw documents into packed training sequences: quality filter, language filter, near-deduplication, packing.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. The filtering
stages return their input columns unchanged, even if an operator uses a column with the same name.
Every stage loads each text in full, so memory use is proportional to text length. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tradegrid.llm.language_id import UNDETERMINED, identify_languages
from tradegrid.llm.packing import assemble_sequences
from tradegrid.llm.quality import evaluate_document_quality
from tradegrid.llm.queries import (
    END_ID,
    SEQUENCE_LENGTH,
    train_language_model,
    build_packing_layout,
    read_table,
)
from tradegrid.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from tradegrid.session import (
    eager_shuffle_cleanup,
    release_materialized,
    materialize,
    staging_scope,
    tuned,
)

MIN_LANGUAGE_SCORE = 0.5


def _nest_extra_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``text`` and the required columns, nesting all non-text columns so operators cannot overwrite them."""
    extra_columns = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return docs.select(
        "text", *required_columns, struct(*extra_columns).alias("others")
    )


def _unnest_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules.

    Null and empty texts count as short. Documents with a null source are evaluated individually. Duplicate rows are
    filtered independently, not deduplicated.
    """
    evaluated_df = evaluate_document_quality(
        _nest_extra_columns(docs, "doc_id", "source"), col("source")
    )
    return _unnest_extra_columns(evaluated_df.where("kept"), docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language learned from the labels accounts for at least half of the text.

    Texts that are null, empty or contain no letters are always dropped. If no training document has a label, the
    model has no languages to score against, so all other documents are kept. Duplicate rows are filtered
    independently, not deduplicated.
    """
    model = train_language_model(docs)
    if model.languages == [UNDETERMINED]:
        return docs.where(col("text").rlike(r"\p{L}"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unnest_extra_columns(
        identify_languages(_nest_extra_columns(docs), model).where(is_identified), docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates.

    Null and empty texts form a single group. Null IDs sort last, and only one of a set of identical rows is kept.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its packed ``ids`` and position in a training sequence.

    A null or empty text produces one piece containing only the end token. Duplicate rows are packed separately, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    # Token IDs are staged while their positions are computed. Use zstd because Snappy compresses them poorly.
    with tuned(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        return build_packing_layout(docs, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
            release_materialized(previous_docs)
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Run the pipeline and write one row per training sequence, padded with the end token, to a new directory."""
    with staging_scope():
        assemble_sequences(run(spark, sf_dir), SEQUENCE_LENGTH, END_ID).write.parquet(
            output_dir
        )
