"""Run high-cardinality aggregations, with nearly as many groups as input rows, in tasks of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.session import (
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    small_split_scope,
    materialize,
    tuned,
)
from tradegrid.sources.pruning import list_files


def stage_in_small_splits(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in ``small_split_scope``, with at least two shuffle partitions per split to cap task size."""
    spark = df.sparkSession
    with small_split_scope(spark), eager_shuffle_cleanup(spark):
        input_bytes = list_files(df).agg(F.sum("bytes")).first()[0] or 0
        min_partitions = (
            2 * input_bytes // int(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        )
        with tuned(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    max(get_shuffle_partitions(spark), min_partitions)
                )
            },
        ):
            return materialize(df)
