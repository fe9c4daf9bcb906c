"""Compact the small files that incremental loads leave in a fact table, without changing the data.

Compaction is planned from the file listing alone. Each partition's files are sorted and grouped into even bins of
about the target size. One task rewrites each bin as one file, so even a skewed day is spread across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    split,
    substring_index,
    transform,
)

from tradegrid.jobs.daily_loads import ARRIVED_ORDERS
from tradegrid.jobs.landing import LANDED_LINES
from tradegrid.jobs.mailbox_ingest import ORDER_LINES, REPLENISHMENT_LINES
from tradegrid.jobs.resend_merge import ORDER_FACTS
from tradegrid.operators.joins import lookup_join
from tradegrid.session import fits_broadcast, staged_briefly, tuned
from tradegrid.sinks.store import Partition, Store, TableSpec, TableWrite
from tradegrid.sources.pruning import list_files, file_fingerprint

FACT_TABLES = (
    ARRIVED_ORDERS,
    ORDER_FACTS,
    LANDED_LINES,
    ORDER_LINES,
    REPLENISHMENT_LINES,
)
TARGET_FILE_BYTES = 128 << 20
DAYS_PER_BATCH = 124

# A partition counts as compact if its files average this fraction of the target size, so one late-arriving
# file doesn't trigger a rewrite of a large partition.
_MIN_FILE_FILL_RATIO = 0.75


def _list_partition_files(
    store: Store, table: TableSpec, partitions: Sequence[Partition] | None
) -> DataFrame:
    """Return ``list_files`` for the given partitions, with each file's partition values in ``partition``."""
    depth = len(table.partition_by)
    partition_dirs = F.slice(split("path", "/"), -depth - 1, depth)
    partition_values = transform(
        partition_dirs, lambda dir_name: substring_index(dir_name, "=", -1)
    )
    return list_files(store.read(table, partitions)).withColumn(
        "partition", partition_values
    )


def find_fragmented_partitions(
    store: Store,
    table: TableSpec,
    target_bytes: int = TARGET_FILE_BYTES,
    candidates: Sequence[Partition] | None = None,
) -> list[Partition]:
    """Return the partitions that have more files than their total size requires."""
    max_files = ceil(F.sum("bytes") / (target_bytes * _MIN_FILE_FILL_RATIO))
    surplus_df = (
        _list_partition_files(store, table, candidates)
        .groupBy("partition")
        .agg((count("*") - max_files).alias("surplus"))
    )
    return sorted(
        tuple(row.partition) for row in surplus_df.where(col("surplus") > 0).collect()
    )


def _build_merge_plan(files_df: DataFrame, target_bytes: int) -> DataFrame:
    """Map each file's fingerprint (``stamp``) to the zero-based ID of the ``task`` that merges it."""
    window = Window.partitionBy("partition")
    total_bytes = F.sum("bytes").over(window)
    byte_offset = F.sum("bytes").over(window.orderBy("path")) - col("bytes")
    binned_df = files_df.withColumn(
        "runs", least(ceil(total_bytes / target_bytes), count("*").over(window))
    )
    binned_df = binned_df.withColumn(
        "run", floor(byte_offset / total_bytes * col("runs"))
    )
    # This global window is small: one row per table partition in the batch.
    first_task = F.sum("runs").over(
        Window.partitionBy(lit(0)).orderBy("partition")
    ) - col("runs")
    offsets_df = (
        binned_df.select("partition", "runs")
        .distinct()
        .select("partition", first_task.alias("first_task"))
    )
    return binned_df.join(offsets_df, "partition").selectExpr(
        "stamp", "int(first_task + run) AS task"
    )


def _merge_files(
    store: Store, table: TableSpec, partitions: Sequence[Partition], target_bytes: int
) -> None:
    with (
        tuned(store.spark, {"spark.sql.files.maxRecordsPerFile": "0"}),
        staged_briefly(
            _build_merge_plan(
                _list_partition_files(store, table, partitions), target_bytes
            )
        ) as plan_df,
    ):
        df = store.read(table, partitions).select(
            "*", file_fingerprint(), col("_metadata.row_index").alias("place")
        )
        assigned_df = lookup_join(
            df, plan_df, ["stamp"], col("place"), fits_broadcast(plan_df)
        )
        assigned_df = assigned_df.repartitionById(
            plan_df.agg(F.max("task")).first()[0] + 1, "task"
        )
        # Keep each source file's row order to preserve compression and data skipping.
        sorted_df = assigned_df.sortWithinPartitions(
            *table.partition_by[:1], "stamp", "place"
        )
        store.commit(TableWrite(table, sorted_df, replacing=partitions, clustered=True))


def compact_table(
    store: Store,
    table: TableSpec,
    target_bytes: int = TARGET_FILE_BYTES,
    days_per_step: int = DAYS_PER_BATCH,
) -> list[str]:
    """Rewrite the fragmented partitions of ``table`` as files of about ``target_bytes`` and return their days.

    Days are committed atomically in batches of ``days_per_step``, so an interrupted job resumes where it stopped
    when rerun. Already compact partitions and the store's markers are unchanged, and files are never split.
    """
    if target_bytes < 1 or days_per_step < 1:
        raise ValueError("the target size and the days per step must be positive")
    fragmented = find_fragmented_partitions(store, table, target_bytes)
    days = sorted({partition[0] for partition in fragmented})
    for start in range(0, len(days), days_per_step):
        pending = [
            partition
            for partition in fragmented
            if partition[0] in days[start : start + days_per_step]
        ]
        # Tiny files are mostly overhead, so the merged files may be small enough to need another pass.
        while pending:
            _merge_files(store, table, pending, target_bytes)
            pending = find_fragmented_partitions(store, table, target_bytes, pending)
    return days


def compact_store(
    spark: SparkSession, store_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, list[str]]:
    """Compact every fact table of the store in ``store_dir`` and return the rewritten days by table."""
    store = Store(spark, store_dir)
    return {
        table.name: compact_table(store, table, target_bytes)
        for table in FACT_TABLES
        if store.partitions(table)
    }
