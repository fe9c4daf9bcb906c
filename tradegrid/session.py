"""SparkSession configuration, the shared working directory, and materialization and concurrency helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tradegrid.files import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.tradegrid.broadcastBytes"
BROADCAST_BYTES = 16 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPLIT_SETTING = "spark.tradegrid.splitBytes"
SPLIT_BYTES = 4 << 20

# Performance tuning only: these settings do not affect job results.
TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Feed rows compress to a few bytes each, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "128k",
    # Stores are partitioned by day or period; by default each partition would get its own listing task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Each sort and broadcast allocates a full memory page of up to 64 MB, and dozens run concurrently.
    "spark.buffer.pageSize": "4m",
    # The reports share most of their stages, so reuse cached generated code instead of recompiling it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope = threading.local()
# For each overridden config key: its original value (under ``None``), then each active override in entry order.
_conf_overrides: WeakKeyDictionary[SparkSession, dict[str, dict[object, str]]] = (
    WeakKeyDictionary()
)
_conf_lock = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these feeds. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("tradegrid")
    return builder.config(map={**TUNING_CONF, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It gets a temporary folder, which goes when Spark ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tradegrid-")
        _remove_at_exit(spark, temp_dir)
        sc.setCheckpointDir(temp_dir)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, prefixed with ``purpose``."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)


def _write_bucketed(rows: DataFrame, folder: str, bucket_col: str) -> DataFrame:
    """Write bucketed Parquet. Bucketing needs a catalog table, which is dropped at once; the bucketed files remain."""
    spark = rows.sparkSession
    table_name = f"stage_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows.write.bucketBy(num_buckets, bucket_col).saveAsTable(
        table_name, format="parquet", path=folder
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize(
    rows: DataFrame,
    bucket_by: str | None = None,
    partition_by: str | list[str] | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so that they survive executor loss.

    This truncates lineage like ``checkpoint``, but Parquet also supports column pruning and gives Spark
    an accurate size for choosing a join strategy. Tables materialized with the same ``bucket_by`` column
    join on it without a shuffle; alternatively, ``partition_by`` enables partition pruning. The files
    are deleted by ``release_materialized``, or otherwise on Spark exit.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, "stage")
    if bucket_by is None:
        rows.write.parquet(folder, partitionBy=partition_by)
        materialized_df = spark.read.schema(rows.schema).parquet(folder)
    else:
        materialized_df = _write_bucketed(rows, folder, bucket_by)
    _remove_at_exit(spark, folder)
    _staged_folders[materialized_df] = folder
    if hasattr(_scope, "tables"):
        _scope.tables.append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, folder)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is materialized and its size on disk is within ``spark.tradegrid.broadcastBytes``."""
    if df not in _staged_folders:
        return False
    spark = df.sparkSession
    file_system, hadoop_path = resolve_hadoop_path(spark, _staged_folders[df])
    max_bytes = int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    return file_system.getContentSummary(hadoop_path).getLength() <= max_bytes


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block and release the result on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, release every DataFrame that the current thread materialized within the block."""
    outer_scope, _scope.tables = dict(vars(_scope)), []
    try:
        yield
    finally:
        release_materialized(*vars(_scope).pop("tables"))
        vars(_scope).update(outer_scope)


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session config for the duration of the block. Blocks on different threads may exit in any order."""
    token, applied_keys = object(), []
    try:
        with _conf_lock:
            overrides = _conf_overrides.setdefault(spark, {})
            for key, value in settings.items():
                previous_value = spark.conf.get(key)
                spark.conf.set(key, value)
                overrides.setdefault(key, {None: previous_value})[token] = value
                applied_keys.append(key)
        yield
    finally:
        with _conf_lock:
            for key in applied_keys:
                del overrides[key][token]
                *earlier_values, latest_value = overrides[key].values()
                if not earlier_values:
                    del overrides[key]
                spark.conf.set(key, latest_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until the next garbage collection and accumulate on disk during long jobs.
    """
    return tuned(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def small_split_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, cap input splits at ``spark.tradegrid.splitBytes``, or one row group if that is larger.

    A feed row takes about four bytes in Parquet but well over a hundred in a sort or hash table, so a split of
    Spark's default size expands to gigabytes in memory.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    max_split_bytes = int(spark.conf.get(SPLIT_SETTING, str(SPLIT_BYTES)))
    settings = {
        "spark.sql.files.maxPartitionBytes": str(
            min(sql_conf.filesMaxPartitionBytes(), max_split_bytes)
        ),
        # Keep the open cost low so that small files are still packed into one task.
        "spark.sql.files.openCostInBytes": str(
            min(sql_conf.filesOpenCostInBytes(), max_split_bytes // 32)
        ),
    }
    return tuned(spark, settings)


def batched_listing_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, limit file listing to one task per core instead of one task per path."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return tuned(
        spark,
        {
            conf_key: str(
                min(
                    int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism
                )
            )
        },
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small stages don't leave the cluster idle."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables through ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
