"""Partitioned Parquet tables with atomic commits.

Overwriting a partition in place deletes the old files before the new ones exist, so a run that
fails midway can lose data. Instead, each run writes to new directories,

    <root>/<table>/load=<run number>-<attempt>/<partition column>=<value>/...

and then commits a manifest, ``<root>/_runs/<run number>.json``, that lists the current ones. Readers use the
latest manifest, so output from a failed run is never visible. Files are immutable, and are deleted only
when a job with a ``RetentionPolicy`` has both written and replaced them.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, substring_index
from pyspark.sql.types import StructType

from tradegrid.files import create_text, last_matching_path, matching_paths, read_text
from tradegrid.functions.periods import month_name
from tradegrid.session import (
    batched_listing_scope,
    new_temp_path,
    eager_shuffle_cleanup,
    map_concurrently,
    small_split_scope,
    staged_briefly,
    staging_scope,
)
from tradegrid.sinks.retention import RetentionPolicy

log = logging.getLogger(__name__)

# A table's partition column values, as strings. Tables are partitioned by date or into a fixed
# number of buckets, so partition lists stay small regardless of row count. When reading or
# replacing partitions, a prefix of the values selects every partition that starts with it.
Partition = tuple[str, ...]
RunMetadata = Mapping[str, int | str]

ROW_GROUP_SETTING = "spark.tradegrid.rowGroupRows"
ROW_GROUP_ROWS = 50_000

# Increment whenever the meaning of a table's directories changes, so that a store never mixes two layouts.
_LAYOUT_VERSION = 4


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, partitioning and sort order.

    Attributes:
        sort_by: Sort order within each file. Sorted files use small row groups, so filters can skip most of them.
        derived: SQL, as ``<expression> AS <name>``, for partition columns that are not part of the schema.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns from ``rows`` by name and cast them to their declared types."""
        schema = StructType.fromDDL(self.columns)
        return rows.select(*schema.names).to(schema)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the derived partition columns to ``rows``."""
        return rows.selectExpr("*", *self.derived) if self.derived else rows

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` and rebalance them by partition. Unlike ``repartition``, this splits skewed partitions."""
        rows = self.conform(rows)
        rebalanced_df = self.locate(rows).hint("rebalance", *self.partition_by)
        return rebalanced_df.select(*rows.columns) if self.derived else rebalanced_df

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions that ``rows`` belong to."""
        return {
            tuple(map(str, row))
            for row in self.locate(rows).select(*self.partition_by).distinct().collect()
        }


@dataclass(frozen=True)
class TableWrite:
    """A write that truncates the partitions in ``replacing``, then appends ``rows`` to their partitions.

    Set ``clustered`` to skip the shuffle when each task's rows already span few partitions, as with
    lines in arrival order or tables partitioned by month. With ``load_by``, each value of that column
    is written as a separate load. ``rows`` may be a callable, which runs concurrently with the run's other
    writes; any data it stages is released afterwards.
    """

    table: TableSpec
    rows: DataFrame | Callable[[], DataFrame]
    replacing: Iterable[Partition] = ()
    clustered: bool = False
    load_by: str | None = None


class Store:
    """The tables under one root directory, as of the latest run. Supports only one writer at a time.

    ``marks`` holds metadata committed atomically with a run's data, such as a stream's last batch ID,
    so that a restarted job can tell exactly what has been processed.
    """

    def __init__(
        self, spark: SparkSession, root: str, retention: RetentionPolicy | None = None
    ):
        self.spark = spark
        self.retention = retention
        self.root = str(root).rstrip("/")
        manifest_path = last_matching_path(spark, f"{self.root}/_runs/*.json")
        manifest = json.loads(read_text(spark, manifest_path)) if manifest_path else {}
        if manifest and manifest.get("layout") != _LAYOUT_VERSION:
            raise ValueError(
                f"{self.root} was written in another layout; rebuild it in a new folder"
            )
        self.run_no: int = manifest.get("run_no", 0)
        self.marks: RunMetadata = manifest.get("marks", {})
        # Table name -> partition directory -> IDs of the loads that contain its rows.
        self._loads: dict[str, dict[str, list[str]]] = manifest.get("loads", {})

    def partitions(
        self, table: TableSpec, after_run: int | None = None
    ) -> set[Partition]:
        """Return all partitions, including empty ones, or only those with rows written after ``after_run``."""
        return {
            tuple(segment.partition("=")[2] for segment in partition_dir.split("/"))
            for partition_dir, load_ids in self._loads.get(table.name, {}).items()
            if after_run is None
            or any(_parse_run_number(load_id) > after_run for load_id in load_ids)
        }

    def folders(
        self, table: TableSpec, partitions: Iterable[Partition] | None = None
    ) -> list[str]:
        """Return the current data directories of the given partitions (default: all)."""
        table_loads = self._loads.get(table.name, {})
        partition_dirs = (
            table_loads if partitions is None else self._covered(table, partitions)
        )
        return [
            f"{self.root}/{table.name}/load={load_id}/{partition_dir}"
            for partition_dir in sorted(partition_dirs)
            for load_id in table_loads.get(partition_dir, ())
        ]

    def read(
        self, table: TableSpec, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the current rows of the given partitions (default: all), with the ``run_no`` that wrote each row."""
        schema = f"{table.columns}, load string"
        paths = self.folders(table, partitions)
        if paths:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{table.name}"
            )
            with batched_listing_scope(self.spark):
                df = reader.parquet(*paths)
        else:
            df = self.spark.createDataFrame([], schema).limit(0)
        run_no = substring_index("load", "-", 1).cast("int").alias("run_no")
        return df.select(*StructType.fromDDL(table.columns).names, run_no)

    def read_months(self, table: TableSpec, months: Collection[str]) -> DataFrame:
        """Read the current rows for the given months from a table partitioned by day or by month."""
        partitions = [
            partition
            for partition in self.partitions(table)
            if month_name(partition[0]) in months
        ]
        return self.read(table, partitions)

    def commit(self, *writes: TableWrite, marks: RunMetadata | None = None) -> None:
        """Execute the writes concurrently and commit them atomically."""
        run_no = self.run_no + 1
        results = map_concurrently(
            self.spark, lambda write: self._save(write, run_no), writes
        )
        loads, replaced = deepcopy(self._loads), []
        for write, written_dirs in zip(writes, results):
            table_loads = loads.setdefault(write.table.name, {})
            for partition_dir in self._covered(write.table, write.replacing):
                replaced.append(
                    (
                        f"{self.root}/{write.table.name}",
                        partition_dir,
                        table_loads.get(partition_dir, []),
                    )
                )
                table_loads[partition_dir] = []
            for load_id, partition_dir in written_dirs:
                table_loads.setdefault(partition_dir, []).append(load_id)
        manifest = {
            "layout": _LAYOUT_VERSION,
            "run_no": run_no,
            "marks": {**self.marks, **(marks or {})},
            "loads": loads,
        }
        # This detects an earlier commit by another writer, but is not a lock against a simultaneous one.
        create_text(self.spark, self._record(run_no), json.dumps(manifest))
        self.run_no, self.marks, self._loads = run_no, manifest["marks"], loads
        partition_counts = {
            write.table.name: len(written_dirs)
            for write, written_dirs in zip(writes, results)
        }
        log.info("%s: run %d wrote partitions %s", self.root, run_no, partition_counts)
        for path, partition_dir, old_ids in replaced if self.retention else ():
            self.retention.note_replaced(
                self.spark,
                path,
                partition_dir,
                [f"{path}/load={load_id}" for load_id in old_ids],
            )

    def swap(
        self,
        table: TableSpec,
        delete_keys_df: DataFrame,
        partitions: Iterable[Partition],
        rows: DataFrame,
        clustered: bool = False,
        recluster: bool = False,
    ) -> TableWrite:
        """Build a write that deletes the rows matching ``delete_keys_df`` and inserts ``rows``.

        All rows to delete must be in ``partitions``. Set ``recluster`` when there are too many keys to broadcast:
        the join then shuffles the existing rows, and every task would otherwise write a file to every partition.
        """
        partitions = set(partitions)
        retained_df = self.read(table, partitions).join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        if recluster:
            return TableWrite(
                table, table.conform(retained_df).union(table.conform(rows)), partitions
            )
        # Retained rows are read partition by partition, so only the new rows need a shuffle.
        rows = table.conform(rows) if clustered else table.cluster(rows)
        return TableWrite(
            table, table.conform(retained_df).union(rows), partitions, clustered=True
        )

    def merge(
        self,
        table: TableSpec,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: RunMetadata | None = None,
    ) -> None:
        """Write ``updates_df``, replacing each existing partition it affects with ``merge_fn(existing, updates)``."""
        existing_partitions = self.partitions(table)
        if not existing_partitions:
            self.commit(TableWrite(table, updates_df), marks=marks)
            return
        with staged_briefly(table.conform(updates_df)) as updates_df:
            affected_partitions = existing_partitions & table.partitions_of(updates_df)
            is_affected = concat_ws("/", *table.partition_by).isin(
                sorted(map("/".join, affected_partitions))
            )
            merged_df = merge_fn(
                table.conform(self.read(table, affected_partitions)),
                updates_df.where(is_affected),
            )
            output_df = updates_df.where(~is_affected).union(table.conform(merged_df))
            self.commit(
                TableWrite(table, output_df, replacing=affected_partitions), marks=marks
            )

    def upsert(
        self,
        table: TableSpec,
        key: Sequence[str],
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: RunMetadata | None = None,
    ) -> None:
        """Like ``merge``, for tables with a unique, non-null ``key`` that also determines the row's partition.

        ``merge_fn`` receives only the keys in ``updates_df``, and a partition is rewritten only if a row changed.
        """
        if not self.partitions(table):
            self.commit(TableWrite(table, updates_df), marks=marks)
            return
        with staged_briefly(table.conform(updates_df)) as updates_df:
            existing_df = self.read(table, table.partitions_of(updates_df))
            matched_df = table.conform(
                existing_df.join(updates_df, list(key), "left_semi")
            )
            with staged_briefly(
                table.conform(merge_fn(matched_df, updates_df)).subtract(matched_df)
            ) as diff_df:
                self.commit(
                    self.swap(
                        table,
                        diff_df.select(*key),
                        table.partitions_of(diff_df),
                        diff_df,
                    ),
                    marks=marks,
                )

    def unused_folders(self, keep_runs: int = 1) -> list[str]:
        """List superseded and orphaned partition directories not referenced by the last ``keep_runs`` runs.

        A retention job can delete these. Directories of a run in progress are never included.
        """
        if keep_runs < 1:
            raise ValueError("the latest run must be kept")
        retained_runs = range(max(self.run_no - keep_runs, 0) + 1, self.run_no + 1)
        snapshots = [
            json.loads(read_text(self.spark, self._record(run_no)))["loads"]
            for run_no in retained_runs
        ]
        unused_paths = []
        for table_name, table_loads in self._loads.items():
            depth = next(iter(table_loads), "").count("/") + 1
            for path in matching_paths(
                self.spark, f"{self.root}/{table_name}/load=*" + "/*=*" * depth
            ):
                load_id, partition_dir = path.rpartition("/load=")[2].split("/", 1)
                is_referenced = any(
                    load_id in loads.get(table_name, {}).get(partition_dir, ())
                    for loads in snapshots
                )
                if _parse_run_number(load_id) <= self.run_no and not is_referenced:
                    unused_paths.append(path)
        return unused_paths

    def _record(self, run_no: int) -> str:
        return f"{self.root}/_runs/{run_no:09}.json"

    def _covered(self, table: TableSpec, partitions: Iterable[Partition]) -> set[str]:
        """Resolve partitions to directories, expanding each prefix to the existing partitions that match it."""
        requested = {_partition_path(table, partition) for partition in partitions}
        depth = len(table.partition_by)
        prefixes = tuple(
            f"{path}/" for path in requested if path.count("/") + 1 < depth
        )
        prefix_matches = {
            path
            for path in self._loads.get(table.name, ())
            if path.startswith(prefixes)
        }
        return prefix_matches | {
            path for path in requested if path.count("/") + 1 == depth
        }

    def _save(self, write: TableWrite, run_no: int) -> list[tuple[str, str]]:
        """Write the rows to new directories and return a ``(load ID, partition directory)`` pair for each."""
        table = write.table
        load_id = f"{run_no:09}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}"
        depth = len(table.partition_by)
        options = {}
        with staging_scope(), eager_shuffle_cleanup(self.spark), small_split_scope(
            self.spark
        ):
            df = write.rows() if callable(write.rows) else write.rows
            df = table.locate(
                table.conform(df) if write.clustered else table.cluster(df)
            )
            if table.sort_by:
                df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
                options["parquet.block.row.count.limit"] = self.spark.conf.get(
                    ROW_GROUP_SETTING, str(ROW_GROUP_ROWS)
                )
            if write.load_by:
                df = df.withColumn("load", concat_ws("-", lit(load_id), write.load_by))
                df.write.options(**options).parquet(
                    path, "append", ["load", *table.partition_by]
                )
                load_id += "-*"
            else:
                df.write.options(**options).parquet(
                    f"{path}/load={load_id}", partitionBy=list(table.partition_by)
                )

        output_paths = matching_paths(
            self.spark, f"{path}/load={load_id}" + "/*=*" * depth
        )
        written_dirs = [
            tuple(output_path.rpartition("/load=")[2].split("/", 1))
            for output_path in output_paths
        ]
        for load_id, partition_dir in written_dirs if self.retention else ():
            self.retention.note_written(f"{path}/load={load_id}", partition_dir)
        return written_dirs


def open_store(spark: SparkSession, root: str | None) -> Store:
    """Open the store at ``root``, or create one in the shared temp directory if no root is given."""
    return Store(spark, root or new_temp_path(spark, "store"))


def _parse_run_number(load_id: str) -> int:
    return int(load_id.partition("-")[0])


def _partition_path(table: TableSpec, partition: Partition) -> str:
    pairs = zip(table.partition_by[: len(partition)], partition, strict=True)
    return "/".join(f"{column}={value}" for column, value in pairs)
