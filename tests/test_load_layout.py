"""Tests that a load writes about one file per partition, whichever join strategy Spark picks for its file lists."""

import pytest

from tests.support.tables import order, stock
from tradegrid.sinks.store import Store, TableSpec, TableWrite
from tradegrid.sources.pruning import list_files

ORDERS = [
    order("2024-02-01", "North", "Soap", 10, 2, file_id=file_id)
    for file_id in range(40)
]
STOCK = [
    stock("1 Feb 2024", "North", "Soap", 1, 2, 3, file_id=file_id)
    for file_id in range(40)
]


@pytest.fixture
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def count_files_and_rows(store, table) -> tuple[int, int]:
    df = store.read(table)
    return len(df.inputFiles()), df.count()


def test_file_listing_tasks_are_capped_at_default_parallelism(large, tmp_path):
    large.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 10_000)
    sc = large.sparkContext
    store = Store(large, tmp_path)
    table = TableSpec("ids", "id long, part long", ("part",))
    store.commit(
        TableWrite(
            table,
            large.range(sc.defaultParallelism + 40).selectExpr("id", "id AS part"),
        )
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        list_files(store.read(table))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= sc.defaultParallelism
    )
