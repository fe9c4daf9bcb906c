"""Tests that larger inputs increase the number of tasks rather than the size of each task."""

import pytest

from tests.support.stages import recorded_stages
from tests.support.tables import order, stock, write_tables
from tradegrid import Inputs
from tradegrid.jobs.daily_loads import ARRIVED_ORDERS, append_loads
from tradegrid.jobs.history import summarize_lines_by_source, load_history
from tradegrid.plans.estimates import low_fill_risk_model
from tradegrid.plans.service import cell_scorecard, shortfall_by_stock_state
from tradegrid.session import SPLIT_SETTING
from tradegrid.sinks.store import Store

NUM_FILES = 4


@pytest.fixture
def inputs(spark, tmp_path):
    """Return feeds that Spark would otherwise read in a single task, with the split size set to one file."""
    order_rows = [
        order("2024-02-01", "North", "Soap", qty, 1) for qty in range(NUM_FILES)
    ]
    stock_rows = [
        stock("1 Feb 2024", "North", "Soap", qty, 2, 3) for qty in range(NUM_FILES)
    ]
    data_dir = write_tables(
        tmp_path / "data", NUM_FILES, order_invoice=order_rows, replenishment=stock_rows
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set(
        SPLIT_SETTING,
        max(path.stat().st_size for path in tmp_path.glob("data/*/*.parquet")),
    )
    return Inputs(session, data_dir)


def test_daily_loads_are_sorted_per_input_split(inputs, tmp_path):
    store = Store(inputs.spark, tmp_path / "store")
    append_loads(store, inputs.table("order_invoice"))
    assert len(store.read(ARRIVED_ORDERS).inputFiles()) == NUM_FILES


def max_tasks_per_stage(inputs, query_fn) -> int:
    sc = inputs.spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", query_fn.__name__)
    try:
        assert len(query_fn(inputs.spark, inputs.folder).collect()) == 1
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query_fn.__name__))
    return max(
        stage.numCompletedTasks
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    )


def test_shortfalls_are_aggregated_per_input_split(inputs):
    assert max_tasks_per_stage(inputs, shortfall_by_stock_state) >= 2 * NUM_FILES


def test_scorecard_is_aggregated_per_input_split(inputs):
    assert max_tasks_per_stage(inputs, cell_scorecard) >= NUM_FILES


def test_history_is_aggregated_per_input_split(inputs, tmp_path):
    store = Store(inputs.spark, tmp_path / "store")
    load_history(store, inputs.orders())
    with recorded_stages(inputs.spark) as stages:
        assert summarize_lines_by_source(store).collect() == [
            ("2024-02", "NORTH", "SOAP", NUM_FILES, 0, sum(range(NUM_FILES)), NUM_FILES)
        ]
    assert (
        max(stage.numCompleteTasks() for stage in stages if stage.inputBytes())
        >= NUM_FILES
    )


def test_risk_model_training_data_is_aggregated_per_input_split(inputs):
    with recorded_stages(inputs.spark) as stages:
        assert len(low_fill_risk_model(inputs.spark, inputs.folder).collect()) == 1
    assert (
        max(stage.numCompleteTasks() for stage in stages if stage.inputBytes())
        >= 2 * NUM_FILES
    )
