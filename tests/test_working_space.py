"""Tests that a job's peak resource usage stays bounded."""

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import order, make_orders_df, make_plan_df
from tradegrid import FILL_RATE
from tradegrid.functions.periods import MTD
from tradegrid.jobs.steps import STEP_SETTING, batch_months
from tradegrid.operators.matrix import period_cells
from tradegrid.operators.summary import PeriodSums, summarise_feed
from tradegrid.session import SHUFFLE_CLEANUP_SETTING, tuned
from tradegrid.sinks.store import Store, TableSpec, TableWrite


def test_batches_cover_each_month_once_and_limit_row_count(spark):
    session = spark.newSession()
    session.conf.set(STEP_SETTING, 3)
    counts_by_month = {
        "2024-01": 1,
        "2024-02": 2,
        "2024-03": 5,
        "2024-04": 1,
        "2024-05": 0,
        "2024-06": 1,
    }
    order_rows = [
        order(f"{month}-01", "North", "Soap", 1, 1)
        for month, count in counts_by_month.items()
        for _ in range(count)
    ]
    batches = batch_months(
        make_orders_df(session, order_rows), counts_by_month, most_months=2
    )
    assert batches == [
        ["2024-01", "2024-02"],
        ["2024-03"],
        ["2024-04", "2024-05"],
        ["2024-06"],
    ]


def test_shuffle_cleanup_is_enabled_only_during_write(spark, tmp_path):
    observed_settings = []

    def build_df():
        observed_settings.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        return spark.range(2).selectExpr("id", "id AS part")

    Store(spark, tmp_path).commit(
        TableWrite(TableSpec("numbers", "id long, part long", ("part",)), build_df)
    )
    assert (*observed_settings, spark.conf.get(SHUFFLE_CLEANUP_SETTING)) == (
        "true",
        "false",
    )


def test_overlapping_conf_overrides_restore_original_value(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, "3")
    first_override = tuned(session, {conf_key: "5"})
    second_override = tuned(session, {conf_key: "7"})
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert session.conf.get(conf_key) == "7"
    assert session.conf.get(conf_key) == "3"


def test_period_cells_from_period_sums_require_no_shuffle(spark):
    orders_df = make_orders_df(
        spark,
        [
            order("2024-02-01", town, "Soap", 4, None)
            for town in ("North", "North", None)
        ],
    )
    plan_df = make_plan_df(spark, [])
    period_sums = PeriodSums(*summarise_feed(orders_df, FILL_RATE.measures))
    cells_df = period_cells(period_sums, plan_df, FILL_RATE, [MTD])
    assert "Exchange" not in cells_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        cells_df,
        collect_rows(
            period_cells(orders_df, plan_df, FILL_RATE, [MTD]), *cells_df.columns
        ),
    )
