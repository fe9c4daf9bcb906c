"""Tests for the physical plan properties that determine performance at scale."""

import re
from functools import cache

import pytest

from tests.support.compare import QUERIES
from tradegrid import KPIS
from tradegrid.session import BROADCAST_SETTING

# Number of scans of the feeds' quantity columns per query, including scans for staged intermediate results.
EXPECTED_SCAN_COUNTS = {
    "fill_rate_matrix": 1,
    "mix_quality_matrix": 1,
    "achievement_matrix": 1,
    "stock_matrix": 1,
    "fill_rate_town_margin": 1,
    "achievement_margins": 1,
    "stock_margins": 1,
    "flagged_plan_exposure": 1,
    "fill_rate_trend_wide": 1,
    "month_to_date_progress": 1,
    "low_fill_episodes": 1,
    "lost_sales_value": 1,
    "fill_rate_trend": 2,
    "achievement_trend": 2,
    "stock_cover_days": 2,
    "shortfall_by_stock_state": 2,
    "national_summary": 2,
    "month_benchmarks": 2,
}
SINGLE_PASS_QUERIES = [
    *(f"{kpi}_matrix" for kpi in KPIS),
    *(
        "fill_rate_town_margin",
        "achievement_margins",
        "stock_margins",
        "national_summary",
        "month_benchmarks",
    ),
]


def find_feed_scan_schemas(plan: str) -> list[str]:
    return re.findall(
        r"(?:order_invoice|replenishment)\.parquet.*ReadSchema: (.*)", plan
    )


@pytest.fixture(scope="module")
def plan_of(spark, test_data):
    """Return a function that captures the physical plans of every DataFrame a query writes, collects or returns.

    Size-based broadcasting is disabled to simulate large tables.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_SETTING, 0)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    df_class = type(session.range(0))
    original_write = df_class.write.fget
    original_collect = df_class.collect

    @cache
    def capture_plans(query_name: str) -> str:
        plans = []

        def record_plan(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return df

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                df_class, "write", property(lambda df: original_write(record_plan(df)))
            )
            patch.setattr(
                df_class, "collect", lambda df: original_collect(record_plan(df))
            )
            record_plan(QUERIES[query_name](session, str(test_data / "sf0.001")))
        return "\n".join(plans)

    return capture_plans


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_queries_limit_scans_and_avoid_python_udfs_and_cross_joins(plan_of, name):
    plan = plan_of(name)
    scan_schemas = find_feed_scan_schemas(plan)
    assert (
        sum(bool(re.search("_qty|stock", schema)) for schema in scan_schemas)
        == EXPECTED_SCAN_COUNTS[name]
    )
    assert not any("remark" in schema for schema in scan_schemas)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_only_calendars_and_hot_key_lists_are_always_broadcast(plan_of, name):
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", plan_of(name))
    assert all(
        re.fullmatch(r"(kpi_date|kpi_month|period_name|key_hash)#\d+L?", key)
        for key in join_keys
    )


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_feeds_are_not_rescanned_for_names_or_dates(plan_of, name):
    assert len(find_feed_scan_schemas(plan_of(name))) == EXPECTED_SCAN_COUNTS[name]


@pytest.mark.parametrize(
    "name", ["fill_rate_town_margin", "mix_quality_margins", "stock_margins"]
)
def test_margins_do_not_shuffle_by_town_and_basepack(plan_of, name):
    assert not re.search(r"hashpartitioning\([^)]*town#[^)]*basepack#", plan_of(name))


def test_running_streaks_push_down_latest_month_filter(plan_of):
    assert "GreaterThanOrEqual(kpi_date,2024-03-01)" in plan_of(
        "running_low_fill_streaks"
    )


def test_top_alerts_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_of("daily_alert_history"))


def test_lost_sales_ranking_window_is_partitioned_by_band(plan_of):
    [window_keys] = re.findall(
        r"row_number\(\) windowspecdefinition\((.*?) DESC", plan_of("lost_sales_value")
    )
    assert "band" in window_keys


def test_margins_join_cells_to_targets_at_monthly_grain(plan_of):
    period_cell_shuffle_pattern = (
        r"hashpartitioning\([^)]*period_start#[^)]*town#[^)]*basepack#"
    )
    assert not re.search(period_cell_shuffle_pattern, plan_of("achievement_margins"))
