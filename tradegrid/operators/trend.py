"""Daily KPI trends with town and product subtotals, compared with the monthly benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tradegrid.functions.names import CELL_KEYS, OVERALL, coalesce_unspecified
from tradegrid.functions.periods import month_of
from tradegrid.functions.quantities import flag_below_benchmark
from tradegrid.kpis import Kpi
from tradegrid.operators.calendar import join_calendar
from tradegrid.operators.slices import label_unspecified
from tradegrid.operators.summary import Arranged, Feed, Summarised, get_daily_rows
from tradegrid.operators.sums import (
    aggregate_by_month,
    cell_days,
    aggregate_levels,
    totals,
)
from tradegrid.operators.targets import MONTH_CELL_KEY, Plan, cell_targets, plan_rows
from tradegrid.sources.feeds import union_extracts


def _require_plan(plan: Plan | None, kpi: Kpi) -> DataFrame:
    if plan is None:
        raise ValueError(
            f"{kpi.name} is measured against {kpi.target}, so it needs the plan"
        )
    return plan_rows(plan)


def compute_month_benchmark(
    feed: Feed, kpi: Kpi, plan: Plan | None = None
) -> DataFrame:
    """Compute the KPI's input totals and ``benchmark`` for each month in the feed.

    Targets are summed over the whole plan without joining on cell, so all invoices are compared with all targets.
    """
    monthly_df = aggregate_by_month(get_daily_rows(feed), [], *totals(kpi.measures))
    if kpi.target:
        targets_df = (
            _require_plan(plan, kpi).groupBy("kpi_month").agg(*totals([kpi.target]))
        )
        monthly_df = join_calendar(monthly_df, targets_df, "kpi_month")
    return monthly_df.withColumn("benchmark", kpi.value())


def _join_daily_targets(feed: Feed, kpi: Kpi, plan: DataFrame) -> DataFrame:
    if isinstance(feed, Arranged):
        return feed.lines.where("planned")
    daily_df = cell_days(get_daily_rows(feed, CELL_KEYS), kpi.measures).withColumn(
        "kpi_month", month_of("kpi_date")
    )
    return daily_df.join(cell_targets(plan), MONTH_CELL_KEY)


def build_trend_rollup(
    feed: Feed, kpi: Kpi, plan: Plan | None = None, mark_cells: bool = False
) -> DataFrame:
    """Compute the daily KPI and its input totals by cell, town and product.

    A KPI with a target includes only planned cells, and counts each cell's full monthly target once per day.
    With ``mark_cells``, an ``is_cell`` column distinguishes cell rows from subtotal rows.
    """
    aggregates = totals(kpi.figures)
    subtotal_keys = [["town"], ["basepack"]]
    if kpi.target:
        cells_df = _join_daily_targets(feed, kpi, _require_plan(plan, kpi))
        level_dfs = [
            cells_df,
            aggregate_levels(cells_df, "kpi_date", aggregates, subtotal_keys),
        ]
    elif isinstance(feed, Summarised | Arranged):
        axis_label = coalesce_unspecified("axis_name")
        key_cols = {
            axis: when(col("axis") == axis, axis_label).otherwise(OVERALL)
            for axis in CELL_KEYS
        }
        cells_df = label_unspecified(cell_days(feed.lines, kpi.measures), *CELL_KEYS)
        level_dfs = [cells_df, feed.names.withColumns(key_cols)]
    else:
        level_dfs = [
            aggregate_levels(feed, "kpi_date", aggregates, [CELL_KEYS, *subtotal_keys])
        ]
    level_dfs = [df.select("kpi_date", *CELL_KEYS, *kpi.figures) for df in level_dfs]
    if mark_cells:
        # Literals let a filter on is_cell prune a whole branch of the union.
        is_cell = (col("town") != OVERALL) & (col("basepack") != OVERALL)
        cell_flags = [lit(True), lit(False)] if len(level_dfs) > 1 else [is_cell]
        level_dfs = [
            df.withColumn("is_cell", flag) for df, flag in zip(level_dfs, cell_flags)
        ]
    return union_extracts(*level_dfs).withColumn(kpi.name, kpi.value())


def build_trend_with_month(
    feed: Feed, kpi: Kpi, plan: Plan | None = None, mark_cells: bool = False
) -> DataFrame:
    """Build the trend report without flags: the KPI from ``build_trend_rollup`` plus ``kpi_month``."""
    rollup_df = build_trend_rollup(feed, kpi, plan, mark_cells)
    marker_cols = ["is_cell"] if mark_cells else []
    return rollup_df.select(
        month_of("kpi_date").alias("kpi_month"),
        "kpi_date",
        *CELL_KEYS,
        kpi.name,
        *marker_cols,
    )


def build_trend_report(feed: Feed, kpi: Kpi, plan: Plan | None = None) -> DataFrame:
    """Build the trend report, adding ``benchmark`` and ``flagged`` if the KPI uses flags."""
    trend_df = build_trend_with_month(feed, kpi, plan)
    if not kpi.flags:
        return trend_df
    benchmarks_df = compute_month_benchmark(feed, kpi, plan).select(
        "kpi_month", "benchmark"
    )
    flagged = flag_below_benchmark(col(kpi.name), col("benchmark"))
    return join_calendar(trend_df, benchmarks_df, "kpi_month").withColumn(
        "flagged", flagged
    )
