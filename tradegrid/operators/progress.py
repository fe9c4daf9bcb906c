"""Cell performance metrics within and across periods, supplementing the standard reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, lag, max_by, when

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import MTD, TDP, month_of, period_start
from tradegrid.functions.quantities import (
    CASES_TYPE,
    LOW_FILL_THRESHOLD,
    flag_below_benchmark,
    is_low_fill,
    coalesce_zero,
    safe_ratio,
    sum_value,
)
from tradegrid.kpis import (
    ACHIEVEMENT,
    FILL_RATE,
    MIX_QUALITY,
    ORDER_QUANTITIES,
    REPLENISHMENT_QUANTITIES,
)
from tradegrid.operators.calendar import (
    PERIOD_KEY,
    assign_periods,
    join_calendar,
    add_period_labels,
)
from tradegrid.operators.matrix import period_cells
from tradegrid.operators.slices import label_unspecified, filter_non_null_cells
from tradegrid.operators.sums import (
    aggregate_by_month,
    cell_days,
    aggregate_levels,
    totals,
)
from tradegrid.operators.targets import MONTH_CELL_KEY, basepack_shares, cell_targets


def compute_running_totals(lines: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Return each cell's daily sums, with month-to-date running totals as ``<measure>_mtd``."""
    mtd_window = Window.partitionBy(*MONTH_CELL_KEY).orderBy("kpi_date")
    daily = cell_days(lines, measures).withColumn("kpi_month", month_of("kpi_date"))
    return daily.withColumns(
        {
            f"{measure}_mtd": F.sum(measure).over(mtd_window).cast(CASES_TYPE)
            for measure in measures
        }
    )


def compute_month_to_date_rates(orders: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute each cell's month-to-date fill rate and achievement for every day on which it has lines."""
    daily = compute_running_totals(orders, ORDER_QUANTITIES).join(
        cell_targets(plan), MONTH_CELL_KEY, "left"
    )
    ordered = col("ord_qty_mtd")
    invoiced = col("inv_qty_mtd")
    return label_unspecified(daily, *CELL_KEYS).select(
        *CELL_KEYS,
        "kpi_date",
        ordered,
        invoiced,
        FILL_RATE.formula(ordered, invoiced).alias("fill_rate_mtd"),
        ACHIEVEMENT.formula(invoiced, col("tgt_cs")).alias("achievement_mtd"),
    )


def target_progress(orders: DataFrame, plan: DataFrame) -> DataFrame:
    """For each traded cell with a positive target, return its achievement and the date it first met the target."""
    targets = cell_targets(plan).where(col("tgt_cs") > 0)
    daily = compute_running_totals(orders, ("inv_qty",)).join(targets, MONTH_CELL_KEY)
    reached_date = when(col("inv_qty_mtd") >= col("tgt_cs"), col("kpi_date"))
    cells = daily.groupBy(*MONTH_CELL_KEY, "tgt_cs").agg(
        coalesce_zero(F.sum("inv_qty")).alias("inv_qty"),
        F.min(reached_date).alias("reached_on"),
    )
    return cells.withColumn(ACHIEVEMENT.name, ACHIEVEMENT.value())


def classify_tdp_movement(
    orders: DataFrame, threshold: float = LOW_FILL_THRESHOLD
) -> DataFrame:
    """Classify how each cell's fill rate moved relative to ``threshold`` since the previous ten-day period."""
    with_periods = assign_periods(
        orders.select("kpi_date", *CELL_KEYS, *ORDER_QUANTITIES), [TDP]
    )
    period_sums = with_periods.groupBy(*PERIOD_KEY, *CELL_KEYS).agg(
        *totals(ORDER_QUANTITIES)
    )
    window = Window.partitionBy(*CELL_KEYS).orderBy("period_start")
    previous_start = period_start(date_sub("period_start", 1), TDP)
    is_consecutive = lag("period_start").over(window) == previous_start
    fill_rate = FILL_RATE.value()
    is_low = is_low_fill(threshold)
    with_previous = period_sums.withColumns(
        {
            "fill_rate": fill_rate,
            "previous_rate": when(is_consecutive, lag(fill_rate).over(window)),
            "low": is_low,
            "was_low": when(is_consecutive, lag(is_low).over(window)),
        }
    )
    is_low, was_low = col("low"), col("was_low")
    movement = (
        when(is_low.isNull() | was_low.isNull(), "unknown")
        .when(is_low & was_low, "still_low")
        .when(is_low, "fell")
        .when(was_low, "recovered")
        .otherwise("fine")
    )
    return label_unspecified(add_period_labels(with_previous), *CELL_KEYS).select(
        "period_name",
        *CELL_KEYS,
        "fill_rate",
        "previous_rate",
        movement.alias("movement"),
    )


def build_scorecard(
    orders: DataFrame, replenishment: DataFrame, plan: DataFrame
) -> DataFrame:
    """Compute all four KPIs for each month and cell present in any of the three tables."""
    monthly_orders = aggregate_by_month(
        filter_non_null_cells(orders), CELL_KEYS, *totals(ORDER_QUANTITIES)
    )
    monthly_stock = aggregate_by_month(
        cell_days(filter_non_null_cells(replenishment), REPLENISHMENT_QUANTITIES),
        CELL_KEYS,
        *totals(MIX_QUALITY.measures),
        F.max("kpi_date").alias("stock_date"),
        max_by("stock", "kpi_date").alias("closing_stock"),
    )
    targets = cell_targets(filter_non_null_cells(plan))
    cells = monthly_orders.join(monthly_stock, MONTH_CELL_KEY, "full").join(
        targets, MONTH_CELL_KEY, "full"
    )
    ratios = [
        kpi.value().alias(kpi.name) for kpi in (FILL_RATE, ACHIEVEMENT, MIX_QUALITY)
    ]
    return cells.select(
        *MONTH_CELL_KEY, *ratios, "stock_date", "closing_stock", "tgt_cr"
    )


def compute_category_fill_rates(orders: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the monthly fill rate by category and town, with subtotals and a grand total."""
    cells = aggregate_by_month(orders, CELL_KEYS, *totals(ORDER_QUANTITIES))
    categorised = cells.join(basepack_shares(plan), ["kpi_month", "basepack"], "left")
    levels = [["category", "town"], ["category"], ["town"], []]
    sums = aggregate_levels(categorised, "kpi_month", totals(ORDER_QUANTITIES), levels)
    return sums.withColumn(FILL_RATE.name, FILL_RATE.value())


def compute_plan_exposure(orders: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the share of each town's target value in cells flagged for their month-to-date fill rate."""
    cells = period_cells(orders, plan, FILL_RATE, [MTD])
    national = cells.groupBy("kpi_month").agg(FILL_RATE.value(F.sum).alias("national"))
    is_flagged = flag_below_benchmark(FILL_RATE.value(), col("national"))
    town_metrics = (
        join_calendar(cells, national, "kpi_month")
        .join(cell_targets(plan), MONTH_CELL_KEY, "left")
        .groupBy("kpi_month", "town")
        .agg(
            count("*").alias("cell_count"),
            count_if(is_flagged).alias("flagged_cells"),
            coalesce_zero(sum_value(when(is_flagged, col("tgt_cr")))).alias(
                "flagged_tgt_cr"
            ),
        )
    )
    town_targets = plan.groupBy("kpi_month", "town").agg(
        sum_value("tgt_cr").alias("town_tgt_cr")
    )
    exposure = safe_ratio(col("flagged_tgt_cr"), col("town_tgt_cr"))
    with_exposure = town_metrics.join(
        town_targets, ["kpi_month", "town"], "left"
    ).withColumn("exposure", exposure)
    return label_unspecified(with_exposure, "town").drop("town_tgt_cr")
