"""Value unfilled orders and attribute them to stock levels.

The as-of join of orders to stock is done by unioning both feeds, aggregating to one row per cell and day, and
looking back with a window. This avoids a range join, and each window partition has at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    greatest,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.quantities import (
    coalesce_zero,
    prorate_value,
    safe_ratio,
    sum_cases,
)
from tradegrid.kpis import ORDER_QUANTITIES
from tradegrid.operators.joins import lookup_join
from tradegrid.operators.ranking import rank_by_value
from tradegrid.operators.slices import filter_non_null_cells
from tradegrid.operators.sums import aggregate_by_month, cell_days, totals
from tradegrid.session import fits_broadcast, staged_briefly
from tradegrid.sources.feeds import union_extracts

_STOCK_QUANTITIES = ("stock", "norm_qty")


def _shortfall() -> Column:
    return greatest(coalesce_zero("ord_qty") - coalesce_zero("inv_qty"), lit(0))


def build_cell_timeline(orders: DataFrame, replenishment: DataFrame) -> DataFrame:
    """Sum both feeds per non-null cell and day; ``has_orders`` and ``has_stock`` flag which feeds had lines."""
    group_cols = ("kpi_date", *CELL_KEYS)
    lines = union_extracts(
        orders.select(*group_cols, *ORDER_QUANTITIES, lit(True).alias("is_order")),
        replenishment.select(
            *group_cols, *_STOCK_QUANTITIES, lit(False).alias("is_order")
        ),
    )
    return (
        filter_non_null_cells(lines)
        .groupBy(*group_cols)
        .agg(
            *totals((*ORDER_QUANTITIES, *_STOCK_QUANTITIES)),
            bool_or("is_order").alias("has_orders"),
            bool_or(~col("is_order")).alias("has_stock"),
        )
    )


def cell_window() -> Window:
    """Return a window partitioned by cell and ordered by epoch day, so range frames are in calendar days."""
    return Window.partitionBy(*CELL_KEYS).orderBy(unix_date("kpi_date"))


def previous_snapshot(
    measures: Sequence[str] = _STOCK_QUANTITIES, window: Window | None = None
) -> Column:
    """Return the date and ``measures`` of the cell's previous stock snapshot in ``build_cell_timeline`` output.

    ``window`` must be partitioned by cell and ordered by date. It defaults to ``cell_window()``.
    """
    snapshot = when(col("has_stock"), struct("kpi_date", *measures))
    preceding_window = (window or cell_window()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return last(snapshot, ignorenulls=True).over(preceding_window)


def compute_lost_sales(orders: DataFrame, plan: DataFrame) -> DataFrame:
    """Value each cell's monthly shortfall at its product's plan price and rank it within the town.

    Shortfalls are computed per day, so over-delivery on one day doesn't offset another day's loss.
    """
    daily = cell_days(filter_non_null_cells(orders), ORDER_QUANTITIES).withColumn(
        "short", _shortfall()
    )
    losses = aggregate_by_month(
        daily.where(col("short") > 0),
        CELL_KEYS,
        sum_cases("short").alias("lost_cases"),
        count("*").cast("int").alias("short_days"),
    )
    prices = (
        filter_non_null_cells(plan)
        .where(col("tgt_cs").isNotNull() & col("tgt_cr").isNotNull())
        .groupBy("kpi_month", "basepack")
        .agg(F.sum("tgt_cr").alias("tgt_cr"), F.sum("tgt_cs").alias("tgt_cs"))
    )
    lost_value = prorate_value(col("lost_cases"), col("tgt_cr"), col("tgt_cs")).alias(
        "lost_value"
    )
    with staged_briefly(prices) as prices:
        with_prices = lookup_join(
            losses,
            prices,
            ["kpi_month", "basepack"],
            col("town"),
            fits_broadcast(prices),
        )
        lost_sales = with_prices.select(*losses.columns, lost_value)
        return rank_by_value(
            lost_sales, ["kpi_month", "town"], "lost_value", "basepack", "loss_rank"
        )


def attribute_shortfall_causes(
    orders: DataFrame, replenishment: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """Break down each product's monthly orders and shortfall by the cell's stock state before the order.

    A snapshot older than ``max_age_days`` is considered stale, and the state is then ``unknown``.
    """
    snapshot = col("before")
    is_recent = datediff("kpi_date", snapshot["kpi_date"]) <= max_age_days
    stock_state = (
        when(snapshot["stock"].isNull() | ~is_recent, "unknown")
        .when(snapshot["stock"] <= 0, "out")
        .when(snapshot["stock"] < snapshot["norm_qty"], "below_norm")
        .otherwise("covered")
    )
    timeline = build_cell_timeline(orders, replenishment).withColumn(
        "before", previous_snapshot()
    )
    return aggregate_by_month(
        timeline.where("has_orders").withColumn("stock_state", stock_state),
        ["basepack", "stock_state"],
        count("*").alias("cell_days"),
        sum_cases(coalesce_zero("ord_qty")).alias("ord_qty"),
        sum_cases(_shortfall()).alias("lost_cases"),
    )


def compute_stock_cover(orders: DataFrame, replenishment: DataFrame) -> DataFrame:
    """Compute the days of cover for each stock snapshot at the trailing seven-day order rate."""
    window_days = 7
    trailing_window = cell_window().rangeBetween(1 - window_days, 0)
    timeline = build_cell_timeline(orders, replenishment).withColumn(
        "week_ord_qty", coalesce_zero(F.sum("ord_qty").over(trailing_window))
    )
    week_ord_qty = col("week_ord_qty")
    cover_days = when(
        week_ord_qty > 0, safe_ratio(col("stock") * window_days, week_ord_qty)
    )
    return timeline.where("has_stock").select(
        *CELL_KEYS, "kpi_date", "stock", week_ord_qty, cover_days.alias("cover_days")
    )
