"""Queries for service levels over time, lost sales and shortfall causes."""

from pyspark.sql import DataFrame, SparkSession

from tradegrid.jobs.splits import stage_in_small_splits
from tradegrid.operators.progress import (
    compute_category_fill_rates,
    compute_month_to_date_rates,
    build_scorecard,
    classify_tdp_movement,
)
from tradegrid.operators.shortfall import (
    compute_lost_sales,
    attribute_shortfall_causes,
    compute_stock_cover,
)
from tradegrid.sources.inputs import Inputs


def month_to_date_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's month-to-date fill rate and achievement for each day on which it has orders."""
    inputs = Inputs(spark, data_dir)
    return compute_month_to_date_rates(inputs.orders(), inputs.plan())


def ten_day_period_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify cells that moved above or below the 90% fill rate threshold since the previous ten-day period."""
    return classify_tdp_movement(Inputs(spark, data_dir).orders())


def cell_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill rate, achievement, mix quality and closing stock in one row per month and cell."""
    inputs = Inputs(spark, data_dir)
    return stage_in_small_splits(
        build_scorecard(inputs.orders(), inputs.replenishment(), inputs.plan())
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fill rate by category and town, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return compute_category_fill_rates(inputs.orders(), inputs.plan())


def lost_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each cell's unfilled orders at plan prices, ranked within its town."""
    inputs = Inputs(spark, data_dir)
    return compute_lost_sales(inputs.orders(), inputs.plan())


def shortfall_by_stock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's unfilled orders by whether the cell was in stock just before the order."""
    inputs = Inputs(spark, data_dir)
    return stage_in_small_splits(
        attribute_shortfall_causes(inputs.orders(), inputs.replenishment())
    )


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover for each stock snapshot, based on the cell's recent orders."""
    inputs = Inputs(spark, data_dir)
    return compute_stock_cover(inputs.orders(), inputs.replenishment())
