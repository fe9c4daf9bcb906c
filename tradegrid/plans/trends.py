"""Queries for daily KPI trends and their monthly benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from tradegrid.kpis import ACHIEVEMENT, FILL_RATE, MIX_QUALITY, STOCK
from tradegrid.operators.layout import trend_pivot
from tradegrid.operators.overview import build_benchmark_overview
from tradegrid.operators.trend import build_trend_report
from tradegrid.sources.feeds import union_extracts
from tradegrid.sources.inputs import Inputs


def fill_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fill rate by cell, town and product, flagged against the monthly benchmark."""
    return build_trend_report(Inputs(spark, data_dir).orders(), FILL_RATE).drop(
        "kpi_month"
    )


def mix_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mix quality by cell, town and product, flagged against the monthly benchmark."""
    return build_trend_report(
        Inputs(spark, data_dir).replenishment(), MIX_QUALITY
    ).drop("kpi_month")


def achievement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the monthly target invoiced each day, by planned cell, town and product."""
    inputs = Inputs(spark, data_dir)
    return build_trend_report(inputs.orders(), ACHIEVEMENT, inputs.plan()).drop(
        "kpi_month"
    )


def stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock by cell, town and product."""
    return build_trend_report(Inputs(spark, data_dir).replenishment(), STOCK).drop(
        "kpi_month"
    )


def fill_rate_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the fill rate trend to one column per day of the month."""
    return trend_pivot(Inputs(spark, data_dir).orders(), FILL_RATE)


def mix_quality_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mix quality trend to one column per day of the month."""
    return trend_pivot(Inputs(spark, data_dir).replenishment(), MIX_QUALITY)


def achievement_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the achievement trend to one column per day of the month."""
    inputs = Inputs(spark, data_dir)
    return trend_pivot(inputs.orders(), ACHIEVEMENT, inputs.plan())


def stock_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stock trend to one column per day of the month."""
    return trend_pivot(Inputs(spark, data_dir).replenishment(), STOCK)


def month_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ratio KPI computed over all rows in a month, with the two totals it is derived from."""
    inputs = Inputs(spark, data_dir)
    order_kpi_cols = {
        FILL_RATE: ("inv_qty", "ord_qty"),
        ACHIEVEMENT: ("inv_qty", "tgt_cs"),
    }
    replenishment_kpi_cols = {MIX_QUALITY: ("proposed_qty", "norm_qty")}
    return union_extracts(
        build_benchmark_overview(inputs.orders(), inputs.plan(), order_kpi_cols),
        build_benchmark_overview(
            inputs.replenishment(), inputs.plan(), replenishment_kpi_cols
        ),
    )
