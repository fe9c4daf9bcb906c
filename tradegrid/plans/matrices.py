"""Period reports for the four KPIs: matrices, marginal totals and the national summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tradegrid.kpis import (
    ACHIEVEMENT,
    FILL_RATE,
    KPIS,
    MIX_QUALITY,
    ORDERS,
    REPLENISHMENT,
    STOCK,
    Kpi,
)
from tradegrid.operators.margins import margins
from tradegrid.operators.matrix import matrix
from tradegrid.operators.overview import build_national_overview
from tradegrid.operators.summary import summarise_feed
from tradegrid.operators.sums import AXIS_KEY, select_axis
from tradegrid.operators.targets import precompute_plan_shares
from tradegrid.session import run_concurrently
from tradegrid.sources.feeds import union_extracts
from tradegrid.sources.inputs import NATIONAL_EXCLUDE, Inputs


def _read_feed_and_plan(inputs: Inputs, kpi: Kpi, with_cells: bool) -> list:
    """Summarise the KPI's feed and precompute the plan shares concurrently, reading each input once."""
    return run_concurrently(
        inputs.spark,
        lambda: summarise_feed(inputs.lines(kpi.feed), kpi.measures, with_cells),
        lambda: precompute_plan_shares(inputs.plan()),
    )


def _matrix(inputs: Inputs, kpi: Kpi) -> DataFrame:
    return matrix(*_read_feed_and_plan(inputs, kpi, with_cells=True), kpi).drop(
        "kpi_month"
    )


def _build_margins(inputs: Inputs, kpi: Kpi) -> DataFrame:
    return margins(
        *_read_feed_and_plan(inputs, kpi, with_cells=kpi.target is not None), kpi
    )


def _build_fill_rate_margin(inputs: Inputs, axis: str, *label_cols: str) -> DataFrame:
    share_cols = [
        col(col_name).alias(f"{axis}_{col_name}") for col_name in ("bc", "bc_cum")
    ]
    return select_axis(_build_margins(inputs, FILL_RATE), axis).select(
        "period_name",
        axis,
        *label_cols,
        "order_no",
        *share_cols,
        "fill_rate",
        "flagged",
    )


def _period_name_to_date(df: DataFrame) -> DataFrame:
    return df.select(to_date("period_name").alias("kpi_date"), "*").drop("period_name")


def fill_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill rate (invoiced / ordered cases) per period and cell, flagged at or below the national rate."""
    return _matrix(Inputs(spark, data_dir), FILL_RATE)


def mix_quality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mix quality (share of the stock norm needing no replenishment) per period and cell, with flags."""
    return _matrix(Inputs(spark, data_dir), MIX_QUALITY)


def achievement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return achievement (invoiced cases / full monthly target) per period and cell, with flags."""
    return _matrix(Inputs(spark, data_dir), ACHIEVEMENT)


def stock_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases on hand per day and cell."""
    return _period_name_to_date(_matrix(Inputs(spark, data_dir), STOCK))


def fill_rate_town_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill rate per period and town, ranked by descending plan share."""
    return _build_fill_rate_margin(Inputs(spark, data_dir), "town")


def fill_rate_basepack_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill rate per period and product, ranked by descending plan share."""
    return _build_fill_rate_margin(Inputs(spark, data_dir), "basepack", "category")


def mix_quality_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's mix quality by town and by product, with plan shares and flags."""
    return _build_margins(Inputs(spark, data_dir), MIX_QUALITY).select(
        "period_name", *AXIS_KEY, "bc", "bc_cum", "mix_quality", "flagged"
    )


def achievement_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's achievement by town and by product, using only the targets of cells with orders."""
    return _build_margins(Inputs(spark, data_dir), ACHIEVEMENT).select(
        "period_name", *AXIS_KEY, "bc", "bc_cum", *ACHIEVEMENT.columns, "flagged"
    )


def stock_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock by town and by product, ranked by plan share."""
    margins_df = _build_margins(Inputs(spark, data_dir), STOCK)
    return _period_name_to_date(
        margins_df.select("period_name", *AXIS_KEY, "order_no", "bc", "bc_cum", "stock")
    )


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each KPI's national value per period, both including and excluding the special sales channels."""
    inputs = Inputs(spark, data_dir)
    plan = inputs.plan()
    excluded_channels = inputs.towns(NATIONAL_EXCLUDE)
    overview_dfs = [
        build_national_overview(
            inputs.lines(feed),
            plan,
            [kpi for kpi in KPIS.values() if kpi.feed == feed],
            excluded_channels,
        )
        for feed in (ORDERS, REPLENISHMENT)
    ]
    return union_extracts(*overview_dfs)
