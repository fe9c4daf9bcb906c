"""Queries that return estimates from sketches and statistical models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tradegrid.functions.periods import month_name
from tradegrid.models.effects import fit_town_and_product_effects
from tradegrid.models.forecast import forecast_invoices
from tradegrid.models.risk import predict_low_fill_risk
from tradegrid.models.segments import service_segments, town_service
from tradegrid.operators.sketches import (
    estimate_active_cells,
    estimate_fill_rate_quantiles,
)
from tradegrid.operators.slices import get_latest_date
from tradegrid.sources.inputs import Inputs


def approx_active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of ordering towns, ordering cells and served cells per period."""
    return estimate_active_cells(Inputs(spark, data_dir).orders()).select(
        "period_name", "row_count", "ordering_towns", "ordering_cells", "served_cells"
    )


def approx_fill_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily cell fill rates per product and month, to help tune the alert threshold."""
    return estimate_fill_rate_quantiles(Inputs(spark, data_dir).orders())


def fill_rate_town_pack_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each town's fill rate controlling for product mix, and each product's controlling for town mix."""
    return fit_town_and_product_effects(Inputs(spark, data_dir).orders())


def town_service_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster towns into four segments by fill rate, mix quality and stock-outs."""
    inputs = Inputs(spark, data_dir)
    return service_segments(town_service(inputs.orders(), inputs.replenishment()))


def low_fill_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead low-fill risk predictions and actual outcomes for the last two weeks."""
    inputs = Inputs(spark, data_dir)
    return predict_low_fill_risk(inputs.orders(), inputs.replenishment())


def month_end_invoice_forecast(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Forecast each planned cell's month-end invoices as of the 10th, by default for the last complete month."""
    inputs = Inputs(spark, data_dir)
    if month is None and (latest_date := get_latest_date(inputs.orders())):
        month = month_name(latest_date - timedelta(latest_date.day))
    return forecast_invoices(inputs.orders(), inputs.plan(), month)
