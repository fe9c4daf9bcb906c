"""Approximate aggregations using fixed-size sketches, where an exact result would need a sort or a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tradegrid.functions.names import CELL_KEYS, OVERALL
from tradegrid.functions.quantities import coalesce_zero
from tradegrid.kpis import FILL_RATE, ORDER_QUANTITIES
from tradegrid.operators.calendar import PERIOD_KEY, assign_periods, add_period_labels
from tradegrid.operators.slices import filter_non_null_cells
from tradegrid.operators.sums import aggregate_by_month, cell_days

QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p90": 0.90}

# Gives a standard error of 0.8% at about 128 KB per sketch.
_SKETCH_LOG_SIZE = 14


def estimate_active_cells(orders: DataFrame) -> DataFrame:
    """Estimate the distinct counts of ordering towns, ordering cells and served cells per period.

    Lines are aggregated into daily sketches, which are unioned for longer periods. A theta sketch union keeps
    the smallest hashes overall, so the result is unaffected by duplicates, row order and partitioning.
    """
    is_ordered = col("ord_qty") > 0
    is_served = col("inv_qty") > 0
    cell_hash = xxhash64(*CELL_KEYS)
    sketch_keys = {
        "ordering_towns": when(is_ordered, xxhash64("town")),
        "ordering_cells": when(is_ordered, cell_hash),
        "served_cells": when(is_served, cell_hash),
    }
    sketches = [
        theta_sketch_agg(key, _SKETCH_LOG_SIZE).alias(name)
        for name, key in sketch_keys.items()
    ]
    daily = (
        filter_non_null_cells(orders)
        .groupBy("kpi_date")
        .agg(count("*").alias("row_count"), *sketches)
    )
    unions = {name: theta_union_agg(name, _SKETCH_LOG_SIZE) for name in sketch_keys}
    estimates = [
        coalesce_zero(theta_sketch_estimate(union)).alias(name)
        for name, union in unions.items()
    ]
    by_period = assign_periods(daily).groupBy(*PERIOD_KEY)
    return add_period_labels(
        by_period.agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def estimate_fill_rate_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of the cells' daily fill rates, per month and product and for the month overall.

    Each quantile is an observed rate with a relative rank error of at most ``1 / accuracy``.
    """
    daily = cell_days(filter_non_null_cells(orders), ORDER_QUANTITIES).withColumn(
        "rate", FILL_RATE.value()
    )
    rates = daily.where(col("rate").isNotNull()).select(
        "kpi_date", "rate", explode(array("basepack", lit(OVERALL))).alias("basepack")
    )
    monthly = aggregate_by_month(
        rates,
        ["basepack"],
        count("*").alias("cell_days"),
        percentile_approx("rate", list(QUANTILES.values()), accuracy).alias("found"),
    )
    quantile_cols = {name: col("found")[index] for index, name in enumerate(QUANTILES)}
    return monthly.withColumns(quantile_cols).drop("found")
