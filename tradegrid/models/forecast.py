"""Forecast each planned cell's monthly invoiced quantity after the first ten days of the month.

Ten days of data are noisy, so the daily run rate (pace) of the remaining days is predicted as a
weighted sum of several run rates, with weights fitted on earlier months. The weights minimise
absolute error, so outliers such as one-off bulk orders stay in the data without distorting the fit.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    dayofmonth,
    greatest,
    last_day,
    least,
    lit,
    trunc,
    when,
)

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import TDP_LENGTH, date_literal
from tradegrid.functions.quantities import coalesce_zero, sum_cases
from tradegrid.operators.slices import filter_non_null_cells
from tradegrid.operators.sums import aggregate_by_month
from tradegrid.operators.targets import MONTH_CELL_KEY, cell_targets
from tradegrid.session import materialize

# Run-rate features and their prior weights. The planned rate has a separate weight for cells
# with no order history, because their targets are usually unrealistic.
_PRIOR_WEIGHTS = {
    "early_pace": 0.3,
    "long_pace": 0.3,
    "plan_pace": 0.4,
    "untried_plan_pace": 0.0,
}

_IRLS_ITERATIONS = 12
# In cases per day; smaller residuals are clamped to this value to keep the IRLS weights finite.
_MIN_RESIDUAL = 0.01


def _build_monthly_features(orders: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the invoiced quantities, and the run-rate features as of the 10th, per planned cell and month."""
    is_first_tdp = dayofmonth("kpi_date") <= TDP_LENGTH
    invoices_df = aggregate_by_month(
        filter_non_null_cells(orders),
        CELL_KEYS,
        sum_cases(when(is_first_tdp, col("inv_qty"))).alias("tdp1_inv_qty"),
        sum_cases("inv_qty").alias("actual_inv_qty"),
        F.min("kpi_date").alias("first_line"),
    )
    first_day = col("kpi_month").try_cast("date")
    days_in_month = dayofmonth(last_day(first_day))
    cutoff_date = date_add(first_day, TDP_LENGTH - 1)

    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("kpi_month")
    previous_qty = F.sum("actual_inv_qty").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_order_date = F.min("first_line").over(cell_window)
    has_history = coalesce(first_order_date <= cutoff_date, lit(False))
    history_days = (
        datediff(cutoff_date, least(trunc(first_order_date, "month"), first_day)) + 1
    )

    tdp1_qty = coalesce_zero("tdp1_inv_qty")
    early_pace = tdp1_qty.cast("double") / TDP_LENGTH
    plan_pace = col("tgt_cs").cast("double") / days_in_month
    long_pace = (tdp1_qty + coalesce_zero(previous_qty)).cast("double") / history_days
    features_df = invoices_df.join(
        cell_targets(filter_non_null_cells(plan)), MONTH_CELL_KEY, "full"
    ).select(
        *MONTH_CELL_KEY,
        "tgt_cs",
        tdp1_qty.alias("tdp1_inv_qty"),
        coalesce_zero("actual_inv_qty").alias("actual_inv_qty"),
        (days_in_month - TDP_LENGTH).alias("days_left"),
        early_pace.alias("early_pace"),
        long_pace.alias("long_pace"),
        when(has_history, plan_pace).otherwise(0).alias("plan_pace"),
        when(has_history, 0).otherwise(plan_pace).alias("untried_plan_pace"),
    )
    return features_df.where(col("tgt_cs") > 0)


def _blended_pace(weights: Iterable[float]) -> Column:
    return sum(
        float(weight) * col(name) for name, weight in zip(_PRIOR_WEIGHTS, weights)
    )


def _fit_weights(train_df: DataFrame) -> np.ndarray:
    """Minimise absolute error with IRLS, one pass per iteration, regularised towards the prior weights."""
    features = [col(name) for name in _PRIOR_WEIGHTS]
    target = (col("actual_inv_qty") - col("tdp1_inv_qty")).cast("double") / col(
        "days_left"
    )
    cross_products = [
        coalesce_zero(F.sum(x * y / col("error")))
        for x in features
        for y in (*features, target)
    ]
    weights = prior = np.array(list(_PRIOR_WEIGHTS.values()))
    for _ in range(_IRLS_ITERATIONS):
        abs_residual = greatest(
            F.abs(target - _blended_pace(weights)), lit(_MIN_RESIDUAL)
        )
        sums = (
            train_df.withColumn("error", abs_residual)
            .agg(array(*cross_products))
            .first()[0]
        )
        sums = np.reshape(sums, (len(features), -1))
        weights = np.linalg.solve(
            sums[:, :-1] + np.eye(len(features)), sums[:, -1] + prior
        )
    return weights


def forecast_invoices(
    orders: DataFrame, plan: DataFrame, month: str | None
) -> DataFrame:
    """Return the forecast and actual invoiced quantity for each cell with a positive target in ``month``.

    The forecast uses only order lines dated up to the 10th of that month and plans up to that month.
    """
    month_end = last_day(date_literal(month and f"{month}-01"))
    inputs = orders.where(col("kpi_date") <= month_end), plan.where(
        col("kpi_month") <= month
    )
    features_df = materialize(_build_monthly_features(*inputs))
    predicted_pace = _blended_pace(
        _fit_weights(features_df.where(col("kpi_month") < month))
    )
    forecast = greatest(
        col("tdp1_inv_qty") + predicted_pace * col("days_left"), lit(0.0)
    )
    return features_df.where(col("kpi_month") == month).select(
        *CELL_KEYS,
        "kpi_month",
        "tgt_cs",
        "tdp1_inv_qty",
        "actual_inv_qty",
        forecast.alias("forecast_inv_qty"),
    )
