"""Marginal totals of a matrix (one row per town and per product) and its national metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, explode, lit, when

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import PERIOD_KEYS, TDP
from tradegrid.functions.quantities import (
    flag_below_benchmark,
    coalesce_zero,
    sum_value,
)
from tradegrid.kpis import Kpi
from tradegrid.operators.calendar import (
    get_reporting_periods,
    join_calendar,
    add_missing_tdps,
)
from tradegrid.operators.matrix import compute_partial_aggregates
from tradegrid.operators.ranking import add_pareto_ranking
from tradegrid.operators.slices import label_unspecified
from tradegrid.operators.summary import Feed, get_daily_rows
from tradegrid.operators.sums import AXIS_KEY, totals
from tradegrid.operators.targets import Plan, plan_shares


def _aggregate_axis_names(
    feed: Feed,
    plan: Plan,
    kpi: Kpi,
    grains: Sequence[str],
    axes: Sequence[str] = CELL_KEYS,
    weight_col: str = "weight",
) -> DataFrame:
    """Aggregate the measures, plan weight and ``idle`` flag per period for each name in the feed or plan.

    A planned name is ``idle`` when no cell matches it, which is always true of a null name.
    """
    actuals_df = compute_partial_aggregates(feed, plan, kpi, grains, AXIS_KEY).where(
        col("axis").isin(*axes)
    )
    weights_df = plan_shares(plan, axes).select(
        "kpi_month", *AXIS_KEY, col(weight_col).alias("weight")
    )
    planned_df = join_calendar(
        weights_df,
        get_reporting_periods(get_daily_rows(feed), grains),
        "kpi_month",
        "inner",
    )
    unioned_df = actuals_df.unionByName(planned_df, allowMissingColumns=True)
    is_plan_row = col("weight").isNotNull()
    is_idle = bool_and(is_plan_row) | (bool_or(is_plan_row) & col("axis_name").isNull())
    return unioned_df.groupBy(*PERIOD_KEYS, *AXIS_KEY).agg(
        *totals(kpi.figures),
        coalesce_zero(sum_value("weight")).alias("weight"),
        is_idle.alias("idle"),
    )


def _add_null_name_rows(names_df: DataFrame, kpi: Kpi) -> DataFrame:
    """Add a null name on the opposite axis for idle names, matching their padding rows in the matrix."""
    is_original = col("own")
    original_flags = when(col("idle"), lit([True, False])).otherwise(lit([True]))
    other_axis = when(col("axis") == "town", "basepack").otherwise("town")
    exploded_df = names_df.withColumn("own", explode(original_flags)).select(
        *PERIOD_KEYS,
        when(is_original, col("axis")).otherwise(other_axis).alias("axis"),
        *[
            when(is_original, col(column)).alias(column)
            for column in ("axis_name", "weight", *kpi.figures)
        ],
    )
    return exploded_df.groupBy(*PERIOD_KEYS, *AXIS_KEY).agg(
        *totals(kpi.figures), coalesce_zero(sum_value("weight")).alias("weight")
    )


def _rank_axis_names(names_df: DataFrame, kpi: Kpi) -> DataFrame:
    labelled_df = label_unspecified(names_df, "axis_name")
    ranked_df = add_pareto_ranking(
        labelled_df, [*PERIOD_KEYS, "axis"], "axis_name", group_totals=kpi.figures
    )
    flag_cols = []
    if kpi.flags:
        national_value = kpi.value(lambda measure: col(f"group_{measure}"))
        flag_cols = [
            flag_below_benchmark(col(kpi.name), national_value).alias("flagged")
        ]
    return ranked_df.withColumn(kpi.name, kpi.value()).select(
        *PERIOD_KEYS, *AXIS_KEY, "order_no", "bc", "bc_cum", *kpi.columns, *flag_cols
    )


def rank_names_by_plan_share(
    feed: Feed,
    plan: Plan,
    kpi: Kpi,
    grains: Sequence[str] | None = None,
    axes: Sequence[str] = CELL_KEYS,
    by_value: bool = False,
) -> DataFrame:
    """Rank the names in the feed or plan by plan share within each period, with their totals and KPI.

    ``by_value`` ranks by target value instead, which differs only if a plan's total isn't positive.
    """
    weight_col = "tgt_cr" if by_value else "weight"
    return _rank_axis_names(
        _aggregate_axis_names(
            feed, plan, kpi, kpi.checked_grains(grains), axes, weight_col
        ),
        kpi,
    )


def margins(
    feed: Feed, plan: Plan, kpi: Kpi, grains: Sequence[str] | None = None
) -> DataFrame:
    """Return the marginal totals of ``matrix``: one row for every town and product that appears in it.

    These are the names from ``rank_names_by_plan_share``, plus ``unspecified`` for the matrix's padding rows.
    Product rows also include their ``category``.
    """
    names_df = _aggregate_axis_names(feed, plan, kpi, kpi.checked_grains(grains))
    join_keys = ["kpi_month", *AXIS_KEY]
    categories_df = plan_shares(plan, ["basepack"]).select(*join_keys, "category")
    margins_df = _rank_axis_names(_add_null_name_rows(names_df, kpi), kpi).join(
        categories_df, join_keys, "left"
    )
    return label_unspecified(margins_df, "category")


def compute_national_metrics(
    feed: Feed,
    plan: Plan,
    kpi: Kpi,
    excluded_towns: DataFrame,
    grains: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each reporting period's KPI over all cells, with and without the excluded sales channels."""
    grains = kpi.checked_grains(grains)
    exclusions_df = excluded_towns.select(
        "town", lit(True).alias("excluded")
    ).distinct()
    partials_df = compute_partial_aggregates(feed, plan, kpi, grains, ["town"]).join(
        exclusions_df, "town", "left"
    )
    is_included = col("excluded").isNull()
    value_excluding = kpi.value(lambda measure: F.sum(when(is_included, col(measure))))
    metrics_df = partials_df.groupBy(*PERIOD_KEYS).agg(
        kpi.value(F.sum).cast("double").alias("national_value"),
        value_excluding.cast("double").alias("value_excluding"),
    )
    return add_missing_tdps(metrics_df) if TDP in grains else metrics_df
