"""Targets, contribution shares and product categories derived from the monthly plan.

The plan grows with the business, so it is always aggregated before joining, and the aggregates are broadcast
only if their measured size is within the broadcast threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tradegrid.functions.names import CELL_KEYS, coalesce_unspecified
from tradegrid.functions.quantities import (
    contribution_share,
    coalesce_zero,
    sum_cases,
    sum_value,
)
from tradegrid.operators.calendar import join_calendar
from tradegrid.operators.joins import lookup_join
from tradegrid.operators.ranking import add_pareto_ranking
from tradegrid.operators.slices import label_unspecified
from tradegrid.operators.sums import (
    AXIS_KEY,
    unpivot_axes,
    aggregate_by_month,
    aggregate_levels,
)
from tradegrid.session import fits_broadcast, materialize

MONTH_CELL_KEY = ["kpi_month", *CELL_KEYS]


class Apportioned(NamedTuple):
    """Plan ``rows`` with their materialized ``plan_shares``; ``small`` is true if the shares can be broadcast."""

    rows: DataFrame
    shares: DataFrame
    small: bool

    def where(self, month_filter: Column) -> "Apportioned":
        """Filter the plan rows and shares by a condition on ``kpi_month``."""
        return Apportioned(
            self.rows.where(month_filter), self.shares.where(month_filter), self.small
        )


Plan = DataFrame | Apportioned


def precompute_plan_shares(plan: DataFrame) -> Apportioned:
    """Materialize the plan shares so that callers can reuse them without recomputation."""
    shares_df = materialize(plan_shares(plan))
    return Apportioned(plan, shares_df, fits_broadcast(shares_df))


def plan_rows(plan: Plan) -> DataFrame:
    """Return the underlying plan DataFrame."""
    return plan.rows if isinstance(plan, Apportioned) else plan


def cell_targets(plan: Plan) -> DataFrame:
    """Sum target cases and value by month and cell."""
    return (
        plan_rows(plan)
        .groupBy(*MONTH_CELL_KEY)
        .agg(sum_cases("tgt_cs").alias("tgt_cs"), sum_value("tgt_cr").alias("tgt_cr"))
    )


def target_totals(plan: DataFrame) -> DataFrame:
    """Aggregate each month's row count, target cases and target value by cell, town, product and overall."""
    aggregates = [
        count("*").alias("plan_rows"),
        sum_cases("tgt_cs").alias("tgt_cs"),
        sum_value("tgt_cr").alias("tgt_cr"),
    ]
    return aggregate_levels(
        plan, "kpi_month", aggregates, [CELL_KEYS, ["town"], ["basepack"], []]
    )


def plan_shares(plan: Plan, axes: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Return one row of contribution shares per month and planned town or product, including null names.

    ``bc`` (business contribution) is the row's share of the month's target value. ``weight`` is
    an exact decimal proportional to it, so ties can be detected reliably. A product listed under
    several categories gets the first in sort order, so that its cells are never double-counted.
    """
    if isinstance(plan, Apportioned):
        return plan.shares.where(col("axis").isin(*axes))
    is_product = (col("axis") == "basepack") & col("axis_name").isNotNull()
    axis_totals_df = (
        unpivot_axes(plan, axes)
        .groupBy("kpi_month", *AXIS_KEY)
        .agg(
            coalesce_zero(sum_value("tgt_cr")).alias("tgt_cr"),
            F.min(when(is_product, col("category"))).alias("category"),
        )
    )
    month_totals_df = plan.groupBy("kpi_month").agg(
        sum_value("tgt_cr").alias("month_tgt_cr")
    )
    target_value = col("tgt_cr")
    month_total = col("month_tgt_cr")
    weight = coalesce_zero(
        when(month_total > 0, target_value).when(month_total < 0, -target_value)
    )
    share_cols = {
        "weight": weight,
        "bc": contribution_share(weight, F.abs(month_total)),
    }
    return (
        join_calendar(axis_totals_df, month_totals_df, "kpi_month")
        .withColumns(share_cols)
        .drop("month_tgt_cr")
    )


def basepack_shares(plan: Plan) -> DataFrame:
    """Return each planned product's ``category`` and contribution share (``bp_bc``) by month."""
    return plan_shares(plan, ["basepack"]).select(
        "kpi_month",
        col("axis_name").alias("basepack"),
        "category",
        col("bc").alias("bp_bc"),
    )


def town_shares(plan: Plan) -> DataFrame:
    """Return each planned town's contribution share (``town_bc``) by month."""
    return plan_shares(plan, ["town"]).select(
        "kpi_month", col("axis_name").alias("town"), col("bc").alias("town_bc")
    )


def join_plan_shares(cells_df: DataFrame, plan: Plan) -> DataFrame:
    """Left join ``category``, ``bp_bc`` and ``town_bc`` onto cells; they are null for unplanned products or towns."""
    for axis, shares_df in (
        ("basepack", basepack_shares(plan)),
        ("town", town_shares(plan)),
    ):
        join_keys = ["kpi_month", axis]
        if isinstance(plan, Apportioned):
            cells_df = lookup_join(
                cells_df, shares_df, join_keys, struct(*CELL_KEYS), plan.small
            )
        else:
            cells_df = cells_df.join(shares_df, join_keys, "left")
    return cells_df


def rank_plan_contributions(plan: DataFrame) -> DataFrame:
    """Rank towns and products by their share of each month's target value."""
    shares_df = label_unspecified(plan_shares(plan), "axis_name")
    return add_pareto_ranking(shares_df, ["kpi_month", "axis"], "axis_name").select(
        "kpi_month", *AXIS_KEY, "tgt_cr", "bc", "bc_cum", "order_no"
    )


def build_category_lookup(plan: DataFrame) -> DataFrame:
    """Return each product's reporting category, full category list and conflict flag by month."""
    products_df = (
        plan.where(col("basepack").isNotNull())
        .groupBy("kpi_month", "basepack")
        .agg(sort_array(collect_set("category")).alias("categories"))
    )
    return products_df.select(
        "kpi_month",
        "basepack",
        coalesce_unspecified(get("categories", 0)).alias("category"),
        "categories",
        (size("categories") > 1).alias("conflicting"),
    )


def reconcile_targets(orders: DataFrame, plan: Plan) -> DataFrame:
    """Full outer join invoiced cases to target cases by month and cell."""
    invoiced_df = aggregate_by_month(
        orders, CELL_KEYS, sum_cases("inv_qty").alias("inv_qty_till_date")
    )
    joined_df = invoiced_df.withColumn("traded", lit(True)).join(
        cell_targets(plan).withColumn("planned", lit(True)), MONTH_CELL_KEY, "full"
    )
    match_status = (
        when(col("planned").isNull(), "orders_only")
        .when(col("traded").isNull(), "plan_only")
        .otherwise("both")
    )
    return label_unspecified(joined_df, *CELL_KEYS).select(
        *MONTH_CELL_KEY, match_status.alias("side"), "inv_qty_till_date", "tgt_cs"
    )
