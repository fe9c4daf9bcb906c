"""Queries that summarise the monthly plan and compare it with actuals."""

from pyspark.sql import DataFrame, SparkSession

from tradegrid.operators.progress import compute_plan_exposure
from tradegrid.operators.targets import (
    build_category_lookup,
    rank_plan_contributions,
    reconcile_targets,
    target_totals,
)
from tradegrid.sources.inputs import Inputs


def _rename_to_plan_month(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("kpi_month", "plan_month")


def plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly targets per cell, with town and product subtotals and a grand total."""
    return _rename_to_plan_month(target_totals(Inputs(spark, data_dir).plan()))


def plan_contribution_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank towns and products by contribution to each month's plan, with individual and cumulative shares."""
    return _rename_to_plan_month(
        rank_plan_contributions(Inputs(spark, data_dir).plan())
    )


def basepack_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's reporting category and any other categories assigned to it in the plan."""
    return _rename_to_plan_month(build_category_lookup(Inputs(spark, data_dir).plan()))


def plan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly invoiced cases with targets, including unplanned orders and targets with no orders."""
    inputs = Inputs(spark, data_dir)
    return reconcile_targets(inputs.orders(), inputs.plan())


def flagged_plan_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portion of each town's target value in cells whose monthly fill rate is flagged."""
    inputs = Inputs(spark, data_dir)
    return compute_plan_exposure(inputs.orders(), inputs.plan())
