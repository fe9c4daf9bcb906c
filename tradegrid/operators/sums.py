"""Aggregations over raw lines.

Each is a single hash aggregation with a map-side combine, so a heavily skewed cell, town or file
is reduced to a few rows per task before the shuffle.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, trunc, when

from tradegrid.functions.names import CELL_KEYS, OVERALL
from tradegrid.functions.periods import DAY, month_of
from tradegrid.functions.quantities import coalesce_zero, sum_cases
from tradegrid.functions.rows import unpivot_columns
from tradegrid.operators.calendar import PERIOD_KEY, assign_periods, add_period_labels
from tradegrid.operators.slices import label_unspecified

# Identifies a town or a product: ``axis`` is the dimension and ``axis_name`` is its value.
AXIS_KEY = ("axis", "axis_name")


def totals(measures: Sequence[str]) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [sum_cases(measure).alias(measure) for measure in measures]


def null_count_column(measure: str) -> str:
    """Return the name of the ``preaggregate`` output column that counts nulls in ``measure``."""
    return f"{measure}_blanks"


def is_preaggregated(lines: DataFrame, measures: Sequence[str]) -> bool:
    """Return whether ``lines`` was produced by ``preaggregate``."""
    return null_count_column(measures[0]) in lines.columns


def preaggregate(
    lines: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = CELL_KEYS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one row per day and ``keys``, keeping null counts so reports match those from raw lines.

    A union of pre-aggregated rows must be pre-aggregated again. Any ``extra_aggs`` are appended as the last columns.
    """
    null_counts = [
        (
            F.sum(null_count_column(measure))
            if is_preaggregated(lines, measures)
            else count_if(isnull(measure))
        )
        for measure in measures
    ]
    null_count_cols = [
        count.alias(null_count_column(measure))
        for count, measure in zip(null_counts, measures)
    ]
    return lines.groupBy("kpi_date", *keys).agg(
        *totals(measures), *null_count_cols, *extra_aggs
    )


def fill_null_measures(
    lines: DataFrame, measures: Sequence[str], fill_value: Decimal | None
) -> DataFrame:
    """Count each null quantity as ``fill_value``. With ``None`` they stay null, and sums skip them."""
    if fill_value is None:
        return lines

    def fill_measure(measure: str) -> Column:
        if not is_preaggregated(lines, measures):
            return coalesce(measure, lit(fill_value))
        null_count = col(null_count_column(measure))
        return when(null_count == 0, col(measure)).otherwise(
            coalesce_zero(measure) + null_count * lit(fill_value)
        )

    return lines.withColumns({measure: fill_measure(measure) for measure in measures})


def cell_days(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures per day and cell."""
    if is_preaggregated(lines, measures):
        return lines.select("kpi_date", *CELL_KEYS, *measures)
    return lines.groupBy("kpi_date", *CELL_KEYS).agg(*totals(measures))


def aggregate_by_month(
    lines: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per ``kpi_month`` and ``keys``."""
    grouped = lines.groupBy(trunc("kpi_date", "month").alias("kpi_month"), *keys)
    return grouped.agg(*aggregates).withColumn("kpi_month", month_of("kpi_month"))


def sum_by_period(
    lines: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    grains: Sequence[str],
) -> DataFrame:
    """Sum the measures per period and ``keys``, for all grains in one shuffle."""
    with_periods = assign_periods(lines.select("kpi_date", *keys, *measures), grains)
    return add_period_labels(
        with_periods.groupBy(*PERIOD_KEY, *keys).agg(*totals(measures))
    )


def sum_by_cell(
    lines: DataFrame, measures: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Sum the measures per period and cell. Pre-aggregated lines are reused as is for the day grain."""
    if DAY not in grains or not is_preaggregated(lines, measures):
        return sum_by_period(lines, CELL_KEYS, measures, grains)
    daily = add_period_labels(assign_periods(cell_days(lines, measures), [DAY]))
    coarser_grains = [grain for grain in grains if grain != DAY]
    return (
        daily.unionByName(sum_by_period(lines, CELL_KEYS, measures, coarser_grains))
        if coarser_grains
        else daily
    )


def unpivot_axes(df: DataFrame, axes: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Unpivot ``axes`` (town and basepack by default) into ``axis`` and ``axis_name``, one row per axis."""
    return df.select(
        "*", *unpivot_columns({axis: col(axis) for axis in axes}, *AXIS_KEY)
    ).drop(*CELL_KEYS)


def select_axis(df: DataFrame, axis: str) -> DataFrame:
    """Filter to one axis and rename ``axis_name`` to that axis's column name."""
    return (
        df.where(col("axis") == axis).withColumnRenamed("axis_name", axis).drop("axis")
    )


def aggregate_levels(
    df: DataFrame,
    group_col: str,
    aggregates: Sequence[Column],
    levels: Sequence[Sequence[str]],
) -> DataFrame:
    """Compute ``aggregates`` per ``group_col`` for each grouping set of dimension columns in ``levels``.

    Null dimension values are labelled ``unspecified`` and rolled-up dimensions are labelled ``overall``.
    """
    dimensions = list(dict.fromkeys(column for level in levels for column in level))
    grouping_sets = [[group_col, *level] for level in levels]
    grouped = label_unspecified(df, *dimensions).groupingSets(
        grouping_sets, group_col, *dimensions
    )
    labels = {column: coalesce(column, lit(OVERALL)) for column in dimensions}
    return grouped.agg(*aggregates).withColumns(labels)
