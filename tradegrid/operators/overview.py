"""Compute headline metrics for several KPIs in a single pass over one feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    date_add,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tradegrid.functions.periods import (
    TDP,
    day_bitmask,
    period_name,
    explode_month_periods,
)
from tradegrid.functions.quantities import sum_cases
from tradegrid.kpis import Kpi
from tradegrid.operators.calendar import join_calendar
from tradegrid.operators.sums import aggregate_by_month, totals
from tradegrid.operators.targets import MONTH_CELL_KEY, cell_targets


def _unpivot_kpis(columns_by_kpi: Mapping[Kpi, Mapping[str, Column]]) -> Column:
    structs = [
        struct(
            lit(kpi.name).alias("kpi"),
            *(value.alias(name) for name, value in columns.items()),
        )
        for kpi, columns in columns_by_kpi.items()
    ]
    return inline(array(*structs))


def _build_partial_aggregates(
    lines: DataFrame, plan: DataFrame, kpis: Sequence[Kpi]
) -> DataFrame:
    """Build partial sums, named ``<kpi>_<metric>``, that apply to every period overlapping their ``days`` bitmask.

    Measures are summed per town and day. A target needs only the days on which its cell traded, so
    cells are shuffled as one row per month, with a bitmask of those days.
    """
    grouping_key = struct("kpi_date", lit(None).cast("string").alias("basepack"))
    target_cols = {
        f"{kpi.name}_{kpi.target}": col(kpi.target) for kpi in kpis if kpi.target
    }
    if target_cols:
        grouping_key = explode(
            array(
                grouping_key,
                struct(lit(None).cast("date").alias("kpi_date"), "basepack"),
            )
        )
    sum_exprs = [
        sum_cases(
            when(isnotnull("key.kpi_date"), coalesce(measure, lit(kpi.null_fill)))
        ).alias(f"{kpi.name}_{measure}")
        for kpi in kpis
        for measure in kpi.measures
    ]
    keyed = lines.withColumn("key", grouping_key)
    group_cols = [
        col("key.kpi_date").alias("day"),
        "town",
        col("key.basepack").alias("basepack"),
    ]
    partials = aggregate_by_month(
        keyed, group_cols, bit_or(day_bitmask("kpi_date")).alias("days"), *sum_exprs
    )
    return (
        partials.join(cell_targets(plan), MONTH_CELL_KEY, "left").withColumns(
            target_cols
        )
        if target_cols
        else partials
    )


def build_national_overview(
    lines: DataFrame, plan: DataFrame, kpis: Sequence[Kpi], excluded_towns: DataFrame
) -> DataFrame:
    """Return the equivalent of ``compute_national_metrics`` for each of ``kpis``, identified by the ``kpi`` column."""
    exclusions = excluded_towns.select("town", lit(True).alias("excluded")).distinct()
    partials = (
        _build_partial_aggregates(lines, plan, kpis)
        .join(exclusions, "town", "left")
        .select("*", explode_month_periods())
    )
    in_period = col("days").bitwiseAND(col("period_days")) != 0
    scopes = {
        "national_value": in_period,
        "value_excluding": in_period & isnull("excluded"),
    }

    def aggregate_kpi(kpi: Kpi, condition: Column) -> Column:
        return kpi.value(
            lambda metric: F.sum(when(condition, col(f"{kpi.name}_{metric}")))
        ).cast("double")

    kpi_exprs = [
        aggregate_kpi(kpi, condition).alias(f"{kpi.name}_{scope}")
        for kpi in kpis
        for scope, condition in scopes.items()
    ]
    # All of a month's ten-day periods are reported, even those with no lines.
    periods = (
        partials.where(in_period | (col("grain") == TDP))
        .groupBy("kpi_month", "grain", "offset")
        .agg(*kpi_exprs)
    )

    period_label = period_name(
        date_add(to_date("kpi_month"), col("offset")), col("grain")
    ).alias("period_name")
    columns_by_kpi = {
        kpi: {
            "due": col("grain").isin(*kpi.grains),
            **{scope: col(f"{kpi.name}_{scope}") for scope in scopes},
        }
        for kpi in kpis
    }
    return (
        periods.select(period_label, _unpivot_kpis(columns_by_kpi))
        .where("due")
        .select("kpi", "period_name", *scopes)
    )


def build_benchmark_overview(
    lines: DataFrame, plan: DataFrame, ratio_cols: Mapping[Kpi, tuple[str, str]]
) -> DataFrame:
    """Return each KPI's benchmark, as in ``compute_month_benchmark``, with its ``numerator`` and ``denominator``."""
    monthly = aggregate_by_month(
        lines,
        [],
        *totals(sorted({measure for kpi in ratio_cols for measure in kpi.measures})),
    )
    if target_cols := sorted({kpi.target for kpi in ratio_cols if kpi.target}):
        monthly = join_calendar(
            monthly, plan.groupBy("kpi_month").agg(*totals(target_cols)), "kpi_month"
        )
    columns_by_kpi = {
        kpi: {
            "numerator": col(numerator),
            "denominator": col(denominator),
            "benchmark": kpi.value(),
        }
        for kpi, (numerator, denominator) in ratio_cols.items()
    }
    unpivoted = monthly.select("kpi_month", _unpivot_kpis(columns_by_kpi))
    return unpivoted.select("kpi", "kpi_month", "numerator", "denominator", "benchmark")
