"""Assign rows to periods and determine which periods to report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_or,
    broadcast,
    col,
    concat,
    date_add,
    explode,
    getbit,
    lit,
    sequence,
    to_date,
    transform,
    trunc,
    when,
)

from tradegrid.functions.periods import (
    DAY,
    GRAINS,
    PERIOD_KEYS,
    TDP,
    TDP_OFFSETS,
    day_bitmask,
    month_of,
    period_name,
    period_start,
)
from tradegrid.functions.rows import unpivot_columns

# Grouping key for a period; far cheaper to compute per row than the period name.
PERIOD_KEY = ("grain", "period_start")


def assign_periods(df: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Repeat each row once per grain, replacing ``kpi_date`` with the ``PERIOD_KEY`` columns."""
    other_cols = [column for column in df.columns if column != "kpi_date"]
    start_by_grain = {grain: period_start(col("kpi_date"), grain) for grain in grains}
    return df.select(*other_cols, *unpivot_columns(start_by_grain, *PERIOD_KEY))


def add_period_labels(df: DataFrame) -> DataFrame:
    """Replace the ``PERIOD_KEY`` columns with ``kpi_month`` and ``period_name``."""
    grain, start = map(col, PERIOD_KEY)
    label_cols = {
        "kpi_month": month_of(start),
        "period_name": period_name(start, grain),
    }
    return df.withColumns(label_cols).drop(*PERIOD_KEY)


def fed_days(df: DataFrame) -> DataFrame:
    """Return one row per month with data: its ``first_day`` and a bitmask of the days that have rows."""
    by_month = df.groupBy(trunc("kpi_date", "month").alias("first_day"))
    return by_month.agg(bit_or(day_bitmask("kpi_date")).alias("fed_days"))


def get_reporting_periods(df: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return the periods to report: each day with data, plus the MTD and all three TDPs of those months."""
    grain, offset = col("grain"), col("offset")
    is_period_start = (
        when(grain == DAY, getbit("fed_days", offset + 1) == 1)
        .when(grain == TDP, offset.isin(*TDP_OFFSETS))
        .otherwise(offset == 0)
    )
    periods_df = (
        fed_days(df)
        .withColumn("offset", explode(sequence(lit(0), lit(30))))
        .withColumn("grain", explode(lit(list(grains))))
        .where(is_period_start)
    )
    start = date_add("first_day", offset)
    return periods_df.select(
        month_of(start).alias("kpi_month"),
        period_name(start, grain).alias("period_name"),
        grain,
    )


def add_missing_tdps(period_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each TDP missing from a month in ``period_df``, without rescanning the source."""
    row_period = col("period_name")
    metric_cols = [column for column in period_df.columns if column not in PERIOD_KEYS]
    first_day = to_date(concat("kpi_month", lit("-01")))
    tdp_names = transform(
        lit(list(TDP_OFFSETS)), lambda offset: period_name(first_day + offset, lit(TDP))
    )
    exploded_df = period_df.withColumn(
        "due", explode(array_append(tdp_names, row_period))
    )
    return exploded_df.groupBy("kpi_month", col("due").alias("period_name")).agg(
        *[
            F.max(when(col("due") == row_period, col(metric))).alias(metric)
            for metric in metric_cols
        ]
    )


def build_date_spine(months_df: DataFrame, end_date_col: str) -> DataFrame:
    """Expand each row to one row per ``kpi_date``, from the first of the month through ``end_date_col``."""
    dates = sequence(trunc(end_date_col, "month"), col(end_date_col))
    return months_df.withColumn("kpi_date", explode(dates)).drop(end_date_col)


def join_calendar(
    df: DataFrame, period_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a table that has one row per day, period or month.

    Such a table has at most 35 rows per month regardless of feed size, so it is the only kind
    of table that the reports broadcast without a size check.
    """
    return df.join(broadcast(period_df), on, how)
