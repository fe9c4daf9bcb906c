"""Row filters and labels shared by the reports."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit

from tradegrid.functions.names import coalesce_unspecified
from tradegrid.functions.periods import date_literal, timestamp_ntz_literal


def filter_non_null_cells(df: DataFrame) -> DataFrame:
    """Keep rows where both ``town`` and ``basepack`` are non-null."""
    return df.where(col("town").isNotNull() & col("basepack").isNotNull())


def label_unspecified(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls in ``columns`` with ``unspecified``. Never label both sides of a join: null keys must not match."""
    return df.withColumns({column: coalesce_unspecified(column) for column in columns})


def filter_date_range(
    lines: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep lines from ``start_date`` to ``end_date``, inclusive. Returns no rows if either is ``None``."""
    return lines.where(
        col("kpi_date").between(date_literal(start_date), date_literal(end_date))
    )


def filter_days(lines: DataFrame, days: Iterable[date | str]) -> DataFrame:
    """Keep lines whose ``kpi_date`` is one of ``days``."""
    return lines.where(col("kpi_date").isin([date_literal(day) for day in days]))


def filter_month_to_date(lines: DataFrame, end_date: date | None) -> DataFrame:
    """Keep lines from the first of the month through ``end_date``."""
    return filter_date_range(lines, end_date and end_date.replace(day=1), end_date)


def in_months(months: Iterable[str]) -> Column:
    """Build a predicate for ``kpi_date`` in ``months`` (``yyyy-MM``), using ranges to allow Parquet pushdown."""
    predicate = lit(False)
    for month in sorted(months):
        month_start = date_literal(date.fromisoformat(f"{month}-01"))
        predicate |= col("kpi_date").between(month_start, last_day(month_start))
    return predicate


def filter_received_before(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep lines received before ``cutoff``, as a run at that time would have seen them."""
    return lines.where(col("received_at") < timestamp_ntz_literal(cutoff))


def get_latest_date(lines: DataFrame) -> date | None:
    """Return the latest ``kpi_date``. Used as a literal, it lets later scans prune the other days' files."""
    return lines.agg(F.max("kpi_date")).first()[0]


def filter_towns(
    df: DataFrame, exclude: DataFrame | None = None, include: DataFrame | None = None
) -> DataFrame:
    """Drop the towns in ``exclude`` and keep only those in ``include``. A null town matches neither list."""
    if include is not None:
        df = df.join(include, "town", "left_semi")
    if exclude is not None:
        df = df.join(exclude, "town", "left_anti")
    return df
