"""Prepare raw feed rows for the operators by parsing dates and upper-casing names.

These transformations work on landing tables, rows decoded from workbooks and streaming DataFrames.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tradegrid.functions.dates import parse_report_date
from tradegrid.functions.names import CELL_KEYS, normalize_name


def normalize_names(df: DataFrame, *columns: str) -> DataFrame:
    """Upper-case the values in the given columns."""
    return df.withColumns({column: normalize_name(column) for column in columns})


def load_order_invoice(raw_df: DataFrame) -> DataFrame:
    """Normalize order lines, the input to the fill rate and achievement KPIs."""
    return normalize_names(raw_df, *CELL_KEYS)


def parse_replenishment_dates(raw_df: DataFrame) -> DataFrame:
    """Normalize replenishment lines and add ``kpi_date``, which is null if ``report_date`` cannot be parsed."""
    # Explode a one-element array so that each string is parsed once. A plain projection would be
    # inlined into every downstream filter on the date.
    kpi_date = explode(array(parse_report_date(col("report_date"))))
    return normalize_names(raw_df.withColumn("kpi_date", kpi_date), *CELL_KEYS)


def load_replenishment(raw_df: DataFrame) -> DataFrame:
    """Return replenishment lines with a valid date, the input to the quality of mix and stock KPIs."""
    return parse_replenishment_dates(raw_df).where(col("kpi_date").isNotNull())


def load_targets(raw_df: DataFrame) -> DataFrame:
    """Normalize plan rows and rename ``plan_month`` to ``kpi_month``, the join key used by the reports."""
    return normalize_names(raw_df, "category", *CELL_KEYS).withColumnRenamed(
        "plan_month", "kpi_month"
    )


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), extracts
    )
