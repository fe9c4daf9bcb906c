"""Access to the input tables in the landing directory."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode

from tradegrid.files import matching_paths
from tradegrid.functions.dates import has_month_suffix, parse_report_date
from tradegrid.functions.names import normalize_name
from tradegrid.functions.periods import month_name
from tradegrid.kpis import ORDERS, REPLENISHMENT
from tradegrid.operators.slices import filter_days, in_months
from tradegrid.sources.feeds import load_order_invoice, load_replenishment, load_targets
from tradegrid.sources.schemas import SCHEMAS, conform_columns
from tradegrid.sources.workbooks import read_workbook_folder

# Names of the manually maintained lists in the ``town_lists`` table.
NATIONAL_EXCLUDE = "national_exclude"
ALERT_EXCLUDE = "alert_exclude"
ALERT_FOCUS = "alert_focus"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty table, for reports built without a plan or town lists. Spark optimizes away joins with it."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


class Inputs:
    """Reads input tables from ``<folder>/<table>.parquet``, which may be a file or a directory.

    Workbooks may instead be plain files under ``<folder>/workbooks/``.

    A table's schema is validated, and its files listed, on first access. All outputs built from
    one ``Inputs`` instance therefore see the same files, even if more arrive in the meantime.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._days: dict[str, list[date]] = {}

    def table(self, name: str) -> DataFrame:
        """Return the raw table, conformed to its declared schema."""
        if name not in self._tables:
            if name == "workbooks" and self.holds(name):
                df = read_workbook_folder(self.spark, f"{self.folder}/{name}")
            else:
                df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
            self._tables[name] = conform_columns(df, name)
        return self._tables[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream with the declared schema.

        Existing files are validated first, because a missing column would silently be read as null.
        """
        try:
            self.table(name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a plain path to be a directory; a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def orders(self) -> DataFrame:
        """Return normalized order lines."""
        return load_order_invoice(self.table(ORDERS))

    def replenishment(self) -> DataFrame:
        """Return normalized replenishment lines that have a valid date."""
        return load_replenishment(self.table(REPLENISHMENT))

    def lines(self, feed: str) -> DataFrame:
        """Return ``orders`` or ``replenishment``, given the feed's table name."""
        return {ORDERS: self.orders, REPLENISHMENT: self.replenishment}[feed]()

    def line_parts(self, feed: str) -> dict[str, DataFrame]:
        """Return the full tables that are unioned into the feed's ``lines``, keyed by source name."""
        return {"raw": self.lines(feed)}

    def days(self, feed: str) -> list[date]:
        """Return the feed's distinct dates in ascending order."""
        if self._dated_by_text(feed):
            return sorted(set(self._report_days.values()))
        if feed not in self._days:
            self._days[feed] = sorted(
                day
                for (day,) in self.lines(feed).select("kpi_date").distinct().collect()
            )
        return self._days[feed]

    def months(
        self, feed: str, candidate_months: Collection[str] | None = None
    ) -> list[str]:
        """Return the feed's distinct months in ascending order, scanning only ``candidate_months`` if given."""
        if candidate_months is None:
            return sorted(set(map(month_name, self.days(feed))))
        days_df = self.lines_in(feed, candidate_months).select("kpi_date").distinct()
        return sorted({month_name(day) for (day,) in days_df.collect()})

    def lines_in(self, feed: str, months: Collection[str]) -> DataFrame:
        """Return the feed's lines for the given months, using a filter that is pushed down to the Parquet scan."""
        df = self.lines(feed).where(in_months(months))
        return (
            df.where(has_month_suffix(col("report_date"), months))
            if self._dated_by_text(feed)
            else df
        )

    def lines_on(self, feed: str, days: Collection[date]) -> DataFrame:
        """Return the feed's lines for the given days, using a filter that is pushed down to the Parquet scan."""
        if self._dated_by_text(feed):
            date_strings = sorted(
                date_string
                for date_string, day in self._report_days.items()
                if day in days
            )
            return self.lines(feed).where(col("report_date").isin(date_strings))
        return filter_days(self.lines(feed), days)

    def plan(self) -> DataFrame:
        """Return the normalized monthly plan."""
        return load_targets(self.table("targets"))

    def plan_parts(self) -> dict[str, DataFrame]:
        """Like ``line_parts``, for the plan. For each month, the last table that contains it takes precedence."""
        return {"raw": self.plan()}

    def towns(self, list_name: str) -> DataFrame:
        """Return the towns on the given list, possibly with duplicates. Empty if ``town_lists`` does not exist."""
        has_lists = self.holds("town_lists.parquet")
        lists_df = (
            self.table("town_lists")
            if has_lists
            else empty_table(self.spark, "town_lists")
        )
        towns_df = lists_df.where(col("list_name") == list_name)
        return towns_df.select(normalize_name("town").alias("town"))

    def holds(self, name: str) -> bool:
        """Return whether the input directory contains a file or directory with this name."""
        return bool(matching_paths(self.spark, f"{self.folder}/{name}"))

    def _dated_by_text(self, feed: str) -> bool:
        return "report_date" in self.lines(feed).columns

    @cached_property
    def _report_days(self) -> dict[str, date]:
        """Map each valid ``report_date`` string to its date. A date has at most 16 string representations."""
        date_strings_df = self.table(REPLENISHMENT).select("report_date").distinct()
        # A filter here would be pushed below the distinct, and would parse every row.
        parsed_date = explode(
            array_compact(array(parse_report_date(col("report_date"))))
        )
        return dict(date_strings_df.select("report_date", parsed_date).collect())
