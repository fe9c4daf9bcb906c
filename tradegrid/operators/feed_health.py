"""Data quality checks on the feeds: gaps, late arrivals, invalid rows and mismatched names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    getbit,
    isnull,
    last_day,
    least,
    lit,
    make_dt_interval,
    to_date,
    trim,
    when,
    xxhash64,
)

from tradegrid.functions.dates import parse_report_date
from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import TDP, period_name, period_start
from tradegrid.functions.quantities import coalesce_zero
from tradegrid.functions.rows import any_of
from tradegrid.kpis import FILL_RATE
from tradegrid.operators.calendar import join_calendar, build_date_spine
from tradegrid.operators.slices import label_unspecified
from tradegrid.operators.sums import (
    AXIS_KEY,
    unpivot_axes,
    aggregate_by_month,
    fill_null_measures,
)
from tradegrid.sources.feeds import union_extracts


def build_delivery_calendar(feed_df: DataFrame, grace_days: int = 1) -> DataFrame:
    """Return row counts, file counts and delays for every day of the feed's months, up to its latest date."""
    delay_days = datediff(to_date("received_at"), "kpi_date")
    daily_df = feed_df.groupBy("kpi_date").agg(
        count("*").alias("row_count"),
        count_distinct("file_id").alias("file_count"),
        count_if(delay_days > grace_days).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    months_df = aggregate_by_month(feed_df, [], F.max("kpi_date").alias("last_fed"))
    latest_date = months_df.agg(F.max("last_fed")).scalar()
    spine_df = build_date_spine(
        months_df.select(least(last_day("last_fed"), latest_date).alias("end")), "end"
    )
    tdp_name = period_name(period_start(col("kpi_date"), TDP), lit(TDP))
    return join_calendar(spine_df, daily_df, "kpi_date").select(
        "kpi_date",
        tdp_name.alias("tdp_name"),
        *[
            coalesce_zero(column).alias(column)
            for column in ("row_count", "file_count", "late_rows")
        ],
        "max_delay_days",
    )


def count_file_errors(raw_df: DataFrame, quantities: Sequence[str]) -> DataFrame:
    """For each file of a raw feed, count the rows with each type of error that distorts the reports.

    Finding duplicates needs a shuffle, which carries only the file ID, error bitmask and a 128-bit row hash.
    """
    name_cols = [col(name) for name in CELL_KEYS]
    qty_cols = [col(name) for name in quantities]
    checks = {
        "null_name_rows": [name.isNull() for name in name_cols],
        "padded_name_rows": [name != trim(name) for name in name_cols],
        "null_qty_rows": [qty.isNull() for qty in qty_cols],
        "negative_qty_rows": [qty < 0 for qty in qty_cols],
        "undated_rows": (
            [parse_report_date(col("report_date")).isNull()]
            if "report_date" in raw_df.columns
            else []
        ),
    }
    error_mask = sum(
        when(any_of(conditions), 1 << bit).otherwise(0)
        for bit, conditions in enumerate(checks.values())
    )
    # xxhash64 skips nulls, so hash each column's null flag as well.
    hash_inputs = [*raw_df.columns, *map(isnull, raw_df.columns)]
    row_hash = xxhash64(*hash_inputs).alias("forward"), xxhash64(
        *reversed(hash_inputs)
    ).alias("backward")
    deduped_df = raw_df.groupBy("file_id", *row_hash, error_mask.alias("faults")).agg(
        count("*").alias("copies")
    )
    return deduped_df.groupBy("file_id").agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *[
            coalesce_zero(F.sum(getbit("faults", lit(bit)) * col("copies"))).alias(
                check_name
            )
            for bit, check_name in enumerate(checks)
        ],
    )


def find_name_mismatches(
    orders: DataFrame, replenishment: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return, per month, the towns and products that appear in some but not all of the three tables."""
    keys = ["kpi_month", *AXIS_KEY]
    row_count = count("*")
    count_cols = ("plan_rows", "order_rows", "stock_rows")
    unioned_df = union_extracts(
        unpivot_axes(plan).groupBy(*keys).agg(row_count.alias("plan_rows")),
        aggregate_by_month(
            unpivot_axes(orders), AXIS_KEY, row_count.alias("order_rows")
        ),
        aggregate_by_month(
            unpivot_axes(replenishment), AXIS_KEY, row_count.alias("stock_rows")
        ),
    )
    counts_df = unioned_df.groupBy(*keys).agg(
        *[coalesce_zero(F.sum(column)).alias(column) for column in count_cols]
    )
    return label_unspecified(counts_df.where(least(*count_cols) == 0), "axis_name")


def find_stale_town_figures(orders: DataFrame, run_hour: int = 9) -> DataFrame:
    """Return towns whose write-once daily fill rate was published before late-arriving rows were received.

    A day is published by the first daily run, at ``run_hour``, after any of its rows has arrived.
    """
    run_offset = make_dt_interval(hours=lit(run_hour))
    run_date = date_add(to_date(F.min("received_at") - run_offset), 1)
    runs_df = orders.groupBy("kpi_date").agg(
        (run_date.cast("timestamp_ntz") + run_offset).alias("published_at")
    )
    filled_df = fill_null_measures(orders, FILL_RATE.measures, FILL_RATE.null_fill)
    is_on_time = col("received_at") < col("published_at")
    published_rate = FILL_RATE.value(
        lambda quantity: F.sum(when(is_on_time, col(quantity)))
    )
    town_rates_df = (
        join_calendar(filled_df, runs_df, "kpi_date")
        .groupBy("kpi_date", "town", "published_at")
        .agg(
            count_if(~is_on_time).alias("late_rows"),
            published_rate.alias("published_rate"),
            FILL_RATE.value(F.sum).alias("final_rate"),
        )
    )
    return label_unspecified(town_rates_df.where(col("late_rows") > 0), "town")
