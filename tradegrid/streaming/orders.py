"""Streaming tables built from the order feed.

Both streams first add each micro-batch's daily per-cell aggregates to ``ORDER_DAYS``, then update
their output table from the day partitions that received new rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, col, lit, max_by, trunc, when
from pyspark.sql.streaming import StreamingQuery

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import day_bitmask, month_name, run_ending_on
from tradegrid.functions.quantities import coalesce_zero
from tradegrid.kpis import ORDER_QUANTITIES
from tradegrid.operators.progress import target_progress
from tradegrid.operators.slices import filter_non_null_cells
from tradegrid.operators.streaks import DEFAULT_RULE, StreakRule, low_day_bits
from tradegrid.operators.sums import aggregate_by_month
from tradegrid.sinks.store import RunMetadata, Partition, Store, TableSpec, TableWrite
from tradegrid.streaming.runner import (
    TOWN_BUCKETS,
    days_table,
    follow_days,
    upsert_cells,
)

ORDER_DAYS = days_table(ORDER_QUANTITIES)
# ``known_days`` and ``low_days`` are bitmasks of the days in the month of ``last_date``.
STREAKS = TableSpec(
    "streaks",
    "town string, basepack string, last_date date, streak_days int, alerting boolean, "
    "known_days bigint, low_days bigint, bucket int",
    partition_by=("bucket",),
)
TARGET_PROGRESS = TableSpec(
    "target_progress",
    "kpi_month string, town string, basepack string, inv_qty decimal(38,6), tgt_cs decimal(38,6), "
    "achievement double, reached_on date",
    partition_by=("kpi_month",),
)


def _get_current_streaks(monthly_df: DataFrame, rule: StreakRule) -> DataFrame:
    """Return each cell's latest month, with the streak ending on its ``last_date``."""
    latest_bitmasks = [
        max_by(col_name, "last_date").alias(col_name)
        for col_name in ("known_days", "low_days")
    ]
    latest_df = monthly_df.groupBy(*CELL_KEYS).agg(
        F.max("last_date").alias("last_date"), *latest_bitmasks
    )
    streak_days = run_ending_on(col("low_days"), "last_date")
    return latest_df.withColumns(
        {"streak_days": streak_days, "alerting": streak_days >= rule.days}
    )


def _merge_streaks(rule: StreakRule, stored: DataFrame, judged: DataFrame) -> DataFrame:
    """Merge newly evaluated days into the stored streaks, overwriting the stored flags for those days."""

    def aggregate_bitmask(col_name: str, is_new: bool) -> Column:
        return coalesce_zero(bit_or(when(col("new") == is_new, col(col_name))))

    retained_low_days = aggregate_bitmask("low_days", is_new=False).bitwiseAND(
        bitwise_not(aggregate_bitmask("known_days", is_new=True))
    )
    combined_df = stored.withColumn("new", lit(False)).unionByName(
        judged.withColumn("new", lit(True))
    )
    monthly_df = combined_df.groupBy(*CELL_KEYS, trunc("last_date", "month")).agg(
        F.max("last_date").alias("last_date"),
        bit_or("known_days").alias("known_days"),
        retained_low_days.bitwiseOR(aggregate_bitmask("low_days", is_new=True)).alias(
            "low_days"
        ),
    )
    return _get_current_streaks(monthly_df, rule)


def start_streaks_stream(
    orders_df: DataFrame,
    store: Store,
    rule: StreakRule = DEFAULT_RULE,
    interval: str | None = None,
    buckets: int = TOWN_BUCKETS,
) -> StreamingQuery:
    """Start a stream that maintains each cell's streak of consecutive low days in ``STREAKS``.

    A streak ends on the cell's own latest day and is limited to that month. Only days that received
    new rows are re-evaluated, so a late-arriving row can extend or break a streak without reading
    the rest of the month.
    """

    def update_streaks(
        changed_partitions: set[Partition], run_metadata: RunMetadata
    ) -> None:
        monthly_df = aggregate_by_month(
            store.read(ORDER_DAYS, changed_partitions),
            CELL_KEYS,
            F.max("kpi_date").alias("last_date"),
            bit_or(day_bitmask("kpi_date")).alias("known_days"),
            low_day_bits(rule.threshold).alias("low_days"),
        )
        streaks_df = _get_current_streaks(monthly_df, rule)
        upsert_cells(
            store,
            STREAKS,
            streaks_df,
            partial(_merge_streaks, rule),
            buckets,
            run_metadata,
        )

    return follow_days(
        filter_non_null_cells(orders_df),
        ORDER_QUANTITIES,
        store,
        update_streaks,
        interval,
    )


def start_target_progress_stream(
    orders_df: DataFrame, plan_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each planned cell's achievement and target-reached date in ``TARGET_PROGRESS``."""

    def update_progress(
        changed_partitions: set[Partition], run_metadata: RunMetadata
    ) -> None:
        months = sorted({month_name(*partition) for partition in changed_partitions})
        progress_df = target_progress(
            store.read_months(ORDER_DAYS, months),
            plan_df.where(col("kpi_month").isin(months)),
        )
        overwrite_partitions = [(month,) for month in months]
        store.commit(
            TableWrite(TARGET_PROGRESS, progress_df, replacing=overwrite_partitions),
            marks=run_metadata,
        )

    return follow_days(
        filter_non_null_cells(orders_df),
        ORDER_QUANTITIES,
        store,
        update_progress,
        interval,
    )
