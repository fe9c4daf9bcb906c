"""Combine the landed order history and subsequent emailed files in a single order table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.rows import checksum_agg
from tradegrid.jobs.mailbox_ingest import (
    MAILED_ORDERS,
    ORDER_LINES,
    UNMAILED,
    ingest_mailbox,
)
from tradegrid.jobs.splits import stage_in_small_splits
from tradegrid.kpis import ORDER_QUANTITIES
from tradegrid.operators.slices import filter_days, label_unspecified
from tradegrid.operators.sums import aggregate_by_month, totals
from tradegrid.sinks.store import Store, TableWrite

_MAIL_COLUMNS = ("saved_name", "sheet_row", "message_id", "file_date")


def load_history(store: Store, orders: DataFrame) -> None:
    """Load the days whose landed order lines are new or changed, setting the email metadata columns to null.

    Emailed lines for the same days are in separate partitions, and are neither read nor rewritten.
    """
    checksum = checksum_agg([*CELL_KEYS, *ORDER_QUANTITIES]).cast("string")
    daily_checksums = (
        orders.groupBy(col("kpi_date").cast("string")).agg(checksum).collect()
    )
    changed_days = {
        day: checksum
        for day, checksum in daily_checksums
        if store.marks.get(f"history {day}") != checksum
    }
    if not changed_days:
        return
    partitions = [(day, str(UNMAILED)) for day in changed_days]
    landed_df = filter_days(orders, changed_days).withColumns(
        dict.fromkeys(_MAIL_COLUMNS, lit(None))
    )
    markers = {f"history {day}": checksum for day, checksum in changed_days.items()}
    store.commit(
        TableWrite(ORDER_LINES, landed_df, partitions, clustered=True), marks=markers
    )


def append_mailbox(
    store: Store, deliveries_df: DataFrame, workbooks_df: DataFrame
) -> None:
    """Append the order files not yet recorded as loaded. Existing rows are never overwritten."""
    ingest_mailbox(
        store, MAILED_ORDERS, deliveries_df, workbooks_df, replace_loaded=False
    )


def summarize_lines_by_source(store: Store) -> DataFrame:
    """Return the landed and emailed row counts and the quantity totals for each month and cell."""
    summary_df = aggregate_by_month(
        store.read(ORDER_LINES),
        CELL_KEYS,
        count_if(col("message_id").isNull()).alias("landed_rows"),
        count("message_id").alias("mailed_rows"),
        *totals(ORDER_QUANTITIES),
    )
    return label_unspecified(stage_in_small_splits(summary_df), *CELL_KEYS)
