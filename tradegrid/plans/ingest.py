"""Ingestion of the mailbox and raw feeds into typed fact tables. Jobs return the table they wrote."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradegrid.functions.names import CELL_KEYS
from tradegrid.jobs.compaction import TARGET_FILE_BYTES, compact_store
from tradegrid.jobs.daily_loads import ARRIVED_ORDERS, append_loads, with_load_date
from tradegrid.jobs.history import (
    append_mailbox,
    summarize_lines_by_source,
    load_history,
)
from tradegrid.jobs.landing import LANDED_LINES, QUARANTINED_LINES
from tradegrid.jobs.ledger import load_arrivals
from tradegrid.jobs.loaded import RESENDS, load_table
from tradegrid.jobs.mailbox_ingest import (
    MAILED_FEEDS,
    MAILED_ORDERS,
    MAILED_REPLENISHMENT,
    MailedFeed,
    ingest_mailbox,
    mailed_feeds,
    rejected_files,
)
from tradegrid.jobs.mailbox_reload import load_mailbox, recovered_lines
from tradegrid.jobs.monthly import feed_store
from tradegrid.jobs.plan_ingest import PLAN_LINES, ingest_plans
from tradegrid.jobs.resend_merge import ORDER_FACTS
from tradegrid.kpis import (
    ORDER_QUANTITIES,
    ORDERS,
    REPLENISHMENT,
    REPLENISHMENT_QUANTITIES,
)
from tradegrid.plans.publishing import DEFAULT_AS_OF
from tradegrid.session import new_temp_path, map_concurrently
from tradegrid.sinks.store import Store, open_store
from tradegrid.sources.feeds import union_extracts
from tradegrid.sources.inputs import Inputs
from tradegrid.sources.mailbox import (
    explain_selection,
    order_attachments,
    replenishment_attachments,
    selected_files,
)
from tradegrid.sources.workbooks import sheet_values, validate_workbooks

# Relaxed matching rules that also accept emails from depots that changed the subject or sheet name.
LENIENT_FEEDS = mailed_feeds(
    order_subject="CCFOT",
    order_spare_sheets=["Export"],
    replenishment_subject="Replenishment",
    replenishment_spare_sheets=["Export"],
)


def _ingest(inputs: Inputs, feed: MailedFeed, store_dir: str | None) -> DataFrame:
    store = open_store(inputs.spark, store_dir)
    ingest_mailbox(store, feed, inputs.table("deliveries"), inputs.table("workbooks"))
    return store.read(feed.lines).drop("file_date", "run_no")


def workbook_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored workbook's values in long format, including files that match no known layout."""
    return sheet_values(Inputs(spark, data_dir).table("workbooks"))


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored file's detected layout and whether it can be loaded."""
    return validate_workbooks(Inputs(spark, data_dir).table("workbooks"))


def order_attachment_selection(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each order email attachment is selected for the monthly run, or why it is skipped."""
    attachments_df = order_attachments(Inputs(spark, data_dir).table("deliveries"))
    return explain_selection(attachments_df, as_of.replace(day=1), as_of).select(
        "message_id", "attachment_no", "file_name", "file_path", "file_date", "status"
    )


def replenishment_attachment_selection(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Select the replenishment files for the monthly run, keeping the latest copy per sent date and file name."""
    attachments_df = replenishment_attachments(
        Inputs(spark, data_dir).table("deliveries")
    )
    return selected_files(attachments_df, as_of.replace(day=1), as_of).select(
        "saved_name", "message_id", "sent_at", "file_path", "copies"
    )


def order_workbook_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the latest copy of each emailed order workbook into a table partitioned by day."""
    lines_df = _ingest(Inputs(spark, data_dir), MAILED_ORDERS, store_dir)
    return lines_df.withColumnRenamed("saved_name", "file_name")


def replenishment_workbook_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the latest copy of each emailed replenishment workbook into a table partitioned by day."""
    return _ingest(Inputs(spark, data_dir), MAILED_REPLENISHMENT, store_dir).drop(
        "message_id"
    )


def mailbox_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest both email feeds and list the files that produced no rows, so that they can be requested again."""
    inputs = Inputs(spark, data_dir)
    root = store_dir or new_temp_path(spark, "feeds")
    deliveries_df = inputs.table("deliveries")
    workbooks_df = inputs.table("workbooks")

    def ingest_and_list_rejected(feed_name: str) -> DataFrame:
        store = feed_store(spark, root, feed_name)
        ingest_mailbox(store, MAILED_FEEDS[feed_name], deliveries_df, workbooks_df)
        return rejected_files(store).select(lit(feed_name).alias("feed"), "*")

    return union_extracts(
        *map_concurrently(spark, ingest_and_list_rejected, MAILED_FEEDS)
    )


def mailbox_settings_replay(
    spark: SparkSession, data_dir: str, feeds: Mapping[str, MailedFeed] = LENIENT_FEEDS
) -> DataFrame:
    """Load the mailbox with the default settings, reload it with ``feeds``, and flag the recovered rows."""
    inputs = Inputs(spark, data_dir)
    root = new_temp_path(spark, "replay")
    before = load_mailbox(inputs, root)
    after = load_mailbox(inputs, root, feeds)
    feed_dfs = [
        recovered_lines(before[name], after[name], feed).withColumn(
            "feed", lit(feed.layout.name)
        )
        for name, feed in feeds.items()
    ]
    source_cols = ["feed", "saved_name", "sheet_row", "message_id", "kpi_date"]
    return union_extracts(*feed_dfs).select(
        *source_cols,
        *CELL_KEYS,
        *ORDER_QUANTITIES,
        *REPLENISHMENT_QUANTITIES,
        "recovered",
    )


def plan_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Load the allocation workbooks for ``month`` (all months by default) into a plan table."""
    store = open_store(spark, store_dir)
    ingest_plans(store, Inputs(spark, data_dir).table("workbooks"), month and [month])
    return store.read(PLAN_LINES).drop("run_no")


def replenishment_landing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Land raw replenishment rows partitioned by day, and return both the landed and quarantined rows."""
    store = open_store(spark, store_dir)
    load_table(store, Inputs(spark, data_dir), REPLENISHMENT)
    return union_extracts(
        store.read(LANDED_LINES), store.read(QUARANTINED_LINES)
    ).select(
        "file_id",
        "kpi_date",
        *CELL_KEYS,
        *REPLENISHMENT_QUANTITIES,
        col("kpi_date").isNull().alias("quarantined"),
        col("report_date").alias("bad_date"),
    )


def order_history_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the emailed files to the landed order history and return monthly cell totals by source."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    load_arrivals(store, "history", inputs.orders(), "kpi_date", load_history)
    append_mailbox(store, inputs.table("deliveries"), inputs.table("workbooks"))
    return summarize_lines_by_source(store)


def order_resend_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert re-sent order files into the fact table, replacing each file's earlier delivery."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, store_dir)
    load_table(store, inputs, ORDERS)
    load_table(store, inputs, RESENDS)
    return store.read(ORDER_FACTS).drop("run_no")


def order_store_compaction(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append the orders in one batch per load date, compact each day's small files, and return all rows."""
    store = open_store(spark, store_dir)
    orders_df = with_load_date(Inputs(spark, data_dir).table(ORDERS))
    load_arrivals(store, "arrivals", orders_df, "load_date", append_loads)
    compact_store(spark, store.root, target_bytes)
    return Store(spark, store.root).read(ARRIVED_ORDERS).drop("run_no")
