"""Incrementally update fact tables from emails and re-sent files, which may arrive out of order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradegrid.jobs.mailbox_ingest import FILES, MailedFeed, ingest_mailbox
from tradegrid.jobs.resend_merge import merge_resends
from tradegrid.sinks.store import RunMetadata, Store
from tradegrid.sources.inputs import empty_table
from tradegrid.streaming.runner import follow


def start_mailbox_stream(
    deliveries_df: DataFrame,
    read_workbooks: Callable[[], DataFrame],
    feed: MailedFeed,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest a feed's workbooks as their emails arrive. A newer version of a file replaces the older one's lines.

    ``read_workbooks`` is called for every micro-batch, so that files stored after the query started are found.
    A workbook stored after its email was processed is picked up by the next micro-batch or on restart.
    """

    def ingest_batch(batch_df: DataFrame, _: RunMetadata) -> None:
        # The store already tracks ingested files, so replaying a batch is idempotent.
        ingest_mailbox(store, feed, batch_df, read_workbooks())

    if store.partitions(FILES):
        ingest_batch(empty_table(store.spark, "deliveries"), {})
    return follow(deliveries_df, store, {"ingest": ingest_batch}, trigger_interval)


def start_resends_stream(
    resends_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert re-sent order files. An older delivery that arrives after a newer one is ignored."""

    def upsert_batch(batch_df: DataFrame, marks: RunMetadata) -> None:
        merge_resends(store, batch_df, in_parts=True, marks=marks)

    return follow(resends_df, store, {"upsert": upsert_batch}, trigger_interval)
