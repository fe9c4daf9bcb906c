"""Store raw order lines unchanged, in one load per arrival date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, to_date

from tradegrid.functions.periods import date_literal
from tradegrid.functions.rows import checksum_agg
from tradegrid.kpis import ORDERS
from tradegrid.sinks.store import Store, TableSpec, TableWrite
from tradegrid.sources.schemas import SCHEMAS

ARRIVED_ORDERS = TableSpec(
    "arrived_orders", f"load_date date, {SCHEMAS[ORDERS]}", partition_by=("kpi_date",)
)

_LOAD_MARKER_PREFIX = "load "


def with_load_date(raw_orders: DataFrame) -> DataFrame:
    """Add a ``load_date`` column derived from ``received_at``."""
    return raw_orders.withColumn("load_date", to_date("received_at"))


def get_appended_load_dates(store: Store) -> list[date]:
    """Return the load dates already ingested into the store, oldest first."""
    load_dates = (
        key.removeprefix(_LOAD_MARKER_PREFIX)
        for key in store.marks
        if key.startswith(_LOAD_MARKER_PREFIX)
    )
    return sorted(map(date.fromisoformat, load_dates))


def append_loads(store: Store, raw_orders: DataFrame) -> None:
    """Append ``raw_orders`` as one load per arrival date, in a single write without a shuffle.

    Loads already stored with the same checksum are skipped. A load whose checksum has changed, for example because
    it was first ingested before the day ended, replaces the stored one.
    """
    orders_df = ARRIVED_ORDERS.conform(with_load_date(raw_orders))
    marker_key = concat(lit(_LOAD_MARKER_PREFIX), col("load_date").cast("string"))
    load_checksums = (
        orders_df.groupBy(marker_key)
        .agg(checksum_agg(orders_df.columns).cast("string"))
        .collect()
    )
    pending = {
        key: checksum
        for key, checksum in load_checksums
        if store.marks.get(key) != checksum
    }
    if not pending:
        return
    is_pending = col("load_date").isin(
        [date_literal(key.removeprefix(_LOAD_MARKER_PREFIX)) for key in sorted(pending)]
    )
    output_df = orders_df.where(is_pending)
    stale_partitions = set()
    if pending.keys() & store.marks.keys():
        stale_partitions = ARRIVED_ORDERS.partitions_of(
            store.read(ARRIVED_ORDERS).where(is_pending)
        )
        output_df = output_df.union(
            ARRIVED_ORDERS.conform(
                store.read(ARRIVED_ORDERS, stale_partitions).where(~is_pending)
            )
        )
    store.commit(
        TableWrite(
            ARRIVED_ORDERS,
            output_df,
            stale_partitions,
            clustered=True,
            load_by="load_date",
        ),
        marks=pending,
    )
