"""Tests that streams converge to the batch result regardless of micro-batch boundaries, arrival order or restarts."""

import pytest
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.stops import get_file_mtimes
from tests.support.tables import append_parquet_file, order, stock, target, write_tables
from tradegrid import Inputs
from tradegrid.sinks.store import Store
from tradegrid.sources.feeds import load_order_invoice, load_replenishment
from tradegrid.streaming.orders import STREAKS, start_streaks_stream
from tradegrid.streaming.stock import STOCK_POSITIONS, start_stock_positions_stream


def test_late_data_breaks_and_restores_streak_in_running_stream(spark, tmp_path):
    low_fill_orders = [
        order(f"2024-02-0{day}", "North", "Soap", 10, 5) for day in range(1, 7)
    ]
    data_dir = write_tables(tmp_path / "data", order_invoice=low_fill_orders)
    store = Store(spark, tmp_path / "store")
    stream_df = load_order_invoice(Inputs(spark, data_dir).stream("order_invoice"))
    query = start_streaks_stream(stream_df, store, interval="0 seconds")

    def ingest_and_get_streaks(*late_rows):
        append_parquet_file(
            data_dir,
            "order_invoice",
            [
                order(day, "North", "Soap", *quantities)
                for day, *quantities in late_rows
            ],
        )
        query.processAllAvailable()
        return collect_rows(store.read(STREAKS), "streak_days", "alerting")

    try:
        assert ingest_and_get_streaks(("2024-01-31", 10, 0)) == [(6, True)]
        assert ingest_and_get_streaks(("2024-02-04", 0, 4)) == [(2, False)]
        assert ingest_and_get_streaks(("2024-02-04", 1, 0)) == [(6, True)]
        assert ingest_and_get_streaks(("2024-03-01", 1, 0)) == [(1, False)]
    finally:
        query.stop()


def test_stock_stream_rewrites_only_buckets_with_changed_positions(spark, tmp_path):
    initial_rows = [
        stock("10 Feb 2024", f"Town {i}", "Soap", 1, 1, 1) for i in range(40)
    ]
    data_dir = write_tables(tmp_path / "data", replenishment=initial_rows)
    store = Store(spark, tmp_path / "store")

    def ingest_and_get_mtimes(rows, buckets):
        append_parquet_file(data_dir, "replenishment", rows)
        stream_df = load_replenishment(Inputs(spark, data_dir).stream("replenishment"))
        start_stock_positions_stream(
            stream_df, store, buckets=buckets
        ).awaitTermination()
        return get_file_mtimes(store.folders(STOCK_POSITIONS)).items()

    initial_mtimes = ingest_and_get_mtimes([], buckets=24)
    assert (
        ingest_and_get_mtimes(
            [stock("9 Feb 2024", *row[3:5], 5, 5, 5) for row in initial_rows],
            buckets=24,
        )
        == initial_mtimes
    )
    updated_mtimes = ingest_and_get_mtimes(
        [stock("11 Feb 2024", "Town 7", "Soap", 1, 1, 9)], buckets=5
    )
    assert (
        len(initial_mtimes) > 12
        and len({path.parent.name for path, _ in initial_mtimes ^ updated_mtimes}) == 1
    )
    assert_rows_equal(
        store.read(STOCK_POSITIONS).groupBy("stock").count(), [(1, 39), (9, 1)]
    )
