"""Tests for daily loads, file compaction, and the layout that limits how much data a resend rewrites."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.stops import get_file_mtimes, stopped_before
from tests.support.tables import make_df, order
from tradegrid.jobs.compaction import compact_store, compact_table
from tradegrid.jobs.daily_loads import (
    ARRIVED_ORDERS,
    append_loads,
    get_appended_load_dates,
)
from tradegrid.sinks.store import Store

ARRIVAL_DATES = [date(2024, 2, 3) + timedelta(offset) for offset in range(50)]
BUSY = ["2024-02-01", "2024-02-02"]
QUIET = "2024-01-31"


def make_late_order_lines(remark_bytes: int) -> list[tuple]:
    rng = random.Random(1)
    lines = [
        order(
            day,
            " north",
            None,
            1,
            None,
            file_id,
            arrival_date,
            rng.randbytes(remark_bytes).hex() or None,
        )
        for file_id, arrival_date in enumerate(ARRIVAL_DATES)
        for day in BUSY
    ]
    return [
        *lines,
        *lines[:2],
        order(QUIET, "South", "Soap", 1, 1, 99, ARRIVAL_DATES[0]),
    ]


def get_partition_files(store: Store, day: str, table=ARRIVED_ORDERS) -> dict:
    return get_file_mtimes(Store(store.spark, store.root).folders(table, [(day,)]))


def stored(store: Store, table=ARRIVED_ORDERS) -> list[tuple]:
    return collect_rows(Store(store.spark, store.root).read(table).drop("run_no"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "fact store")


def test_compacts_to_one_file_per_partition_and_preserves_load_history(spark, store):
    lines = make_late_order_lines(0)
    append_loads(store, make_df(spark, "order_invoice", lines).coalesce(1))
    expected_rows = [(line[1].date(), *line) for line in lines]
    quiet_files = get_partition_files(store, QUIET)
    load_dates = [
        set(pq.ParquetFile(path).read()["load_date"].to_pylist())
        for path in get_partition_files(store, BUSY[0])
    ]
    assert sorted(map(tuple, load_dates)) == [
        (arrival_date,) for arrival_date in ARRIVAL_DATES
    ]

    with stopped_before("3.json"):
        compact_table(store, ARRIVED_ORDERS, days_per_step=1)
    assert [len(get_partition_files(store, day)) for day in BUSY] == [1, 50]
    assert_rows_equal(stored(store), expected_rows)

    assert compact_store(spark, store.root) == {"arrived_orders": BUSY[1:]}
    assert [len(get_partition_files(store, day)) for day in BUSY] == [
        1,
        1,
    ] and get_partition_files(store, QUIET) == quiet_files
    assert_rows_equal(stored(store), expected_rows)

    reopened_store = Store(spark, store.root)
    append_loads(reopened_store, make_df(spark, "order_invoice", lines[10:12]))
    assert compact_table(reopened_store, ARRIVED_ORDERS) == []
    assert (reopened_store.run_no, get_appended_load_dates(reopened_store)) == (
        3,
        ARRIVAL_DATES,
    )


@pytest.mark.parametrize(
    ("remark_bytes", "target_bytes"), [(20_000, 500_000), (0, 20_000)]
)
def test_compacted_files_are_near_target_size(spark, store, remark_bytes, target_bytes):
    append_loads(
        store, make_df(spark, "order_invoice", make_late_order_lines(remark_bytes))
    )
    expected_rows = stored(store)
    assert compact_table(store, ARRIVED_ORDERS, target_bytes) == BUSY
    sizes = [path.stat().st_size for path in get_partition_files(store, BUSY[0])]
    assert max(sizes) <= 1.2 * target_bytes and len(sizes) <= 1 + sum(sizes) / (
        0.75 * target_bytes
    )
    assert compact_table(store, ARRIVED_ORDERS, target_bytes) == []
    assert_rows_equal(stored(store), expected_rows)


def test_reloading_partial_day_adds_missing_rows(spark, store):
    morning_row, other_day_row = (
        order(BUSY[0], "North", "Soap", 1, 1, 1, f"2024-02-0{day} 08:00")
        for day in (5, 4)
    )
    evening_row = order(BUSY[1], "North", "Soap", 1, 1, 2, "2024-02-05 22:00")
    append_loads(store, make_df(spark, "order_invoice", [morning_row, other_day_row]))
    compact_table(store, ARRIVED_ORDERS)
    append_loads(store, make_df(spark, "order_invoice", [morning_row, evening_row]))
    assert_rows_equal(
        [row[1:] for row in stored(store)], [morning_row, other_day_row, evening_row]
    )
