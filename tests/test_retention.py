"""Tests that corrections rewrite little data, and that a running job retains few versions and deletes only its own."""

from pathlib import Path

import pytest

from tests.support import february
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.stops import stopped_before
from tradegrid.sinks.retention import RetentionPolicy
from tradegrid.sinks.store import Store, TableSpec, TableWrite

NOTES_TABLE = TableSpec(
    "notes", "month string, day string, note int", partition_by=("month", "day")
)


def replace(store: Store, note: int, *partitions: tuple[str, str]) -> None:
    store.commit(
        TableWrite(
            NOTES_TABLE,
            store.spark.createDataFrame(
                [(*partition, note) for partition in partitions], NOTES_TABLE.columns
            ),
            partitions,
        )
    )


def read_notes_from_disk(store: Store) -> list[tuple]:
    return sorted(
        collect_rows(
            store.spark.read.parquet(f"{store.root}/notes"), "month", "day", "note"
        )
    )


def test_retention_deletes_only_oldest_versions_written_by_same_job(spark, tmp_path):
    updated_partition = ("feb", "a")
    static_partition = ("feb", "b")
    january_partition = ("jan", "a")
    replace(Store(spark, tmp_path, RetentionPolicy(0)), 0, updated_partition)
    store = Store(spark, tmp_path, RetentionPolicy(spare_copies=1))
    replace(store, 1, updated_partition, static_partition, january_partition)
    for note in range(2, 7):
        snapshot_df = store.read(NOTES_TABLE, [updated_partition])
        replace(store, note, updated_partition, january_partition)
        assert collect_rows(snapshot_df, "note") == [(note - 1,)]
    retained_rows = [
        (*updated_partition, 0),
        (*updated_partition, 5),
        (*updated_partition, 6),
        (*static_partition, 1),
        (*january_partition, 5),
        (*january_partition, 6),
    ]
    assert read_notes_from_disk(store) == retained_rows
    assert all(
        any(directory.rglob("*.parquet")) for directory in tmp_path.glob("notes/**/")
    )

    with stopped_before(".json"):
        replace(store, 7, updated_partition)
    assert_rows_equal(
        Store(spark, tmp_path).read(NOTES_TABLE).select("note"), [(6,), (1,), (6,)]
    )
    assert set(retained_rows) < set(read_notes_from_disk(store))


def test_partition_prefix_matches_all_subpartitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    replace(store, 1, ("feb", "a"), ("feb", "b"), ("february", "a"))
    assert store.read(NOTES_TABLE, [("feb",)]).count() == 2
    store.commit(
        TableWrite(
            NOTES_TABLE,
            spark.createDataFrame([("feb", "c", 2)], NOTES_TABLE.columns),
            [("feb",), ("never",)],
        )
    )
    assert_rows_equal(
        store.read(NOTES_TABLE).drop("run_no"), [("feb", "c", 2), ("february", "a", 1)]
    )


def test_store_with_incompatible_layout_is_rejected(spark, tmp_path):
    (tmp_path / "_runs").mkdir()
    (tmp_path / "_runs/000000001.json").write_text('{"run_no": 1}')
    with pytest.raises(ValueError, match="another layout"):
        Store(spark, tmp_path)
