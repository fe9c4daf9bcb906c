from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, upper

from tests.support.compare import assert_rows_equal
from tests.support.stops import get_file_mtimes, stopped_before
from tradegrid.sinks.store import Store, TableSpec, TableWrite

NOTES_TABLE = TableSpec("notes", "day date, note string", partition_by=("day",))
COPIES_TABLE = TableSpec("copies", NOTES_TABLE.columns, NOTES_TABLE.partition_by)
MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(rows, NOTES_TABLE.columns)


@pytest.fixture
def store(spark, tmp_path, notes):
    store = Store(spark, tmp_path / "a store")
    store.commit(
        TableWrite(NOTES_TABLE, notes((MONDAY, "a"), (MONDAY, "b"), (TUESDAY, "c"))),
        marks={"step": 1},
    )
    return store


def test_new_store_returns_empty_table_with_schema(spark, tmp_path):
    df = Store(spark, tmp_path).read(NOTES_TABLE)
    assert df.dtypes == [("day", "date"), ("note", "string"), ("run_no", "int")]
    assert df.isEmpty()


def test_append_resolves_columns_by_name(spark, store, notes):
    store.commit(
        TableWrite(
            NOTES_TABLE,
            notes((MONDAY, "a")).select("note", lit(0).alias("extra"), "day"),
        )
    )
    reopened_store = Store(spark, store.root)
    assert_rows_equal(
        reopened_store.read(NOTES_TABLE, [(MONDAY,)]),
        [(MONDAY, "a", 1), (MONDAY, "b", 1), (MONDAY, "a", 2)],
    )
    assert reopened_store.partitions(NOTES_TABLE, after_run=1) == {("2024-02-05",)}
    assert reopened_store.marks == {"step": 1}


def test_write_with_missing_column_is_rejected(store, notes):
    with pytest.raises(AnalysisException, match="note"):
        store.commit(TableWrite(NOTES_TABLE, notes((MONDAY, "a")).drop("note")))


def test_partition_overwrite_preserves_other_partitions_and_existing_snapshots(
    store, notes
):
    snapshot_df = store.read(NOTES_TABLE)
    tuesday_mtimes = get_file_mtimes(store.folders(NOTES_TABLE, [(TUESDAY,)]))
    store.commit(TableWrite(NOTES_TABLE, notes((MONDAY, "new")), replacing=[(MONDAY,)]))
    assert_rows_equal(store.read(NOTES_TABLE), [(MONDAY, "new", 2), (TUESDAY, "c", 1)])
    assert get_file_mtimes(store.folders(NOTES_TABLE, [(TUESDAY,)])) == tuesday_mtimes
    assert snapshot_df.count() == 3


def test_partition_can_be_overwritten_with_empty_dataframe(store, notes):
    store.commit(TableWrite(NOTES_TABLE, notes(), replacing=[(MONDAY,)]))
    assert_rows_equal(store.read(NOTES_TABLE), [(TUESDAY, "c", 1)])
    assert ("2024-02-05",) in store.partitions(NOTES_TABLE)


def test_swap_preserves_unmatched_rows_in_partition(store, notes):
    updates_df = notes((TUESDAY, "a"))
    store.commit(
        store.swap(NOTES_TABLE, updates_df.select("note"), [(MONDAY,)], updates_df)
    )
    assert_rows_equal(
        store.read(NOTES_TABLE).drop("run_no"),
        [(MONDAY, "b"), (TUESDAY, "a"), (TUESDAY, "c")],
    )


def test_merge_combines_only_partitions_with_existing_rows(store, notes):
    def merge_max_note(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("day")
            .agg(upper(F.max("note")).alias("note"))
        )

    friday = date(2024, 2, 9)
    store.merge(NOTES_TABLE, notes((MONDAY, "aa"), (friday, "z")), merge_max_note)
    assert_rows_equal(
        store.read(NOTES_TABLE), [(MONDAY, "B", 2), (TUESDAY, "c", 1), (friday, "z", 2)]
    )


def test_uncommitted_rows_from_interrupted_run_are_not_visible(spark, store, notes):
    with stopped_before("2.json"):
        store.commit(
            TableWrite(NOTES_TABLE, notes((MONDAY, "lost")), [(MONDAY,)]),
            marks={"step": 2},
        )

    restarted_store = Store(spark, store.root)
    assert restarted_store.marks == store.marks == {"step": 1}
    restarted_store.commit(TableWrite(NOTES_TABLE, notes((TUESDAY, "d"))))
    assert_rows_equal(
        restarted_store.read(NOTES_TABLE).select("note"),
        [("a",), ("b",), ("c",), ("d",)],
    )
    [orphaned_dir] = restarted_store.unused_folders()
    assert_rows_equal(spark.read.parquet(orphaned_dir), [("lost",)])


def test_folders_are_unused_when_no_retained_run_references_them(store, notes):
    [original_dir] = store.folders(NOTES_TABLE, [(MONDAY,)])
    for note in ("second", "third"):
        store.commit(TableWrite(NOTES_TABLE, notes((MONDAY, note)), [(MONDAY,)]))
    assert store.unused_folders(keep_runs=3) == []
    assert [
        directory.endswith(original_dir)
        for directory in store.unused_folders(keep_runs=2)
    ] == [True]
    assert len(store.unused_folders()) == 2


def test_commit_is_atomic_when_one_write_fails(spark, store, notes):
    failing_df = notes((MONDAY, "x")).withColumn(
        "note", raise_error("no luck").cast("string")
    )
    with pytest.raises(Exception, match="no luck"):
        store.commit(
            TableWrite(NOTES_TABLE, notes((MONDAY, "x"))),
            TableWrite(COPIES_TABLE, failing_df),
        )
    assert Store(spark, store.root).read(NOTES_TABLE).count() == 3


def test_concurrent_writer_cannot_overwrite_committed_run(spark, store, notes):
    concurrent_store = Store(spark, store.root)
    store.commit(TableWrite(NOTES_TABLE, notes((MONDAY, "first"))))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(TableWrite(NOTES_TABLE, notes((MONDAY, "second"))))
    assert_rows_equal(
        Store(spark, store.root).read(NOTES_TABLE).where("run_no = 2"),
        [(MONDAY, "first", 2)],
    )
