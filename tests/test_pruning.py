"""Tests that pruning skips workbooks and towns that were not requested. All emails are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support.reads import count_scanned_rows
from tests.support.tables import arrow_table
from tradegrid import Inputs
from tradegrid.sources.pruning import prune_files


@pytest.fixture(scope="module")
def measured(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def test_sparse_workbook_lookup_scans_only_matching_row_groups(measured, tmp_path):
    files = [(f"inbox/{i:04}", b"made up") for i in range(1000)]
    pq.write_table(
        arrow_table("workbooks", files),
        tmp_path / "workbooks.parquet",
        10,
        use_dictionary=False,
    )
    requested_df = measured.createDataFrame(
        [(path,) for path, _ in files[::50]], "file_path string"
    )
    pruned_df = prune_files(Inputs(measured, tmp_path).table("workbooks"), requested_df)
    assert len(pruned_df.collect()) == 20 and count_scanned_rows(pruned_df) == 200
