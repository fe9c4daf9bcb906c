from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.support import february
from tests.support.tables import make_df
from tradegrid.session import (
    CHECKPOINT_SETTING,
    shared_folder,
    materialize,
    staged_briefly,
)
from tradegrid.sources.inputs import Inputs
from tradegrid.sources.schemas import SchemaError, conform_columns


def test_schema_error_lists_all_mismatches(spark):
    orders_df = make_df(spark, "order_invoice", february.ORDERS)
    invalid_df = orders_df.drop("town").withColumn("ord_qty", lit("ten"))
    with pytest.raises(
        SchemaError, match=r"town is missing; ord_qty is string, not decimal\(20,6\)"
    ):
        conform_columns(invalid_df, "order_invoice")


def test_other_numeric_types_and_untyped_or_extra_columns_are_accepted(spark):
    overrides = {"tgt_cs": lit(2.5), "tgt_cr": lit(float("nan")), "note": lit("draft")}
    overrides["category"] = lit(None)
    plan_df = make_df(spark, "targets", february.TARGETS)
    conformed_df = conform_columns(plan_df.withColumns(overrides), "targets")
    assert conformed_df.dtypes == plan_df.dtypes
    assert conformed_df.first()[-2:] == (Decimal("2.5"), None)


def test_stream_accepts_empty_directory_but_rejects_invalid_schema(spark, tmp_path):
    table_dir = tmp_path / "order_invoice.parquet"
    table_dir.mkdir()
    assert Inputs(spark, tmp_path).stream("order_invoice").isStreaming
    make_df(spark, "order_invoice", february.ORDERS).drop("town").write.mode(
        "append"
    ).parquet(str(table_dir))
    with pytest.raises(SchemaError, match="town is missing"):
        Inputs(spark, tmp_path).stream("order_invoice")


def test_town_lists_are_optional(spark, tmp_path):
    assert Inputs(spark, tmp_path).towns("alert_focus").collect() == []


def test_materialize_writes_to_checkpoint_directory(spark):
    [path, *_] = materialize(spark.range(3)).inputFiles()
    assert path.startswith(f"file://{spark.conf.get(CHECKPOINT_SETTING)}/")


def test_temporary_staging_files_are_cleaned_up(spark):
    shared_dir = Path(shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    with staged_briefly(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_requires_checkpoint_directory():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
