"""Tests for staging tables and for the salted join, which depends on the shuffle settings."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import february
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_orders_df, make_plan_df
from tradegrid import FILL_RATE, session
from tradegrid.functions.periods import MTD
from tradegrid.operators.joins import salted_join
from tradegrid.operators.matrix import matrix
from tradegrid.operators.targets import precompute_plan_shares
from tradegrid.session import (
    BROADCAST_SETTING,
    release_materialized,
    materialize,
    tuned,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def stages(tmp_path, monkeypatch):
    """Return a function that counts the test's staging tables still on disk."""
    monkeypatch.setattr(session, "shared_folder", lambda spark: str(tmp_path))
    return lambda: len(list(tmp_path.glob("stage-*")))


def test_release_deletes_only_materialized_tables(spark, tmp_path, stages):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    materialized_df = materialize(spark.range(3))
    release_materialized(external_df, materialized_df.where("id > 0"))
    assert stages() == 1
    release_materialized(materialized_df, materialized_df)
    assert stages() == 0 and external_df.count() == 3


def test_tables_bucketed_by_same_key_join_without_shuffle(spark):
    left_df, right_df = (
        materialize(spark.range(start, 20), bucket_by="id") for start in (0, 15)
    )
    with tuned(spark, NO_BROADCAST_CONF):
        joined_df = left_df.join(right_df, "id")
        assert (
            "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert len(joined_df.collect()) == 5
    assert not spark.catalog.listTables(pattern="stage_*")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_regular_join_and_distributes_hot_keys(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    skewed_df = spark.range(9000).select(
        "id", join_key.alias("key"), lit(0).alias("salt")
    )
    lookup_df = spark.range(5000).select(
        col("id").alias("key"), (-col("id")).alias("shares")
    )
    with tuned(spark, NO_BROADCAST_CONF):
        salted_df = salted_join(skewed_df, lookup_df, ["key"], col("id"), how)
        actual_rows = collect_rows(salted_df, "*", spark_partition_id())
    assert_rows_equal(
        [row[:-1] for row in actual_rows],
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )
    for hot_key in {7, None} & {row[0] for row in actual_rows}:
        assert len({row[-1] for row in actual_rows if row[0] == hot_key}) > 1


def test_matrix_is_unchanged_when_shares_are_too_large_to_broadcast(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set(BROADCAST_SETTING, "0")
    orders_df = make_orders_df(no_broadcast_session, february.ORDERS)
    plan_df = make_plan_df(no_broadcast_session, february.TARGETS)
    salted_df = matrix(orders_df, precompute_plan_shares(plan_df), FILL_RATE, [MTD])
    assert re.search(
        r"town#\d+, salt#", salted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(
        salted_df, collect_rows(matrix(orders_df, plan_df, FILL_RATE, [MTD]))
    )
