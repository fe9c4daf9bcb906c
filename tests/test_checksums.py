"""Test that checksums are exact and aggregate rows without decimal arithmetic."""

from pyspark.sql.functions import isnull, xxhash64

from tradegrid.functions.rows import checksum_agg


def test_checksum_is_exact_sum_of_row_hashes(spark):
    df = spark.range(1000).selectExpr("nullif(id % 700, 3) AS id")
    hashes = [value for (value,) in df.select(xxhash64("id", isnull("id"))).collect()]
    checksum_df = df.agg(checksum_agg(["id"]).alias("checksum"))
    assert checksum_df.dtypes == [("checksum", "decimal(38,0)")]
    assert checksum_df.first()[0] == sum(value % 2**64 >> 1 | 1 for value in hashes)
    assert df.where("id < 0").agg(checksum_agg(["id"])).first()[0] is None


def test_partial_aggregates_use_long_type(spark):
    plan = spark.range(10).agg(checksum_agg(["id"]))._jdf.queryExecution().sparkPlan()
    assert {
        field.dataType().typeName() for field in plan.child().schema().fields()
    } == {"long"}
