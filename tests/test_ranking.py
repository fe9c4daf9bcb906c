import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, lit, when

from tests.support.compare import assert_rows_equal, collect_rows
from tradegrid.operators.ranking import (
    assign_range_bands,
    add_pareto_ranking,
    rank_by_value,
)
from tradegrid.session import tuned

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "settings", [{}, MANY_PARTITIONS_CONF], ids=["one band", "many bands"]
)
def test_banded_ranking_matches_per_group_sort(spark, settings):
    rng = random.Random(3)
    edge_case_weights = [
        "0",
        "1",
        "2",
        "1024",
        "-1",
        "-2",
        "1e-12",
        "99999999.000000000001",
        "99999999",
    ]
    weights_by_group = {
        "spread": [
            Decimal(rng.randrange(10 ** rng.randrange(1, 12))) / 1000
            for _ in range(400)
        ],
        "tied": [Decimal(rng.choice(edge_case_weights)) for _ in range(200)],
        "unplanned": [Decimal(0)] * 100,
        "alone": [Decimal(5)],
    }
    prefixes = ["", " ", "A", "Z", "u", "É", "Ａ", "\U0001f3d8"]
    rows, expected = [], []
    for group, weights in weights_by_group.items():
        names = ["", *[f"{rng.choice(prefixes)}{i}" for i in range(1, len(weights))]]
        rows += [(group, name, weight, 1) for name, weight in zip(names, weights)]
        sorted_pairs = sorted(zip(weights, names), key=lambda pair: (-pair[0], pair[1]))
        total = sum(weights) or 1
        for rank, (weight, name) in enumerate(sorted_pairs, 1):
            running_total = sum(other for other in weights if other >= weight)
            shares = float(weight / total), float(running_total / total)
            expected.append((group, name, rank, len(weights), *shares))

    df = spark.createDataFrame(
        rows, "kind string, name string, weight decimal(38,12), one int"
    )
    with tuned(spark, settings):
        pareto_df = add_pareto_ranking(df, ["kind"], "name", group_totals=["one"])
        ranked_df = rank_by_value(df, ["kind"], "weight", "name", "rank")
    assert_rows_equal(
        ranked_df.select("kind", "name", "rank"), [row[:3] for row in expected]
    )
    assert_rows_equal(
        pareto_df.select("kind", "name", "order_no", "group_one", "bc", "bc_cum"),
        expected,
    )


def test_tied_weights_are_split_across_partitions_with_same_cumulative_share(spark):
    num_rows, id_col = 1_000_000, col("id")
    weight = (
        when(id_col < 10, 3)
        .when(id_col < num_rows - 10, 2)
        .otherwise(1)
        .cast("decimal(38,12)")
    )
    towns_df = spark.range(num_rows).select(
        "id", format_string("TOWN %07d", "id").alias("name"), weight.alias("weight")
    )
    towns_df = towns_df.withColumn("kind", lit("town"))
    band_sizes = collect_rows(
        assign_range_bands(towns_df, ["kind"], [desc("weight"), "name"]).where(
            "place = 1"
        ),
        "names",
    )
    assert len(band_sizes) >= 4 and max(band_sizes) < (num_rows / 3,)

    expected_share = when(id_col < 10, 30).when(
        id_col < num_rows - 10, 2 * num_rows - 10
    ).otherwise(2 * num_rows) / (2 * num_rows)
    is_correct = (col("order_no") == id_col + 1) & (
        F.abs(col("bc_cum") - expected_share) < 1e-12
    )
    assert collect_rows(
        add_pareto_ranking(towns_df, ["kind"], "name").groupBy(is_correct).count()
    ) == [(True, num_rows)]
