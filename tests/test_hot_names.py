"""Test that spreading a skewed key (a town or product with a third of all cells) across tasks preserves results."""

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import order, make_orders_df, make_plan_df, target
from tradegrid.models.effects import fit_town_and_product_effects
from tradegrid.operators.shortfall import compute_lost_sales
from tradegrid.session import BROADCAST_SETTING

# One town orders every product, and every town orders one common product. Each cell orders ten cases.
INVOICED_QTY_BY_CELL = {
    ("HUB", "SOAP"): 9,
    **{("HUB", f"PACK {number}"): number % 7 for number in range(20)},
    **{(f"TOWN {number}", "SOAP"): number % 9 for number in range(20)},
}


@pytest.fixture(scope="module")
def orders(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return make_orders_df(
        session,
        [
            order("2024-02-01", *cell, 10, qty)
            for cell, qty in INVOICED_QTY_BY_CELL.items()
        ],
    )


def test_effects_match_dense_ridge_regression(orders):
    features = sorted(
        {
            (axis, name)
            for cell in INVOICED_QTY_BY_CELL
            for axis, name in zip(("town", "basepack"), cell)
        }
    )
    design = np.array(
        [[name in cell for _, name in features] for cell in INVOICED_QTY_BY_CELL], float
    )
    fill_rates = np.array(list(INVOICED_QTY_BY_CELL.values())) / 10
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(features)),
        design.T @ (fill_rates - fill_rates.mean()),
    )

    actual = sorted(
        collect_rows(
            fit_town_and_product_effects(orders),
            "axis",
            "axis_name",
            "cell_count",
            "adjusted_rate",
        )
    )
    assert [row[:3] for row in actual] == [
        (*feature, count) for feature, count in zip(features, design.sum(axis=0))
    ]
    assert [row[3] for row in actual] == pytest.approx(
        fill_rates.mean() + effects, abs=1e-8
    )


def test_lost_sales_for_skewed_product_are_priced_exactly_once(orders):
    plan_df = make_plan_df(orders.sparkSession, [target("Care", "Hub", "Soap", 4, 8)])
    assert_rows_equal(
        compute_lost_sales(orders, plan_df).select("town", "basepack", "lost_value"),
        [
            (town, pack, 2.0 * (10 - qty) if pack == "SOAP" else None)
            for (town, pack), qty in INVOICED_QTY_BY_CELL.items()
        ],
    )
