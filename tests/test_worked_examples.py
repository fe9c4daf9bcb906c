"""Tests for queries against hand-calculated results, and for input changes that must not affect those results.

The tables extend the synthetic February dataset with a few extra rows and synthetic emails.
"""

from datetime import date

import pytest

from tests.support import february
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    COLUMNS,
    mail,
    order,
    make_orders_df,
    make_plan_df,
    target,
)
from tradegrid.operators.shortfall import compute_lost_sales

NORTH_SHAMPOO_FILTER = "town = 'NORTH' AND basepack = 'SHAMPOO'"
NORTH_SHAMPOO_CELL = "NORTH", "SHAMPOO"
ORDER_FILE = "Daily fill Depot 5 April 2024_all.xlsx"
OLD_FILE = "Daily fill Depot 5 Mar 2024_all.xlsx"
STOCK_FILE = "Replenishment Repot.xlsx"

LATE_LINE = order(
    "2024-02-11", "South", "Shampoo", 5, 0, file_id=2, received="2024-02-16 08:00"
)
TABLES = {
    **february.TABLES,
    "order_invoice": [
        *february.ORDERS,
        LATE_LINE,
        LATE_LINE,
        order("2024-02-21", "West ", None, -1, None, 3),
    ],
    "order_resends": [
        (
            7,
            *order(
                "2024-02-11",
                "South",
                "Shampoo",
                10,
                6,
                file_id=2,
                received="2024-02-20",
            ),
        ),
        (
            8,
            *order(
                "2024-02-11",
                "South",
                "Shampoo",
                99,
                9,
                file_id=2,
                received="2024-02-19",
            ),
        ),
    ],
    "deliveries": [
        mail(
            1,
            "2024-04-06",
            "RE: secondary ccfot",
            (ORDER_FILE, "a"),
            ("logo.png", "b"),
            (OLD_FILE, "c"),
        ),
        mail(2, None, "Secondary CCFOT", (ORDER_FILE, "d")),
        mail(3, "2024-04-06 09:00", "Replenishment Report", (STOCK_FILE, "e")),
        mail(
            4,
            "2024-04-06 08:00",
            "Replenishment Report",
            (STOCK_FILE, "f"),
            ("Replenishment Report.xlsx", "g"),
        ),
        mail(5, "2024-04-23", "Replenishment Report", (STOCK_FILE, "h")),
    ],
}


def day(day_of_month: int) -> date:
    return date(2024, 2, day_of_month)


def to_daily_values(values_by_day: dict[int, float]) -> list[float | None]:
    return [values_by_day.get(day_of_month) for day_of_month in range(1, 32)]


def make_table_variant(
    table: str, copies: int = 1, **overrides
) -> dict[str, list[tuple]]:
    """Return a table with its rows reversed and repeated, overriding columns with a constant or a function."""

    def apply_override(column: str, value):
        override = overrides.get(column, value)
        return override(value) if callable(override) else override

    return {
        table: [
            tuple(map(apply_override, COLUMNS[table], row))
            for row in reversed(TABLES[table])
        ]
        * copies
    }


def swap_case(name: str | None) -> str | None:
    return name and name.swapcase()


def test_lost_sales_are_ranked_at_full_precision_with_ties_broken_by_name(spark):
    cases_by_basepack = {
        "A": ("10000000.000001", 1),
        "B": ("10000000.000002", 1),
        "C": (0.3, 3),
        "D": (0.1, 1),
        "E": (0.7, 7),
    }
    order_rows = [
        order("2024-02-01", "North", basepack, cases, 0)
        for basepack, (cases, _) in cases_by_basepack.items()
    ]
    plan_rows = [
        target("Skin", "North", basepack, cases, 1)
        for basepack, (_, cases) in cases_by_basepack.items()
    ]
    unplanned_order = order("2024-02-01", "North", "", 5, 0)
    ranked_df = compute_lost_sales(
        make_orders_df(spark, [*order_rows, unplanned_order]),
        make_plan_df(spark, plan_rows),
    )
    assert_rows_equal(
        ranked_df.select("loss_rank", "basepack"), enumerate([*"BACDE", ""], 1)
    )
