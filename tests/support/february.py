"""Synthetic data for February 2024, small enough to calculate the expected reports by hand."""

from tests.support.tables import order, stock, target

TARGETS = [
    target("Hair", "North", "Shampoo", 100, 4),
    target("Hair", "South", "Shampoo", 50, 1),
    target("Skin", "North", "Soap", 200, 1),
    target("Skin", "South", "Soap", 100, 1),
    target("Skin", "Trade", "Soap", 10, 1),
    target("Oral", "East", "Paste", 40, 2),
]
ORDERS = [
    order("2024-02-10", "north", "shampoo", 10, 8),
    order("2024-02-11", "North", "Shampoo", 30, 12),
    order("2024-02-11", "South", "Shampoo", 10, 10),
    order("2024-02-20", "North", "Soap", 20, 0),
    order("2024-02-21", "Trade", "Soap", 10, 10),
    order("2024-02-21", "West", "Gel", 20, 15),
]
REPLENISHMENT = [
    stock("10 Feb 2024", "North", "Shampoo", 20, 100, 80),
    stock("10 Feb 2024", "North", "Soap", 101, 100, 0),
    stock("10 Feb 2024", "South", "Shampoo", 5, 0, 7),
    stock("10 Feb 2024", "Trade", "Soap", None, None, None),
    stock("11 Feb 2024", "North", "Shampoo", 40, 100, 60),
    stock("30 Feb 2024", "North", "Shampoo", 1, 1, 1),
]
TABLES = {
    "targets": TARGETS,
    "order_invoice": ORDERS,
    "replenishment": REPLENISHMENT,
    "town_lists": [("national_exclude", "Trade")],
}
