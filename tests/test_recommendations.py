"""Recommendations and the sales cube over small made-up orders, with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators.baskets import recommend_products
from tillroll.operators.cube import sales_cube

ORDERS = "order_id string, customer_id string, order_date timestamp_ntz, country string"
ITEMS = "order_id string, product_id string, quantity int, total_price decimal(18,2)"
PRODUCTS = "product_id string, description string, category string"
SEGMENTS = "customer_id string, segment string"


@pytest.fixture(scope="module")
def shop(spark):
    orders = [("1", "ann", 1, "Spain"), ("2", "ann", 2, "Spain"), ("3", "bob", 1, None), ("4", None, 1, "Spain"), ("5", "cy", 2, "Spain")]
    baskets = {"1": "ab", "2": "ac", "3": "a", "4": "abx", "5": "d", "lost": "ab"}
    return (spark.createDataFrame([(i, c, dt.datetime(2023, m, 5, 9), land) for i, c, m, land in orders], ORDERS),
            spark.createDataFrame([(i, p, 2, Decimal("1.50")) for i, held in baskets.items() for p in held], ITEMS),
            spark.createDataFrame([(p, p.upper(), "toys" if p == "a" else "home") for p in "abcd"], PRODUCTS))


def test_recommends_partners_of_what_was_bought(shop):
    def found(**limits):
        return {(r.customer_id, r.position): (r.product_id, r.description, r.because_of, r.confidence)
                for r in recommend_products(*shop, **limits).collect()}
    # a is in five orders, b in three of them, c in one; x is no longer sold.
    assert found(min_orders=1) == {("bob", 1): ("b", "B", "a", 0.6), ("bob", 2): ("c", "C", "a", 0.2)}
    assert found(min_orders=1, k=1) == {("bob", 1): ("b", "B", "a", 0.6)}
    assert found(min_orders=4) == {}


def test_cube_counts_each_order_and_customer_once_in_every_subtotal(spark, shop):
    rows = sales_cube(*shop, spark.createDataFrame([("ann", "Champions")], SEGMENTS)).collect()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(got) == len(rows) and len({r.grouped_by for r in rows}) == 16
    assert got["", None, None, None, None] == (5, 3, 16, 12.0)
    assert got["category", None, None, "toys", None] == (4, 2, 8, 6.0)
    assert got["category", None, None, "home", None] == (4, 2, 8, 6.0)
    assert got["country", None, None, None, None] == (1, 1, 2, 1.5)
    assert got["segment", None, None, None, "Champions"] == (2, 1, 8, 6.0)
    assert got["month,segment", dt.date(2023, 1, 1), None, None, None] == (2, 1, 6, 4.5)
    for name in {r.grouped_by for r in rows}:
        assert sum(r.total_revenue for r in rows if r.grouped_by == name) == 12.0


def test_no_items_give_no_rows(spark, shop):
    none = shop[1].limit(0)
    assert recommend_products(shop[0], none, shop[2]).count() == 0
    assert sales_cube(shop[0], none, shop[2], spark.createDataFrame([], SEGMENTS)).count() == 0
