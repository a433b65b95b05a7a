"""Forecasts: what they may know, how well they do on held-out orders, and odd histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import table_dir
from tillroll.operators.forecasts import forecast_demand, predict_repeat_purchase
from tillroll.plans.runs import DEMAND_START, REPEAT_START
from tillroll.sources.tables import read_stored

ORDERS = "order_id string, customer_id string, order_date timestamp_ntz, country string, total_amount decimal(18,2)"
ITEMS = "order_id string, product_id string, quantity int"


def made_up_orders(spark, rows):
    return spark.createDataFrame([(i, c, dt.datetime.fromisoformat(day), "Spain", Decimal(1)) for i, c, day in rows], ORDERS)


@pytest.fixture(scope="module")
def stored(spark):
    return read_stored(spark, table_dir("sf0.1"), "orders"), read_stored(spark, table_dir("sf0.1"), "order_items")


def test_demand_is_closer_than_repeating_the_last_period(stored):
    orders, items = stored
    rows = forecast_demand(orders, items, DEMAND_START).collect()
    since = DEMAND_START - dt.timedelta(days=28)
    last = {r.product_id: r.n for r in items.join(orders.filter(
        f"order_date >= '{since}' AND order_date < '{DEMAND_START}'"), "order_id").groupBy("product_id").agg({"quantity": "sum"})
        .toDF("product_id", "n").collect()}
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert error < 0.95 * sum(abs(last.get(r.product_id, 0) - r.actual_units) for r in rows)
    assert 0.5 < sum(r.forecast_units for r in rows) / sum(r.actual_units for r in rows) < 2


def test_chances_are_better_than_one_share_for_all(stored):
    rows = predict_repeat_purchase(stored[0], REPEAT_START).collect()
    share = sum(r.ordered_again for r in rows) / len(rows)
    error = sum((r.probability - r.ordered_again) ** 2 for r in rows) / len(rows)
    assert error < 0.9 * share * (1 - share)


def test_later_orders_shape_nothing(stored):
    orders, items = stored
    for start, predict in ((DEMAND_START, lambda known: forecast_demand(known, items, DEMAND_START)),
                           (REPEAT_START, lambda known: predict_repeat_purchase(known, REPEAT_START))):
        without = predict(orders.filter(f"order_date < '{start}'")).collect()
        assert {r[:2] for r in without} == {r[:2] for r in predict(orders).collect()}


def test_demand_counts_days_from_the_start(spark):
    orders = made_up_orders(spark, [("a", "1", "2023-03-03T23:00"), ("b", "1", "2023-03-04T00:00"),
                                    ("c", "1", "2023-03-31T23:00"), ("d", "1", "2023-04-01T00:00")])
    items = spark.createDataFrame([("a", "p", 4), ("b", "p", 1), ("c", "p", 2), ("d", "p", 8), ("b", "new", 5),
                                   ("a", "none", None), ("lost", "p", 9)], ITEMS)
    got = {r.product_id: (round(r.forecast_units, 9), r.actual_units) for r in forecast_demand(orders, items, "2023-03-04").collect()}
    assert got == {"p": (4.0, 3), "none": (0.0, 0)}


def test_demand_without_recent_sales(spark):
    orders = made_up_orders(spark, [("a", "1", "2022-01-03T10:00")])
    row = forecast_demand(orders, spark.createDataFrame([("a", "p", 100)], ITEMS), "2023-03-04").first()
    assert 0 < row.forecast_units < 1 and row.actual_units == 0


def test_customers_without_any_example_get_an_even_chance(spark):
    orders = made_up_orders(spark, [("a", "1", "2022-12-31T23:00"), ("b", "1", "2023-03-31T10:00"),
                                    ("c", "2", "2022-12-01T10:00"), ("d", "2", "2023-04-01T10:00"),
                                    ("e", "3", "2023-01-01T00:00"), ("f", None, "2022-12-01T10:00")])
    rows = predict_repeat_purchase(orders, "2023-01-01").collect()
    assert {tuple(r) for r in rows} == {("1", 0.5, True), ("2", 0.5, False)}


def test_no_orders_give_no_forecasts(spark):
    orders = made_up_orders(spark, [])
    assert forecast_demand(orders, spark.createDataFrame([], ITEMS), "2023-03-04").count() == 0
    assert predict_repeat_purchase(orders, "2023-01-01").count() == 0
