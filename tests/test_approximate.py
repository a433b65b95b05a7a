"""Approximate queries against their exact counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.plans import runs
from tillroll.sources.tables import read_stored


def test_approx_daily_customers_error_bounds(spark, sf001):
    orders = read_stored(spark, sf001, "orders")
    approx = reports.approx_daily_customers(orders)
    exact = orders.groupBy(F.to_date("order_date").alias("sale_date")).agg(
        F.count_distinct("customer_id").alias("exact"), F.count_distinct("order_id").alias("orders"))
    rows = approx.join(exact, "sale_date").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.num_orders == r.orders
        if r.exact < 100:
            assert r.approx_customers == r.exact
        else:
            assert abs(r.approx_customers - r.exact) <= 0.10 * r.exact


def test_approx_rfm_close_to_exact(spark, sf001):
    exact = runs.rfm_segments(spark, sf001)
    approx = runs.rfm_segments_approx(spark, sf001)
    n = exact.count()
    assert n == approx.count()
    e_rows = {r.customer_id: r for r in exact.collect()}
    a_rows = {r.customer_id: r for r in approx.collect()}
    for dim in ("recency_score", "frequency_score", "monetary_score"):
        diffs = [(e_rows[c][dim], a_rows[c][dim]) for c in e_rows if e_rows[c][dim] != a_rows[c][dim]]
        assert len(diffs) <= 0.02 * n
        assert all(e is not None and a is not None and abs(e - a) <= 1 for e, a in diffs)


def test_sketch_is_exact_for_small_days_and_close_for_large(spark):
    import datetime as dt
    # Made-up orders: day d (1..400) has d distinct customers, each with two orders.
    rows = [(f"o{d}-{c}-{k}", f"c{c}", dt.datetime(2020, 1, 1) + dt.timedelta(days=d))
            for d in range(1, 401) for c in range(d) for k in range(2)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_date timestamp_ntz")
    for r in reports.approx_daily_customers(orders).collect():
        exact = (r.sale_date - dt.date(2020, 1, 1)).days
        assert r.num_orders == 2 * exact
        if exact < 100:
            assert r.approx_customers == exact
        else:
            assert abs(r.approx_customers - exact) <= 0.05 * exact
