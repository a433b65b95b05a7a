"""Customer history reports over small made-up orders, with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import lifetime, rfm
from tillroll.operators.numbering import rank_from_highest

ORDERS = "order_id string, customer_id string, order_date timestamp_ntz, country string, total_amount decimal(18,2)"


def made_up_orders(spark):
    rows = [(f"o{c}-{m}", f"c{c}", dt.datetime(2023, m, 1 + c % 28, 9), "Spain", None if c == 3 else c * m)
            for c in range(1, 13) for m in (1, 2, 4) if (c + m) % 3]
    return spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4])) for r in rows]
                                 + [("lost", None, dt.datetime(2023, 3, 5), "Spain", None)], ORDERS)


def test_ranks_equal_those_of_one_sorted_list(spark):
    values = [0.0, 0.0, -5.5, 3.25, 3.25, 3.2501, 1e9, None, 7.0, -5.5, 0.001]
    known = [v for v in values if v is not None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.place for r in rank_from_highest(df, "v", "place").collect()}
    assert got == {i: None if v is None else 1 + sum(k > v for k in known) for i, v in enumerate(values)}


def test_moves_add_up_to_the_customers_known_by_each_month(spark):
    orders = made_up_orders(spark)
    rows = lifetime.segment_migration(orders).collect()
    placed = [(r.customer_id, r.order_date.month) for r in orders.collect() if r.customer_id]
    assert {r.month.month for r in rows} == {1, 2, 4}  # March has only an order without customer
    for month in (1, 2, 4):
        counts = [r for r in rows if r.month.month == month]
        assert sum(r.num_customers for r in counts) == len({c for c, m in placed if m <= month})
        new = {c for c, _ in placed if min(m for k, m in placed if k == c) == month}
        assert sum(r.num_customers for r in counts if r.from_segment is None) == len(new)


def test_last_snapshot_is_scored_like_the_customers_of_that_day(spark):
    orders = made_up_orders(spark).filter("customer_id is not null")
    customers = lifetime.lifetime_totals(orders.selectExpr("customer_id", "country").distinct(), orders)
    wanted = {r.segment: r["count"] for r in rfm.rfm_segments(customers, dt.date(2023, 5, 1)).groupBy("segment").count().collect()}
    got = {}
    for r in lifetime.segment_migration(orders).filter("month = '2023-04-01'").collect():
        got[r.to_segment] = got.get(r.to_segment, 0) + r.num_customers
    assert got == wanted


def test_no_orders_give_no_moves(spark):
    assert lifetime.segment_migration(spark.createDataFrame([], ORDERS)).count() == 0
