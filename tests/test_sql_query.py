"""Parameterized SQL: values are bound, never pasted into the statement."""

from __future__ import annotations

import datetime as dt

from tillroll.plans import views
from tillroll.sources.tables import read_stored


def test_parameters_match_literally(spark, sf001):
    views.register_tables(spark, {"stored_orders": read_stored(spark, sf001, "orders")})
    some = read_stored(spark, sf001, "orders").filter("country IS NOT NULL").first()
    day = some.order_date.date()
    params = {"country": some.country, "date_from": day, "date_to": day}
    hits = views.sql_query(spark, views.ORDERS_OF_COUNTRY_SQL, params).collect()
    assert some.order_id in {r.order_id for r in hits}
    # A made-up value shaped like an injection attempt must match nothing.
    hostile = dict(params, country=f"{some.country}' OR '1'='1")
    assert views.sql_query(spark, views.ORDERS_OF_COUNTRY_SQL, hostile).count() == 0
    wide = {"country": some.country, "date_from": dt.date(1900, 1, 1), "date_to": dt.date(2100, 1, 1)}
    everything = read_stored(spark, sf001, "orders").filter(f"country = '{some.country}'").count()
    assert views.sql_query(spark, views.ORDERS_OF_COUNTRY_SQL, wide).count() == everything
