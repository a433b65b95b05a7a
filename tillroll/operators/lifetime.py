"""Customers over their whole history: totals, projected value, moves between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import days_between
from tillroll.functions.money import as_double, to_cents, to_money
from tillroll.operators import maintenance, rfm
from tillroll.operators.numbering import rank_from_highest
from tillroll.sources.staging import stage_table

HORIZON_DAYS = 365


def lifetime_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``customers`` with dates, purchases and spend recomputed from all their orders.

    A customer without orders has no dates and zero totals; an order without
    an amount counts as a purchase of 0.
    """
    day = F.to_date("order_date")
    totals = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.min(day).alias("first_purchase_date"), F.max(day).alias("last_purchase_date"),
                   F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent")))
    return (customers.select("customer_id", "country").join(totals, "customer_id", "left")
            .select("customer_id", "country", "first_purchase_date", "last_purchase_date",
                    F.coalesce("n", F.lit(0)).cast("int").alias("total_purchases"),
                    to_money(F.coalesce("spent", F.lit(0))).alias("total_spent")))


def customer_lifetime_value(customers: DataFrame, as_of: dt.date | str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Spend expected of each customer over the next ``horizon`` days, ranked.

    A tenure below the horizon counts as the horizon, so a newcomer's few
    orders are not scaled up. The value is one division of whole numbers, so
    customers of equal value share a rank exactly.
    """
    orders, tenure = F.col("total_purchases").cast("long"), F.col("tenure_days")
    days = F.when(tenure.isNotNull(), F.greatest(tenure, F.lit(horizon)).cast("long"))
    valued = (customers.withColumn("tenure_days", days_between(F.lit(as_of).cast("date"), F.col("first_purchase_date")))
              .select("customer_id", "tenure_days",
                      F.when(orders != 0, as_double(F.col("total_spent")) / orders).alias("average_order_value"),
                      (orders * horizon / days).alias("expected_orders"),
                      F.when(orders != 0, to_cents(F.col("total_spent")) * horizon / (days * 100))
                      .alias("projected_value")))
    return rank_from_highest(valued, "projected_value", "value_rank").select(*valued.columns, "value_rank")


def segment_migration(orders: DataFrame) -> DataFrame:
    """Customers per month, previous segment and new segment, scored anew at each month's end.

    ``from_segment`` is NULL for customers whose first order falls in the month.
    Orders are summed per customer and month once. A customer's running totals
    stand for every month with orders up to the next own one, and all months are
    scored together.
    """
    day = F.to_date("order_date")
    monthly = stage_table(
        orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", F.trunc(day, "month").alias("month"))
        .agg(F.max(day).alias("last_day"), F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent")),
        "monthly-orders")
    months = monthly.agg(F.array_sort(F.collect_set("month"))).scalar()
    own = Window.partitionBy("customer_id").orderBy("month")
    totals = monthly.select(
        "customer_id", "month", F.lead("month").over(own).alias("next"), F.col("last_day").alias("last_purchase_date"),
        F.sum("n").over(own).cast("int").alias("total_purchases"),
        to_money(F.coalesce(F.sum("spent").over(own), F.lit(0))).alias("total_spent"))
    lasting = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("next").isNull() | (m < F.col("next"))))
    snapshots = totals.withColumn("months", months).select(
        F.explode(lasting).alias("month"), "customer_id", "last_purchase_date", "total_purchases", "total_spent")
    scored = rfm.rfm_segments_by(snapshots, ("month",), F.add_months("month", 1))
    moves = scored.select("month", F.lag("segment").over(own).alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("num_customers"))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH c AS (
  SELECT *, date_diff('day', first_purchase_date, DATE '2024-01-01')::INT AS tenure_days FROM stored_customers),
v AS (
  SELECT customer_id, tenure_days,
         total_spent::DOUBLE / nullif(total_purchases, 0) AS average_order_value,
         CASE WHEN tenure_days IS NOT NULL THEN total_purchases * 365.0::DOUBLE / greatest(tenure_days, 365) END
           AS expected_orders,
         CASE WHEN tenure_days IS NOT NULL AND total_purchases <> 0
              THEN (total_spent * 100 * 365)::BIGINT::DOUBLE / (greatest(tenure_days, 365) * 100) END AS projected_value
  FROM c)
SELECT *, CASE WHEN projected_value IS NOT NULL THEN rank() OVER (ORDER BY projected_value DESC NULLS LAST) END
  AS value_rank FROM v
"""

REFRESH_LIFETIME_TOTALS_SQL = f"""
WITH c AS ({maintenance.UPSERT_CUSTOMERS_SQL}), o AS ({maintenance.UPSERT_ORDERS_SQL})
SELECT c.customer_id, any_value(c.country) AS country, min(o.order_date)::DATE AS first_purchase_date,
       max(o.order_date)::DATE AS last_purchase_date, count(o.order_id)::INT AS total_purchases,
       coalesce(sum(o.total_amount), 0)::DECIMAL(18,2) AS total_spent
FROM c LEFT JOIN o ON o.customer_id = c.customer_id GROUP BY c.customer_id
"""

_SNAPSHOTS_SQL = """
SELECT month, customer_id, max(order_date)::DATE AS last_purchase_date, count(*)::INT AS total_purchases,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS total_spent
FROM (SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM stored_orders WHERE customer_id IS NOT NULL)
JOIN stored_orders ON order_date < month + INTERVAL 1 MONTH AND customer_id IS NOT NULL
GROUP BY month, customer_id
"""
SEGMENT_MIGRATION_SQL = f"""
SELECT month, from_segment, to_segment, count(*) AS num_customers FROM (
  SELECT month, lag(segment) OVER (PARTITION BY customer_id ORDER BY month) AS from_segment, segment AS to_segment
  FROM ({rfm.rfm_sql(_SNAPSHOTS_SQL, "(month + INTERVAL 1 MONTH)::DATE", "month")}))
GROUP BY month, from_segment, to_segment
"""
