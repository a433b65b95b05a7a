"""Sales reports over the warehouse tables.

Every report is one lazy plan. Aggregations run partial-then-final, so a
country or product holding most of the rows is pre-aggregated on each
executor before anything is shuffled. Joins carry no broadcast hints: the
warehouse tables all grow with the data, so adaptive execution picks a
broadcast only when the runtime size of a side is under the configured
threshold, and a shuffle join otherwise. Money is summed as exact decimals
and reported as double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import days_between

GRAINS = {"day": "sale_date", "month": "month", "quarter": "quarter"}


def _period(grain: str) -> Column:
    day = F.to_date("order_date")
    if grain == "day":
        return day
    if grain in ("month", "quarter"):
        return F.trunc(day, grain)
    raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")


def period_sales(orders: DataFrame, grain: str) -> DataFrame:
    """Orders, customers, revenue and average order value per day, month or quarter."""
    name = GRAINS.get(grain, grain)
    revenue = F.sum("total_amount").cast("double")
    return (orders.groupBy(_period(grain).alias(name))
            .agg(F.count_distinct("order_id").alias("num_orders"),
                 F.count_distinct("customer_id").alias("num_customers"),
                 revenue.alias("total_revenue"))
            .withColumn("average_order_value", F.try_divide(F.col("total_revenue"), F.col("num_orders")))
            .orderBy(name))


def _growth(value: str, order: str) -> Column:
    prev = F.lag(value).over(Window.orderBy(order))
    return F.when(prev != 0, (F.col(value).cast("double") / prev - 1.0) * 100.0)


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Monthly sales with growth in percent against the previous month that has orders.

    The window has no partition key on purpose: it runs over the aggregated
    months, one row per calendar month, never over orders.
    """
    return (monthly.select("month", "num_orders", "num_customers", "total_revenue", "average_order_value",
                           _growth("total_revenue", "month").alias("revenue_growth"),
                           _growth("num_orders", "month").alias("order_growth"),
                           _growth("num_customers", "month").alias("customer_growth"))
            .orderBy("month"))


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: orders, units, revenue and the plain mean of its line prices.

    Items are aggregated per product before the join, so only one row per
    product meets the products table.
    """
    per_product = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("num_orders"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        F.sum("total_price").cast("double").alias("total_revenue"),
        (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("average_unit_price"))
    return (products.select("product_id", "description", "category")
            .join(per_product, "product_id")
            .select("product_id", "description", "category", "num_orders", "total_quantity_sold",
                    "total_revenue", "average_unit_price"))


def _ranked_top(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_products(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest revenue, ranked 1..k (ties by product_id)."""
    return _ranked_top(sales, k, [F.desc("total_revenue"), F.asc("product_id")]).orderBy("rank")


def top10_products(sales: DataFrame) -> DataFrame:
    """The ten best-selling products by revenue, as charted by the product report."""
    return top_products(sales, 10).select("rank", "product_id", "description", "total_revenue")


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: products, orders, units, revenue and revenue per unit."""
    joined = items.join(products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category")
            .agg(F.count_distinct("product_id").alias("num_products"),
                 F.count_distinct("order_id").alias("num_orders"),
                 F.sum("quantity").cast("long").alias("total_quantity_sold"),
                 F.sum("total_price").cast("double").alias("total_revenue"))
            .withColumn("average_unit_price",
                        F.when(F.col("total_quantity_sold") != 0,
                               F.col("total_revenue") / F.col("total_quantity_sold")))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("category")))


def country_sales(orders: DataFrame) -> DataFrame:
    """Per order country: orders, customers, revenue and mean order total."""
    return (orders.groupBy("country")
            .agg(F.count_distinct("order_id").alias("num_orders"),
                 F.count_distinct("customer_id").alias("num_customers"),
                 F.sum("total_amount").cast("double").alias("total_revenue"),
                 (F.sum("total_amount").cast("double") / F.count("total_amount")).alias("average_order_value"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("country")))


def top_countries(countries: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the highest revenue, ranked (ties by country, NULL last)."""
    ranked = _ranked_top(countries, k, [F.desc("total_revenue"), F.asc_nulls_last("country")])
    return ranked.select("rank", "country", "num_orders", "num_customers", "total_revenue").orderBy("rank")


def segment_performance(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment: customers, mean purchases and spend, total spend, purchase date range."""
    joined = segments.select("customer_id", "segment").join(customers, "customer_id")
    return (joined.groupBy("segment")
            .agg(F.count_distinct("customer_id").alias("num_customers"),
                 F.avg("total_purchases").cast("double").alias("avg_purchase_frequency"),
                 (F.sum("total_spent").cast("double") / F.count("total_spent")).alias("avg_customer_spend"),
                 F.sum("total_spent").cast("double").alias("total_segment_revenue"),
                 F.min("first_purchase_date").alias("earliest_purchase"),
                 F.max("last_purchase_date").alias("latest_purchase"))
            .orderBy(F.desc("total_segment_revenue"), F.asc_nulls_last("segment")))


def customer_purchase_history(customers: DataFrame, segments: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every customer with days since last purchase, average order value and segment."""
    as_of_col = F.lit(as_of).cast("date")
    return (customers.join(segments.select("customer_id", "segment"), "customer_id", "left")
            .select("customer_id", "country", "first_purchase_date", "last_purchase_date",
                    days_between(as_of_col, F.col("last_purchase_date")).alias("days_since_last_purchase"),
                    "total_purchases",
                    F.col("total_spent").cast("double").alias("total_spent"),
                    F.when(F.col("total_purchases") != 0,
                           F.col("total_spent").cast("double") / F.col("total_purchases"))
                    .alias("average_order_value"),
                    "segment"))


def rfm_detail(segments: DataFrame, customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Scored customers with their raw recency, frequency and spend beside the stored scores."""
    as_of_col = F.lit(as_of).cast("date")
    return (segments.join(customers, "customer_id")
            .select("customer_id", "country",
                    days_between(as_of_col, F.col("last_purchase_date")).alias("recency_days"),
                    F.col("total_purchases").alias("frequency"),
                    F.col("total_spent").cast("double").alias("monetary"),
                    "recency_score", "frequency_score", "monetary_score", "rfm_score", "segment"))


def customer_category_affinity(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer and product category: orders, units and spend."""
    joined = (orders.select("order_id", "customer_id")
              .join(items.select("order_id", "product_id", "quantity", "total_price"), "order_id")
              .join(products.select("product_id", "category"), "product_id"))
    return (joined.groupBy("customer_id", "category")
            .agg(F.count_distinct("order_id").alias("num_orders"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.sum("total_price").cast("double").alias("total_spent"))
            .orderBy(F.asc_nulls_last("customer_id"), F.desc("total_spent"), F.asc_nulls_last("category")))


def weekday_hour_sales(orders: DataFrame) -> DataFrame:
    """Orders and revenue by day of week (0 = Sunday) and hour of day."""
    return (orders.groupBy((F.dayofweek("order_date") - 1).alias("day_of_week"),
                           F.hour("order_date").alias("hour_of_day"))
            .agg(F.count_distinct("order_id").alias("num_orders"),
                 F.sum("total_amount").cast("double").alias("total_revenue"))
            .orderBy("day_of_week", "hour_of_day"))


def approx_daily_customers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily orders (exact) and distinct customers from a mergeable HLL sketch.

    The sketch keeps exact coupons while a day has few customers and bounds
    its memory for very large days, so no per-day set of customers is built.
    It ignores empty text, so ids get a letter in front.
    """
    return (orders.groupBy(F.to_date("order_date").alias("sale_date"))
            .agg(F.count_distinct("order_id").alias("num_orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("c"), "customer_id"), lg_config_k)).alias("approx_customers"))
            .orderBy("sale_date"))


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose total differs from the sum of their items, or that have no items."""
    per_order = items.groupBy("order_id").agg(F.sum("total_price").alias("items_amount"))
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id", "left")
    differs = (F.col("items_amount").isNull() | F.col("total_amount").isNull()
               | (F.col("items_amount") != F.col("total_amount")))
    return (joined.filter(differs)
            .select("order_id", "total_amount",
                    F.col("items_amount").cast("decimal(28,2)").alias("items_amount"),
                    (F.col("items_amount") - F.col("total_amount")).cast("decimal(29,2)").alias("difference")))


def _with_cohort(orders: DataFrame) -> DataFrame:
    """Orders with their month and the month of the customer's first order (NULL customers left out).

    The first month is one row per customer joined back on customer_id, not
    a window over each customer's orders, so a customer with a large share of
    all orders is handled by the join's skew splitting instead of one task.
    """
    dated = (orders.filter(F.col("customer_id").isNotNull())
             .withColumn("month", F.trunc(F.to_date("order_date"), "month")))
    first = dated.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    return dated.join(first, "customer_id")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Per first-purchase month (cohort) and order month: active customers, orders, revenue.

    months_since is the number of calendar months from the cohort month.
    """
    return (_with_cohort(orders).groupBy("cohort", "month")
            .agg(F.count_distinct("customer_id").alias("active_customers"),
                 F.count_distinct("order_id").alias("num_orders"),
                 F.sum("total_amount").cast("double").alias("total_revenue"))
            .select("cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"),
                    "active_customers", "num_orders", "total_revenue")
            .orderBy("cohort", "month"))


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Per month: customers with orders, how many had ordered in an earlier month, and their share."""
    per = (_with_cohort(orders).groupBy("month")
           .agg(F.count_distinct("customer_id").alias("num_customers"),
                F.count_distinct(F.when(F.col("cohort") < F.col("month"), F.col("customer_id")))
                .alias("returning_customers")))
    return (per.withColumn("returning_share", F.col("returning_customers") / F.col("num_customers"))
            .orderBy("month"))


def category_month_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order month and product category: orders, units and revenue.

    Items are joined to their order (for the month) and product (for the
    category); items without either are left out. A NULL category is one group.
    """
    joined = (items.select("order_id", "product_id", "quantity", "total_price")
              .join(orders.select("order_id", F.trunc(F.to_date("order_date"), "month").alias("month")), "order_id")
              .join(products.select("product_id", "category"), "product_id"))
    return (joined.groupBy("month", "category")
            .agg(F.count_distinct("order_id").alias("num_orders"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.sum("total_price").cast("double").alias("total_revenue"))
            .orderBy("month", F.desc("total_revenue"), F.asc_nulls_last("category")))


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders per basket size: item lines and distinct products per order.

    Each order is reduced to one row first (partial aggregation), so a
    very large order is summed map-side before its sizes are counted.
    """
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("num_lines"),
                                              F.count_distinct("product_id").alias("num_products"))
    return (per_order.groupBy("num_lines", "num_products").agg(F.count(F.lit(1)).alias("num_orders"))
            .orderBy("num_lines", "num_products"))


# DuckDB reference statements over the stored_* tables.
def _period_sql(expr: str, name: str) -> str:
    return f"""
SELECT {expr} AS {name}, count(DISTINCT order_id) AS num_orders,
       count(DISTINCT customer_id) AS num_customers,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(total_amount)::DOUBLE / count(DISTINCT order_id) AS average_order_value
FROM stored_orders GROUP BY 1 ORDER BY 1
"""


DAILY_SALES_SQL = _period_sql("order_date::DATE", "sale_date")
MONTHLY_SALES_SQL = _period_sql("date_trunc('month', order_date)::DATE", "month")
QUARTERLY_SALES_SQL = _period_sql("date_trunc('quarter', order_date)::DATE", "quarter")


def growth_sql(monthly_sql: str) -> str:
    """DuckDB reference statement adding growth columns to monthly rows."""
    def g(col: str) -> str:
        prev = f"lag({col}) OVER (ORDER BY month)"
        return f"CASE WHEN {prev} <> 0 THEN ({col}::DOUBLE / {prev} - 1) * 100 END"
    return f"""
SELECT month, num_orders, num_customers, total_revenue, average_order_value,
       {g('total_revenue')} AS revenue_growth, {g('num_orders')} AS order_growth,
       {g('num_customers')} AS customer_growth
FROM ({monthly_sql}) ORDER BY month
"""


MONTHLY_GROWTH_SQL = growth_sql(MONTHLY_SALES_SQL)

PRODUCT_SALES_SQL = """
SELECT p.product_id, p.description, p.category, count(DISTINCT oi.order_id) AS num_orders,
       sum(oi.quantity)::BIGINT AS total_quantity_sold, sum(oi.total_price)::DOUBLE AS total_revenue,
       sum(oi.unit_price)::DOUBLE / count(oi.unit_price) AS average_unit_price
FROM stored_products p JOIN stored_order_items oi ON p.product_id = oi.product_id
GROUP BY p.product_id, p.description, p.category
"""

TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id)::INT AS rank, *
FROM ({PRODUCT_SALES_SQL}) ORDER BY total_revenue DESC, product_id LIMIT 20
"""

TOP10_PRODUCTS_SQL = f"""
SELECT rank, product_id, description, total_revenue FROM ({TOP_PRODUCTS_SQL}) WHERE rank <= 10
"""

CATEGORY_SALES_SQL = """
SELECT p.category, count(DISTINCT p.product_id) AS num_products, count(DISTINCT oi.order_id) AS num_orders,
       sum(oi.quantity)::BIGINT AS total_quantity_sold, sum(oi.total_price)::DOUBLE AS total_revenue,
       CASE WHEN sum(oi.quantity) <> 0 THEN sum(oi.total_price)::DOUBLE / sum(oi.quantity) END
         AS average_unit_price
FROM stored_products p JOIN stored_order_items oi ON p.product_id = oi.product_id
GROUP BY p.category ORDER BY total_revenue DESC, p.category NULLS LAST
"""

COUNTRY_SALES_SQL = """
SELECT country, count(DISTINCT order_id) AS num_orders, count(DISTINCT customer_id) AS num_customers,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(total_amount)::DOUBLE / count(total_amount) AS average_order_value
FROM stored_orders GROUP BY country ORDER BY total_revenue DESC, country NULLS LAST
"""

TOP_COUNTRIES_SQL = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, country NULLS LAST)::INT AS rank,
       country, num_orders, num_customers, total_revenue
FROM ({COUNTRY_SALES_SQL}) ORDER BY rank LIMIT 10
"""

SEGMENT_PERFORMANCE_SQL = """
SELECT cs.segment, count(DISTINCT cs.customer_id) AS num_customers,
       avg(c.total_purchases)::DOUBLE AS avg_purchase_frequency,
       sum(c.total_spent)::DOUBLE / count(c.total_spent) AS avg_customer_spend,
       sum(c.total_spent)::DOUBLE AS total_segment_revenue,
       min(c.first_purchase_date) AS earliest_purchase, max(c.last_purchase_date) AS latest_purchase
FROM stored_segments cs JOIN stored_customers c ON cs.customer_id = c.customer_id
GROUP BY cs.segment ORDER BY total_segment_revenue DESC, cs.segment NULLS LAST
"""

CUSTOMER_PURCHASE_HISTORY_SQL = """
SELECT c.customer_id, c.country, c.first_purchase_date, c.last_purchase_date,
       (DATE '2024-01-01' - c.last_purchase_date)::INT AS days_since_last_purchase,
       c.total_purchases, c.total_spent::DOUBLE AS total_spent,
       CASE WHEN c.total_purchases <> 0 THEN c.total_spent::DOUBLE / c.total_purchases END AS average_order_value,
       cs.segment
FROM stored_customers c LEFT JOIN stored_segments cs ON c.customer_id = cs.customer_id
"""

RFM_DETAIL_SQL = """
SELECT cs.customer_id, c.country, (DATE '2024-01-01' - c.last_purchase_date)::INT AS recency_days,
       c.total_purchases AS frequency, c.total_spent::DOUBLE AS monetary,
       cs.recency_score, cs.frequency_score, cs.monetary_score, cs.rfm_score, cs.segment
FROM stored_segments cs JOIN stored_customers c ON cs.customer_id = c.customer_id
"""

CUSTOMER_CATEGORY_AFFINITY_SQL = """
SELECT o.customer_id, p.category, count(DISTINCT o.order_id) AS num_orders,
       sum(oi.quantity)::BIGINT AS total_quantity, sum(oi.total_price)::DOUBLE AS total_spent
FROM stored_orders o JOIN stored_order_items oi ON o.order_id = oi.order_id
JOIN stored_products p ON oi.product_id = p.product_id
GROUP BY o.customer_id, p.category ORDER BY o.customer_id NULLS LAST, total_spent DESC, p.category NULLS LAST
"""

WEEKDAY_HOUR_SALES_SQL = """
SELECT dayofweek(order_date)::INT AS day_of_week, hour(order_date)::INT AS hour_of_day,
       count(DISTINCT order_id) AS num_orders, sum(total_amount)::DOUBLE AS total_revenue
FROM stored_orders GROUP BY 1, 2 ORDER BY 1, 2
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH per_order AS (SELECT order_id, sum(total_price) AS items_amount FROM stored_order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount, p.items_amount::DECIMAL(28,2) AS items_amount,
       (p.items_amount - o.total_amount)::DECIMAL(29,2) AS difference
FROM stored_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
WHERE p.items_amount IS NULL OR o.total_amount IS NULL OR p.items_amount <> o.total_amount
"""

_COHORT_CTE = """
WITH dated AS (
  SELECT *, date_trunc('month', order_date)::DATE AS month FROM stored_orders WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM dated GROUP BY customer_id),
joined AS (SELECT d.*, f.cohort FROM dated d JOIN firsts f ON d.customer_id = f.customer_id)
"""

CUSTOMER_COHORTS_SQL = _COHORT_CTE + """
SELECT cohort, month, datediff('month', cohort, month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS num_orders,
       sum(total_amount)::DOUBLE AS total_revenue
FROM joined GROUP BY cohort, month ORDER BY cohort, month
"""

REPEAT_CUSTOMER_RATE_SQL = _COHORT_CTE + """
SELECT month, count(DISTINCT customer_id) AS num_customers,
       count(DISTINCT CASE WHEN cohort < month THEN customer_id END) AS returning_customers,
       count(DISTINCT CASE WHEN cohort < month THEN customer_id END)::DOUBLE / count(DISTINCT customer_id)
         AS returning_share
FROM joined GROUP BY month ORDER BY month
"""

CATEGORY_MONTH_SALES_SQL = """
SELECT date_trunc('month', o.order_date)::DATE AS month, p.category, count(DISTINCT oi.order_id) AS num_orders,
       sum(oi.quantity)::BIGINT AS total_quantity, sum(oi.total_price)::DOUBLE AS total_revenue
FROM stored_order_items oi JOIN stored_orders o ON oi.order_id = o.order_id
JOIN stored_products p ON oi.product_id = p.product_id
GROUP BY 1, 2 ORDER BY 1, total_revenue DESC, 2 NULLS LAST
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH per_order AS (
  SELECT order_id, count(*) AS num_lines, count(DISTINCT product_id) AS num_products
  FROM stored_order_items GROUP BY order_id)
SELECT num_lines, num_products, count(*) AS num_orders FROM per_order GROUP BY 1, 2 ORDER BY 1, 2
"""
