"""Splitting clean lines into the warehouse entities.

Customers, products, orders and order items are each one aggregation (or a
projection) over the categorized clean lines:

* customers: per CustomerID, the country of its first line in file order
  that names one, first and last purchase dates, distinct invoices, spend;
* products: per StockCode, description, price and category of its first
  line in file order;
* orders: per invoice, the amount of the last (customer, time, country)
  group, or of all groups with ``split_invoices="merge"``;
* order items: one per clean line, numbered within its invoice.

"First line in file order" is a minimum over a struct that leads with
``row_seq``. That is an ordinary aggregate with a map-side partial step, so
a very popular product or a wholesale customer with a large share of all
lines never lands whole in one task, unlike a window over the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import to_money
from tillroll.operators.numbering import number_within
from tillroll.schemas import require_columns

ORDER_KEYS = ("InvoiceNo", "CustomerID", "InvoiceDate", "Country")


def build_customers(clean: DataFrame) -> DataFrame:
    """One customer record per CustomerID of the clean lines."""
    require_columns(clean, ("row_seq", "CustomerID", "Country", "InvoiceDate", "InvoiceNo", "TotalPrice"),
                    "clean lines")
    first_country = F.min(F.when(F.col("Country").isNotNull(), F.struct("row_seq", "Country")))
    return (clean.groupBy(F.col("CustomerID").alias("customer_id"))
            .agg(first_country.getField("Country").alias("country"),
                 F.min(F.to_date("InvoiceDate")).alias("first_purchase_date"),
                 F.max(F.to_date("InvoiceDate")).alias("last_purchase_date"),
                 F.count_distinct("InvoiceNo").cast("int").alias("total_purchases"),
                 to_money(F.sum("TotalPrice")).alias("total_spent")))


def build_products(categorized: DataFrame) -> DataFrame:
    """One product per StockCode from its first clean line; NULL codes form one row."""
    require_columns(categorized, ("row_seq", "StockCode", "Description", "UnitPrice", "Category"),
                    "categorized lines")
    first = F.min(F.struct("row_seq", "Description", "UnitPrice", "Category"))
    return (categorized.groupBy("StockCode").agg(first.alias("f"))
            .select(F.concat(F.lit("P"), F.col("StockCode")).alias("product_id"),
                    F.col("f.Description").alias("description"),
                    to_money(F.col("f.UnitPrice")).alias("unit_price"),
                    F.col("f.Category").alias("category"),
                    F.col("StockCode").alias("stock_code")))


def order_groups(clean: DataFrame) -> DataFrame:
    """Line amounts summed per (invoice, customer, time, country); NULL time or country left out."""
    require_columns(clean, ORDER_KEYS + ("TotalPrice",), "clean lines")
    return (clean.filter(F.col("InvoiceDate").isNotNull() & F.col("Country").isNotNull()
                         & F.col("InvoiceNo").isNotNull() & F.col("CustomerID").isNotNull())
            .groupBy(*ORDER_KEYS).agg(F.sum("TotalPrice").alias("amount")))


def build_orders(clean: DataFrame, split_invoices: str = "last") -> DataFrame:
    """One order per invoice number.

    ``split_invoices="last"`` keeps, of several groups of one invoice, only
    the group that sorts last by (customer, time, country), as the warehouse
    load has always stored it; ``"merge"`` sums all groups and takes the
    other attributes from the earliest group (ties by customer, country).
    """
    groups = order_groups(clean)
    if split_invoices == "last":
        pick = F.max(F.struct("CustomerID", "InvoiceDate", "Country", "amount"))
        picked = groups.groupBy("InvoiceNo").agg(pick.alias("g"))
        amount = F.col("g.amount")
    elif split_invoices == "merge":
        pick = F.min(F.struct("InvoiceDate", "CustomerID", "Country"))
        picked = groups.groupBy("InvoiceNo").agg(pick.alias("g"), F.sum("amount").alias("total"))
        amount = F.col("total")
    else:
        raise ValueError(f"split_invoices must be 'last' or 'merge', not {split_invoices!r}")
    return picked.select(F.col("InvoiceNo").alias("order_id"),
                         F.col("g.CustomerID").alias("customer_id"),
                         F.col("g.InvoiceDate").alias("order_date"),
                         F.col("g.Country").alias("country"),
                         to_money(amount).alias("total_amount"))


def split_invoice_loss(clean: DataFrame) -> DataFrame:
    """Invoices with several order groups and the revenue the last-group rule drops."""
    groups = order_groups(clean)
    per_invoice = groups.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("num_groups"),
        F.sum("amount").alias("lines_amount"),
        F.max(F.struct("CustomerID", "InvoiceDate", "Country", "amount")).getField("amount").alias("kept"))
    return (per_invoice.filter(F.col("num_groups") >= 2)
            .select(F.col("InvoiceNo").alias("order_id"), "num_groups",
                    to_money(F.col("lines_amount")).alias("lines_amount"),
                    to_money(F.col("kept")).alias("kept_amount"),
                    to_money(F.col("lines_amount") - F.col("kept")).alias("lost_amount")))


def build_order_items(clean: DataFrame, numbered: bool = True) -> DataFrame:
    """One item per clean line, numbered 1.. within its invoice in file order.

    Repeated lines are kept; lines whose invoice has no order are kept too.
    The numbering splits a very large invoice over many tasks (see
    ``tillroll.operators.numbering``). Without ``numbered``, items have no
    order_item_id and are not shuffled; counts and sums need no more.
    """
    require_columns(clean, ("row_seq", "InvoiceNo", "StockCode", "Quantity", "UnitPrice", "TotalPrice"),
                    "clean lines")
    lines = number_within(clean, "InvoiceNo", "row_seq", "order_item_id") if numbered else clean
    return lines.select(
        F.col("InvoiceNo").alias("order_id"),
        *(["order_item_id"] if numbered else []),
        F.concat(F.lit("P"), F.col("StockCode")).alias("product_id"),
        F.col("Quantity").alias("quantity"),
        to_money(F.col("UnitPrice")).alias("unit_price"),
        to_money(F.col("TotalPrice")).alias("total_price"))


@dataclass(frozen=True)
class Batch:
    """The four warehouse entities built from one set of clean lines."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products,
                "orders": self.orders, "order_items": self.order_items}


def build_batch(lines: DataFrame, split_invoices: str = "last", numbered: bool = True) -> Batch:
    """The four entities of categorized clean lines, each its own plan over ``lines``."""
    return Batch(customers=build_customers(lines),
                 products=build_products(lines),
                 orders=build_orders(lines, split_invoices),
                 order_items=build_order_items(lines, numbered))


def normalize(categorized: DataFrame, split_invoices: str = "last", numbered: bool = True) -> Batch:
    """Split categorized clean lines into the four entities; items get numbers only if ``numbered``.

    Each entity is its own plan and pre-aggregates on its own key. A job
    that needs all four computes them over cached or staged lines (see
    ``tillroll.plans.load.cached_batch``) so the lines are cleaned once.
    """
    return build_batch(categorized, split_invoices, numbered)


def batch_summary(batch: Batch) -> DataFrame:
    """One row per entity: its row count and money total."""
    parts = [
        batch.customers.agg(F.lit("customers").alias("entity"), F.count(F.lit(1)).alias("num_rows"),
                            F.sum("total_spent").alias("amount")),
        batch.products.agg(F.lit("products").alias("entity"), F.count(F.lit(1)).alias("num_rows"),
                           F.sum("unit_price").alias("amount")),
        batch.orders.agg(F.lit("orders").alias("entity"), F.count(F.lit(1)).alias("num_rows"),
                         F.sum("total_amount").alias("amount")),
        batch.order_items.agg(F.lit("order_items").alias("entity"), F.count(F.lit(1)).alias("num_rows"),
                              F.sum("total_price").alias("amount")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", "num_rows", F.col("amount").cast("decimal(38,2)").alias("amount"))


# DuckDB reference statements; each expects CLEAN_LINES_SQL's common table
# expressions (and ``categorized`` where named) in front of it.
CATEGORIZED_CTE = ", categorized AS (SELECT *, {case} AS Category FROM clean_lines)"

BUILD_CUSTOMERS_BODY = """
SELECT CustomerID AS customer_id,
       arg_min(Country, row_seq) FILTER (WHERE Country IS NOT NULL) AS country,
       min(InvoiceDate::DATE) AS first_purchase_date,
       max(InvoiceDate::DATE) AS last_purchase_date,
       count(DISTINCT InvoiceNo)::INTEGER AS total_purchases,
       round(sum(TotalPrice), 2)::DECIMAL(18,2) AS total_spent
FROM clean_lines GROUP BY CustomerID
"""

BUILD_PRODUCTS_BODY = """
SELECT 'P' || StockCode AS product_id,
       arg_min(Description, row_seq) AS description,
       round(arg_min(UnitPrice, row_seq), 2)::DECIMAL(18,2) AS unit_price,
       arg_min(Category, row_seq) AS category,
       StockCode AS stock_code
FROM categorized GROUP BY StockCode
"""

ORDER_GROUPS_CTE = """
, order_groups AS (
  SELECT InvoiceNo, CustomerID, InvoiceDate, Country, sum(TotalPrice) AS amount
  FROM clean_lines WHERE InvoiceDate IS NOT NULL AND Country IS NOT NULL
  GROUP BY InvoiceNo, CustomerID, InvoiceDate, Country),
ranked_groups AS (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNo
            ORDER BY CustomerID DESC, InvoiceDate DESC, Country DESC) AS rn
  FROM order_groups)
"""

BUILD_ORDERS_BODY = """
SELECT InvoiceNo AS order_id, CustomerID AS customer_id, InvoiceDate AS order_date,
       Country AS country, round(amount, 2)::DECIMAL(18,2) AS total_amount
FROM ranked_groups WHERE rn = 1
"""

MERGE_SPLIT_BODY = """
, earliest AS (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNo
            ORDER BY InvoiceDate, CustomerID, Country) AS rn_first,
         sum(amount) OVER (PARTITION BY InvoiceNo) AS total
  FROM order_groups)
SELECT InvoiceNo AS order_id, CustomerID AS customer_id, InvoiceDate AS order_date,
       Country AS country, round(total, 2)::DECIMAL(18,2) AS total_amount
FROM earliest WHERE rn_first = 1
"""

SPLIT_LOSS_BODY = """
, per_invoice AS (
  SELECT InvoiceNo, count(*) AS num_groups, sum(amount) AS lines_amount,
         max(CASE WHEN rn = 1 THEN amount END) AS kept
  FROM ranked_groups GROUP BY InvoiceNo)
SELECT InvoiceNo AS order_id, num_groups,
       round(lines_amount, 2)::DECIMAL(18,2) AS lines_amount,
       round(kept, 2)::DECIMAL(18,2) AS kept_amount,
       round(lines_amount - kept, 2)::DECIMAL(18,2) AS lost_amount
FROM per_invoice WHERE num_groups >= 2
"""

BUILD_ORDER_ITEMS_BODY = """
SELECT InvoiceNo AS order_id,
       row_number() OVER (PARTITION BY InvoiceNo ORDER BY row_seq)::BIGINT AS order_item_id,
       'P' || StockCode AS product_id, Quantity AS quantity,
       round(UnitPrice, 2)::DECIMAL(18,2) AS unit_price,
       round(TotalPrice, 2)::DECIMAL(18,2) AS total_price
FROM clean_lines
"""


def _with_clean(body: str, categorized: bool = False) -> str:
    from tillroll.operators.catalog import CATEGORY_CASE_SQL
    from tillroll.operators.cleaning import CLEAN_LINES_SQL
    cte = CATEGORIZED_CTE.format(case=CATEGORY_CASE_SQL) if categorized else ""
    return CLEAN_LINES_SQL + cte + body


BUILD_CUSTOMERS_SQL = _with_clean(BUILD_CUSTOMERS_BODY)
BUILD_PRODUCTS_SQL = _with_clean(BUILD_PRODUCTS_BODY, categorized=True)
BUILD_ORDERS_SQL = _with_clean(ORDER_GROUPS_CTE + BUILD_ORDERS_BODY)
MERGE_SPLIT_INVOICES_SQL = _with_clean(ORDER_GROUPS_CTE + MERGE_SPLIT_BODY)
SPLIT_INVOICE_LOSS_SQL = _with_clean(ORDER_GROUPS_CTE + SPLIT_LOSS_BODY)
BUILD_ORDER_ITEMS_SQL = _with_clean(BUILD_ORDER_ITEMS_BODY)
CATEGORIZE_SQL = _with_clean(" SELECT row_seq, Category FROM categorized", categorized=True)
CATEGORY_DISTRIBUTION_SQL = _with_clean("""
SELECT Category AS category, count(*) AS num_lines, count(*) OVER () AS num_categories
FROM categorized GROUP BY Category ORDER BY num_lines DESC, category
""", categorized=True)
NORMALIZE_SQL = _with_clean(ORDER_GROUPS_CTE + f"""
, customers AS ({BUILD_CUSTOMERS_BODY}),
products AS ({BUILD_PRODUCTS_BODY}),
orders AS ({BUILD_ORDERS_BODY}),
items AS ({BUILD_ORDER_ITEMS_BODY})
SELECT 'customers' AS entity, count(*) AS num_rows, sum(total_spent)::DECIMAL(38,2) AS amount FROM customers
UNION ALL SELECT 'products', count(*), sum(unit_price)::DECIMAL(38,2) FROM products
UNION ALL SELECT 'orders', count(*), sum(total_amount)::DECIMAL(38,2) FROM orders
UNION ALL SELECT 'order_items', count(*), sum(total_price)::DECIMAL(38,2) FROM items
""", categorized=True)
BATCH_MONTHLY_GROWTH_SQL = _with_clean(ORDER_GROUPS_CTE + f"""
, orders AS ({BUILD_ORDERS_BODY}),
monthly AS (
  SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_id) AS num_orders,
         count(DISTINCT customer_id) AS num_customers, sum(total_amount)::DOUBLE AS total_revenue,
         sum(total_amount)::DOUBLE / count(DISTINCT order_id) AS average_order_value
  FROM orders GROUP BY 1)
SELECT month, num_orders, num_customers, total_revenue, average_order_value,
       CASE WHEN lag(total_revenue) OVER w <> 0 THEN (total_revenue / lag(total_revenue) OVER w - 1) * 100 END
         AS revenue_growth,
       CASE WHEN lag(num_orders) OVER w <> 0 THEN (num_orders::DOUBLE / lag(num_orders) OVER w - 1) * 100 END
         AS order_growth,
       CASE WHEN lag(num_customers) OVER w <> 0
            THEN (num_customers::DOUBLE / lag(num_customers) OVER w - 1) * 100 END AS customer_growth
FROM monthly WINDOW w AS (ORDER BY month) ORDER BY month
""")

ENTITY_COUNTS_SQL = _with_clean(ORDER_GROUPS_CTE + f"""
, customers AS ({BUILD_CUSTOMERS_BODY}),
products AS ({BUILD_PRODUCTS_BODY}),
orders AS ({BUILD_ORDERS_BODY})
SELECT 'customers' AS entity, count(*) AS num_rows FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'order_items', count(*) FROM clean_lines
""", categorized=True)
