"""Data quality checks on raw lines, batch entities and warehouse tables.

Key, column and link rules that a database would enforce with constraints
are stated as queries that list the breaking rows; nothing is collected to
the driver, and link checks are anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.schemas import RAW_COLUMNS


# Passes over the lines in which ``duplicate_lines`` groups them.
SHARES = 4


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, key_value, num_rows) for each NULL or repeated key of ``df``."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return (counts.filter(F.col("key_value").isNull() | (F.col("num_rows") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "num_rows"))


def check_unique_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """NULL or repeated primary keys across the named tables: {name: (frame, key)}."""
    return _union_all([key_violations(df, key, name) for name, (df, key) in tables.items()])


# (entity, column, rule, limit) for the batch column rules. Limits are text
# lengths in characters for 'max_length' and absolute money values for 'range'.
COLUMN_RULES = (
    ("customers", "customer_id", "not_null", None),
    ("products", "product_id", "not_null", None),
    ("products", "unit_price", "not_null", None),
    ("products", "stock_code", "not_null", None),
    ("orders", "order_id", "not_null", None),
    ("orders", "order_date", "not_null", None),
    ("order_items", "order_id", "not_null", None),
    ("order_items", "product_id", "not_null", None),
    ("order_items", "quantity", "not_null", None),
    ("order_items", "unit_price", "not_null", None),
    ("order_items", "total_price", "not_null", None),
    ("customers", "customer_id", "max_length", 50),
    ("customers", "country", "max_length", 50),
    ("products", "product_id", "max_length", 50),
    ("products", "stock_code", "max_length", 50),
    ("products", "category", "max_length", 100),
    ("orders", "order_id", "max_length", 50),
    ("orders", "customer_id", "max_length", 50),
    ("orders", "country", "max_length", 50),
    ("order_items", "order_id", "max_length", 50),
    ("order_items", "product_id", "max_length", 50),
    ("customers", "total_spent", "range", 100_000_000),
    ("products", "unit_price", "range", 100_000_000),
    ("orders", "total_amount", "range", 100_000_000),
    ("order_items", "unit_price", "range", 100_000_000),
    ("order_items", "total_price", "range", 100_000_000),
)


def _breaks(column: str, rule: str, limit):
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return F.char_length(c) > limit
    if rule == "range":
        return F.abs(c) >= limit
    raise ValueError(rule)


def check_columns(entities: dict[str, DataFrame], rules=COLUMN_RULES) -> DataFrame:
    """Count rule violations per (entity, column, rule); only rules with violations are listed.

    Each entity is scanned once: all its rules are counted in one aggregate.
    """
    frames = []
    for entity, df in entities.items():
        mine = [(c, r, lim) for e, c, r, lim in rules if e == entity and c in df.columns]
        if not mine:
            continue
        agg = df.agg(*[F.count_if(_breaks(c, r, lim)).alias(f"{c}|{r}") for c, r, lim in mine])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"`{c}|{r}`").alias("violations"))
            for c, r, _ in mine])).alias("v"))
        frames.append(stacked.select(F.lit(entity).alias("entity"), "v.column_name", "v.rule", "v.violations"))
    return _union_all(frames).filter(F.col("violations") > 0)


def orphans(child: DataFrame, child_table: str, child_key: str, fk: str, parent: DataFrame,
            parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent row."""
    parents = parent.select(F.col(parent_key).alias(fk)).filter(F.col(fk).isNotNull())
    return (child.filter(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
            .select(F.lit(child_table).alias("child_table"),
                    F.col(child_key).cast("string").alias("child_key"),
                    F.lit(fk).alias("fk_column"),
                    F.col(fk).cast("string").alias("fk_value")))


def check_foreign_keys(customers: DataFrame, products: DataFrame, orders: DataFrame,
                       items: DataFrame, segments: DataFrame) -> DataFrame:
    """Rows of the warehouse tables whose reference points to a missing parent."""
    return _union_all([
        orphans(orders, "orders", "order_id", "customer_id", customers, "customer_id"),
        orphans(items, "order_items", "order_item_id", "order_id", orders, "order_id"),
        orphans(items, "order_items", "order_item_id", "product_id", products, "product_id"),
        orphans(segments, "customer_segments", "customer_id", "customer_id", customers, "customer_id"),
    ])


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and whether customers, products and orders are all non-empty."""
    counts = _union_all([df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("num_rows"))
                         for name, df in tables.items()])
    core = F.when(F.col("table_name").isin("customers", "products", "orders"), F.col("num_rows"))
    populated = F.coalesce(F.min(core).over(Window.partitionBy()) > 0, F.lit(False))
    return counts.withColumn("populated", populated)


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of two or more raw lines equal in all eight raw columns (NULL equals NULL).

    A group of copies is aggregated map-side first, so even one group holding
    a large share of all lines is never gathered in one task.
    As most lines have no copy, a task would hold nearly all its lines for that;
    the lines are grouped in ``SHARES`` passes, so that it holds one share at a time.
    """
    keys = [F.col(c) for c in RAW_COLUMNS]
    share = F.pmod(F.xxhash64("InvoiceNo", "StockCode"), F.lit(SHARES))
    # The share is a key too, so that no task is given the same part of every share.
    grouped = _union_all([
        raw.where(share == i).groupBy(share.alias("share"), *keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("row_seq").alias("first_row_seq")).drop("share")
        for i in range(SHARES)])
    return (grouped.filter(F.col("copies") >= 2)
            .select("first_row_seq", "InvoiceNo", "StockCode", "Description", "Quantity",
                    F.col("InvoiceDate").cast("string").alias("InvoiceDate"),
                    F.col("UnitPrice").cast("double").alias("UnitPrice"), "CustomerID", "Country", "copies"))


def customer_country_conflicts(clean: DataFrame) -> DataFrame:
    """Customers whose clean lines name several countries, with the country kept.

    The per-customer set holds distinct country names only, a small domain
    that does not grow with the number of lines.
    """
    first = F.min(F.when(F.col("Country").isNotNull(), F.struct("row_seq", "Country")))
    grouped = clean.groupBy(F.col("CustomerID").alias("customer_id")).agg(
        F.sort_array(F.collect_set("Country")).alias("countries"), first.getField("Country").alias("kept_country"))
    return (grouped.withColumn("num_countries", F.size("countries").cast("long"))
            .filter(F.col("num_countries") >= 2)
            .select("customer_id", "num_countries", "countries", "kept_country"))


def product_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Stock codes with several descriptions or prices, with the ones the product keeps.

    Lines are first reduced to the few different descriptions and prices of each
    code, with numbers as the only aggregates, so that no task sorts its lines.
    """
    place = F.coalesce("row_seq", F.lit(-2 ** 63))  # A line without a number comes first.
    offers = (clean.filter(F.col("StockCode").isNotNull()).groupBy("StockCode", "Description", "UnitPrice")
              .agg(F.min(place).alias("place")))
    first = F.min(F.struct("place", "Description", "UnitPrice"))
    grouped = offers.groupBy("StockCode").agg(
        F.count_distinct("Description").alias("num_descriptions"),
        F.count_distinct("UnitPrice").alias("num_prices"),
        first.alias("f"))
    return (grouped.filter((F.col("num_descriptions") > 1) | (F.col("num_prices") > 1))
            .select(F.col("StockCode").alias("stock_code"), "num_descriptions", "num_prices",
                    F.col("f.Description").alias("kept_description"),
                    F.col("f.UnitPrice").cast("decimal(18,4)").alias("kept_price")))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """How many whole days after the invoice time raw lines landed, with the cumulative share."""
    invoice_time = parse_invoice_date(F.col("InvoiceDate").cast("string"))
    landed = F.col("loaded_at").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", invoice_time, landed)
    days = F.floor(micros / F.lit(86_400_000_000)).cast("long")
    per_day = (raw.select(days.alias("lateness_days")).filter(F.col("lateness_days").isNotNull())
               .groupBy("lateness_days").agg(F.count(F.lit(1)).alias("num_lines")))
    # One row per distinct lateness value: the running share is a window over
    # that small aggregated set, not over the lines.
    running = F.sum("num_lines").over(Window.orderBy("lateness_days").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("num_lines").over(Window.partitionBy())
    return (per_day.withColumn("cumulative_share", running.cast("double") / total)
            .orderBy("lateness_days"))


# DuckDB reference statements.
def _keys_sql(table: str, key: str, name: str) -> str:
    return (f"SELECT '{name}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS num_rows "
            f"FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1")


STORED_KEYS_SQL = " UNION ALL ".join([
    _keys_sql("stored_customers", "customer_id", "customers"),
    _keys_sql("stored_products", "product_id", "products"),
    _keys_sql("stored_orders", "order_id", "orders"),
    _keys_sql("stored_order_items", "order_item_id", "order_items"),
    _keys_sql("stored_segments", "customer_id", "customer_segments"),
])

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'orders' AS child_table, o.order_id::VARCHAR AS child_key, 'customer_id' AS fk_column, o.customer_id AS fk_value
FROM stored_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items', i.order_item_id::VARCHAR, 'order_id', i.order_id
FROM stored_order_items i WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items', i.order_item_id::VARCHAR, 'product_id', i.product_id
FROM stored_order_items i WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'customer_segments', s.customer_id::VARCHAR, 'customer_id', s.customer_id
FROM stored_segments s WHERE s.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_customers c WHERE c.customer_id = s.customer_id)
"""

TABLE_COUNTS_SQL = """
WITH t AS (
  SELECT 'customers' AS table_name, count(*) AS num_rows FROM stored_customers
  UNION ALL SELECT 'products', count(*) FROM stored_products
  UNION ALL SELECT 'orders', count(*) FROM stored_orders
  UNION ALL SELECT 'order_items', count(*) FROM stored_order_items
  UNION ALL SELECT 'customer_segments', count(*) FROM stored_segments)
SELECT table_name, num_rows,
       (SELECT min(num_rows) > 0 FROM t WHERE table_name IN ('customers', 'products', 'orders')) AS populated
FROM t
"""

DUPLICATE_LINES_SQL = """
SELECT min(row_seq) AS first_row_seq, InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
       UnitPrice, CustomerID, Country, count(*) AS copies
FROM invoice_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING count(*) >= 2
"""

LATE_ARRIVALS_BODY = """
, lateness AS (
  SELECT floor(epoch_us(loaded_at::TIMESTAMP - InvoiceDate) / 86400000000.0)::BIGINT AS lateness_days
  FROM typed WHERE InvoiceDate IS NOT NULL),
per_day AS (SELECT lateness_days, count(*) AS num_lines FROM lateness GROUP BY lateness_days)
SELECT lateness_days, num_lines,
       (sum(num_lines) OVER (ORDER BY lateness_days))::DOUBLE / sum(num_lines) OVER () AS cumulative_share
FROM per_day ORDER BY lateness_days
"""

CUSTOMER_COUNTRY_CONFLICTS_BODY = """
SELECT CustomerID AS customer_id, count(DISTINCT Country) AS num_countries,
       list_sort(list_distinct(list(Country) FILTER (WHERE Country IS NOT NULL))) AS countries,
       arg_min(Country, row_seq) FILTER (WHERE Country IS NOT NULL) AS kept_country
FROM clean_lines GROUP BY CustomerID HAVING count(DISTINCT Country) >= 2
"""

PRODUCT_ATTRIBUTE_CONFLICTS_BODY = """
SELECT StockCode AS stock_code, count(DISTINCT Description) AS num_descriptions,
       count(DISTINCT UnitPrice) AS num_prices,
       arg_min(Description, row_seq) AS kept_description, arg_min(UnitPrice, row_seq) AS kept_price
FROM clean_lines WHERE StockCode IS NOT NULL GROUP BY StockCode
HAVING count(DISTINCT Description) > 1 OR count(DISTINCT UnitPrice) > 1
"""


def _after_clean(body: str) -> str:
    from tillroll.operators.cleaning import CLEAN_LINES_SQL
    return CLEAN_LINES_SQL + body


CUSTOMER_COUNTRY_CONFLICTS_SQL = _after_clean(CUSTOMER_COUNTRY_CONFLICTS_BODY)
PRODUCT_ATTRIBUTE_CONFLICTS_SQL = _after_clean(PRODUCT_ATTRIBUTE_CONFLICTS_BODY)
LATE_ARRIVALS_SQL = _after_clean(LATE_ARRIVALS_BODY)
SEGMENT_DISTRIBUTION_SQL = """
SELECT segment, count(*) AS num_customers FROM stored_segments GROUP BY segment
ORDER BY num_customers DESC, segment NULLS LAST
"""
SCORE_DISTRIBUTION_SQL = """
SELECT 'recency' AS dimension, recency_score AS score, count(*) AS num_customers FROM stored_segments GROUP BY 2
UNION ALL SELECT 'frequency', frequency_score, count(*) FROM stored_segments GROUP BY 2
UNION ALL SELECT 'monetary', monetary_score, count(*) FROM stored_segments GROUP BY 2
"""


def _batch_keys_sql() -> str:
    from tillroll.operators import entities as e
    parts = []
    for sql, key, name in ((e.BUILD_CUSTOMERS_SQL, "customer_id", "batch_customers"),
                           (e.BUILD_PRODUCTS_SQL, "product_id", "batch_products"),
                           (e.BUILD_ORDERS_SQL, "order_id", "batch_orders")):
        parts.append(f"SELECT '{name}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS num_rows "
                     f"FROM ({sql}) GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1")
    return " UNION ALL ".join(parts)


CHECK_UNIQUE_KEYS_SQL = STORED_KEYS_SQL + " UNION ALL " + _batch_keys_sql()


def _check_columns_sql() -> str:
    from tillroll.operators import entities as e
    sources = {"customers": e.BUILD_CUSTOMERS_SQL, "products": e.BUILD_PRODUCTS_SQL,
               "orders": e.BUILD_ORDERS_SQL, "order_items": e.BUILD_ORDER_ITEMS_SQL}
    parts = []
    for entity, column, rule, limit in COLUMN_RULES:
        if rule == "not_null":
            cond = f"{column} IS NULL"
        elif rule == "max_length":
            cond = f"length({column}) > {limit}"
        else:
            cond = f"abs({column}) >= {limit}"
        parts.append(f"SELECT '{entity}' AS entity, '{column}' AS column_name, '{rule}' AS rule, "
                     f"count(*) FILTER (WHERE {cond}) AS violations FROM ({sources[entity]})")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE violations > 0"


CHECK_COLUMNS_SQL = _check_columns_sql()
