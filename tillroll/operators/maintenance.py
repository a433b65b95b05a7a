"""Keyed maintenance of warehouse tables: upserts, item replacement, batch validation.

Parquet tables cannot be updated in place, so each operation merges as a
DataFrame: the stored rows whose key is not in the batch (an anti-join), plus
the batch rows. The stored rows may be a whole table or only those of the files
that hold a key of the batch. The caller writes the result to a new location
and publishes it with a warehouse commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.entities import Batch
from tillroll.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, conform


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is not in the batch, unchanged, plus every batch row.

    A batch row replaces all columns of the stored row with its key; batch
    rows with a NULL key are not applied. Keys compare as exact text.
    """
    rows = batch.filter(F.col(key).isNotNull())
    kept = target.join(rows.select(key), key, "left_anti").select(*target.columns)
    return kept.unionByName(rows.select(*target.columns))


def upsert_customers(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Customers by customer_id; totals are replaced by the batch's, not added."""
    return upsert(conform(target, CUSTOMERS), conform(batch, CUSTOMERS), "customer_id")


def upsert_products(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Products by product_id; the batch's NULL-key row is not applied."""
    return upsert(conform(target, PRODUCTS), conform(batch, PRODUCTS), "product_id")


def upsert_orders(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Orders by order_id; a re-sent invoice replaces the stored order."""
    return upsert(conform(target, ORDERS), conform(batch, ORDERS), "order_id")


def replace_order_items(target: DataFrame, batch_orders: DataFrame, batch_items: DataFrame,
                        last_id: int | None = None) -> DataFrame:
    """Replace the stored items of every batch order by the batch's items.

    Items of other orders keep their rows and ids. New items get ids above
    ``last_id`` (default: the largest id in ``target``): ``monotonically_increasing_id`` is unique per row
    and, over a materialized input, stable across task retries. Pass a
    checkpointed or written ``batch_items``.
    """
    target = conform(target, ORDER_ITEMS)
    kept = target.join(batch_orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct(),
                       "order_id", "left_anti")
    largest = target.agg(F.max("order_item_id")).scalar() if last_id is None else F.lit(last_id)
    base = F.coalesce(largest, F.lit(0)).cast("long")
    new = batch_items.withColumn("order_item_id", base + F.monotonically_increasing_id() + 1)
    return conform(kept, ORDER_ITEMS).unionByName(conform(new, ORDER_ITEMS))


def _repeated_or_null(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with a flag: its key is NULL or occurs more than once in ``df``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    flagged = df.join(counts, keys, "left")
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return flagged.withColumn("_bad_key", null_key | (F.coalesce(F.col("_n"), F.lit(1)) > 1)).drop("_n")


def _missing(df: DataFrame, column: str, parents: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Flag rows whose non-NULL ``column`` has no row in ``parents``."""
    keys = (parents.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
            .distinct().withColumn(flag, F.lit(False)))
    return (df.join(keys, column, "left")
            .withColumn(flag, F.col(column).isNotNull() & F.col(flag).isNull()))


def _reasons(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule that holds, NULL if none does."""
    return reduce(lambda rest, rule: F.when(rule[0], F.lit(rule[1])).otherwise(rest), reversed(rules),
                  F.lit(None).cast("string"))


def judged_batch(batch: Batch, merged_customers: DataFrame, merged_products: DataFrame,
                 merged_orders: DataFrame) -> Batch:
    """The batch with a ``reason`` for each row that breaks a load rule, NULL for all others.

    Rules: a NULL or repeated key within its batch entity; a NULL required
    column; an item whose order or product is missing from the merged
    tables; an order whose non-NULL customer is missing from merged customers.
    Stored rows are not judged.
    """
    bad_key = (F.col("_bad_key"), "missing or repeated key")

    def required(*columns: str) -> list[tuple[Column, str]]:
        return [(F.col(c).isNull(), f"missing {c}") for c in columns]

    items = _repeated_or_null(batch.order_items, ["order_id", "order_item_id"])
    items = _missing(items, "order_id", merged_orders, "order_id", "_no_order")
    items = _missing(items, "product_id", merged_products, "product_id", "_no_product")
    judged = {
        "customers": (_repeated_or_null(batch.customers, ["customer_id"]), [bad_key]),
        "products": (_repeated_or_null(batch.products, ["product_id"]), [bad_key, *required("unit_price", "stock_code")]),
        "orders": (_missing(_repeated_or_null(batch.orders, ["order_id"]), "customer_id", merged_customers, "customer_id",
                            "_no_customer"),
                   [bad_key, *required("order_date"), (F.col("_no_customer"), "unknown customer")]),
        "order_items": (items, [bad_key, *required("product_id", "quantity", "unit_price", "total_price"),
                                (F.col("_no_order"), "unknown order"), (F.col("_no_product"), "unknown product")]),
    }
    return Batch(**{name: rows.select(*getattr(batch, name).columns, _reasons(rules).alias("reason"))
                    for name, (rows, rules) in judged.items()})


def batch_violations(batch: Batch, merged_customers: DataFrame, merged_products: DataFrame,
                     merged_orders: DataFrame) -> DataFrame:
    """One row: the number of batch rows breaking at least one load rule (see ``judged_batch``)."""
    judged = judged_batch(batch, merged_customers, merged_products, merged_orders)
    counts = [rows.agg(F.count("reason").alias("n")) for rows in judged.as_dict().values()]
    return reduce(DataFrame.unionByName, counts).agg(F.sum("n").cast("long").alias("violations"))


def _upsert_sql(table: str, key: str, batch_sql: str, columns: str) -> str:
    return f"""
WITH batch AS ({batch_sql})
SELECT {columns} FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.{key} = t.{key})
UNION ALL SELECT {columns} FROM batch WHERE {key} IS NOT NULL
"""


def _reference_sql():
    from tillroll.operators import entities as e
    customers = _upsert_sql("stored_customers", "customer_id", e.BUILD_CUSTOMERS_SQL,
                            "customer_id, country, first_purchase_date, last_purchase_date, total_purchases, "
                            "total_spent")
    products = _upsert_sql("stored_products", "product_id", e.BUILD_PRODUCTS_SQL,
                           "product_id, description, unit_price, category, stock_code")
    orders = _upsert_sql("stored_orders", "order_id", e.BUILD_ORDERS_SQL,
                         "order_id, customer_id, order_date, country, total_amount")
    return customers, products, orders


UPSERT_CUSTOMERS_SQL, UPSERT_PRODUCTS_SQL, UPSERT_ORDERS_SQL = _reference_sql()


def _replace_items_sql() -> str:
    from tillroll.operators import entities as e
    return f"""
WITH b_orders AS ({e.BUILD_ORDERS_SQL}),
b_items AS ({e.BUILD_ORDER_ITEMS_SQL})
SELECT order_item_id, order_id, product_id, quantity, unit_price, total_price, 'kept' AS origin
FROM stored_order_items WHERE order_id NOT IN (SELECT order_id FROM b_orders)
UNION ALL
SELECT NULL, order_id, product_id, quantity, unit_price, total_price, 'new' FROM b_items
"""


# Rows of the item table after replacement: kept rows with their ids, new rows without (their ids are free).
REPLACE_ORDER_ITEMS_ROWS_SQL = _replace_items_sql()
