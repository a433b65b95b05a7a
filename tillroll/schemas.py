"""Declared schemas of raw lines and warehouse tables, and conformance.

Landed text is never type-inferred: it is read as text and cast against
these schemas, so every file of a load gets the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, BooleanType)

RAW_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
               "UnitPrice", "CustomerID", "Country")

# Landed line files as exported: text, except the numeric quantity and price.
LANDED_LINES = StructType([
    StructField("row_seq", LongType()),
    StructField("source_file", StringType()),
    StructField("InvoiceNo", StringType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("InvoiceDate", StringType()),
    StructField("UnitPrice", DoubleType()),
    StructField("CustomerID", StringType()),
    StructField("Country", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

TYPED_LINES = StructType([
    StructField("row_seq", LongType()),
    StructField("source_file", StringType()),
    StructField("InvoiceNo", StringType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("InvoiceDate", TimestampNTZType()),
    StructField("UnitPrice", DecimalType(18, 4)),
    StructField("CustomerID", StringType()),
    StructField("Country", StringType()),
])

CUSTOMERS = StructType([
    StructField("customer_id", StringType(), False),
    StructField("country", StringType()),
    StructField("first_purchase_date", DateType()),
    StructField("last_purchase_date", DateType()),
    StructField("total_purchases", IntegerType()),
    StructField("total_spent", DecimalType(18, 2)),
])

PRODUCTS = StructType([
    StructField("product_id", StringType(), False),
    StructField("description", StringType()),
    StructField("unit_price", DecimalType(18, 2), False),
    StructField("category", StringType()),
    StructField("stock_code", StringType(), False),
])

ORDERS = StructType([
    StructField("order_id", StringType(), False),
    StructField("customer_id", StringType()),
    StructField("order_date", TimestampNTZType(), False),
    StructField("country", StringType()),
    StructField("total_amount", DecimalType(18, 2)),
])

ORDER_ITEMS = StructType([
    StructField("order_item_id", LongType(), False),
    StructField("order_id", StringType(), False),
    StructField("product_id", StringType(), False),
    StructField("quantity", IntegerType(), False),
    StructField("unit_price", DecimalType(18, 2), False),
    StructField("total_price", DecimalType(18, 2), False),
])

SEGMENTS = StructType([
    StructField("customer_id", StringType(), False),
    StructField("recency_score", IntegerType()),
    StructField("frequency_score", IntegerType()),
    StructField("monetary_score", IntegerType()),
    StructField("rfm_score", IntegerType()),
    StructField("segment", StringType()),
])

LOAD_LOG = StructType([
    StructField("log_id", LongType(), False),
    StructField("process_name", StringType(), False),
    StructField("start_time", TimestampNTZType()),
    StructField("end_time", TimestampNTZType()),
    StructField("records_processed", LongType()),
    StructField("status", StringType()),
    StructField("error_message", StringType()),
])

TABLE_COUNTS = StructType([
    StructField("table_name", StringType()),
    StructField("num_rows", LongType()),
    StructField("populated", BooleanType()),
])

# Warehouse table name -> (schema, primary key). Defaults for totals that a
# batch may omit are applied by ``conform``.
WAREHOUSE = {
    "customers": (CUSTOMERS, "customer_id"),
    "products": (PRODUCTS, "product_id"),
    "orders": (ORDERS, "order_id"),
    "order_items": (ORDER_ITEMS, "order_item_id"),
    "customer_segments": (SEGMENTS, "customer_id"),
    "data_processing_log": (LOAD_LOG, "log_id"),
}
DEFAULTS = {"total_purchases": 0, "total_spent": 0, "total_amount": 0}


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail with the names of the columns ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    A column absent from ``df`` takes its default (0 for totals) or NULL;
    NULL values that are present stay NULL. Money is rounded half up to
    cents by the decimal cast.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            col = F.col(field.name).cast(field.dataType)
        else:
            col = F.lit(DEFAULTS.get(field.name)).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)
