"""Reading the landed lines and warehouse tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Warehouse table name -> file stem in a folder of Parquet tables.
STORED_FILES = {
    "customers": "stored_customers",
    "products": "stored_products",
    "orders": "stored_orders",
    "order_items": "stored_order_items",
    "customer_segments": "stored_segments",
    "data_processing_log": "load_log",
}
LINES_FILE = "invoice_lines"


def read_parquet_table(spark: SparkSession, folder: str, stem: str) -> DataFrame:
    """The Parquet table ``stem`` of ``folder`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{stem}.parquet")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed invoice lines of a table folder."""
    return read_parquet_table(spark, folder, LINES_FILE)


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One warehouse table ('customers', 'orders', ...) of a table folder."""
    return read_parquet_table(spark, folder, STORED_FILES[table])
