"""Re-reading exported customers for scoring without a warehouse connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import CUSTOMERS
from tillroll.sources.csv_files import read_csv


def scan_saved_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers exported as CSV (dates as yyyy-MM-dd text) read back with the customers schema."""
    return read_csv(spark, path, CUSTOMERS)
