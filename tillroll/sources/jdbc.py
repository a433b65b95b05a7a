"""Relational database tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_COLUMNS = ("customer_id", "country", "first_purchase_date", "last_purchase_date",
                    "total_purchases", "total_spent")


def scan_jdbc_customers(spark: SparkSession, url: str, table: str = "customers", properties: dict | None = None,
                        predicates: list[str] | None = None) -> DataFrame:
    """The six customer columns of a database table.

    ``predicates`` (one WHERE clause per partition, e.g. ranges of a hash of
    customer_id) split the read over many connections; without them the
    table is read through one connection.
    """
    query = f"(SELECT {', '.join(CUSTOMER_COLUMNS)} FROM {table}) AS customers"
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, query, predicates=predicates, properties=props)
    return spark.read.jdbc(url, query, properties=props)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append",
              batch_size: int = 10000) -> None:
    """Write ``df`` into a database table in batches, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
