"""Publishing the reports as SQL views, and parameterized SQL over them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.sources.warehouse import Warehouse

# View name -> the report it shows.
VIEW_NAMES = (
    "vw_daily_sales", "vw_monthly_sales", "vw_product_sales", "vw_country_sales",
    "vw_customer_purchase_history", "vw_rfm_analysis", "vw_category_analysis",
    "vw_customer_product_affinity", "vw_time_analysis", "vw_segment_performance",
)

# Where views are published -> the prefix of their names.
SCOPES = {"session": "", "global": "global_temp."}


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register warehouse tables as temporary views under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def report_frames(tables: dict[str, DataFrame], as_of: dt.date | str) -> dict[str, DataFrame]:
    """The ten published reports over warehouse tables, keyed by view name."""
    orders, items, products = tables["orders"], tables["order_items"], tables["products"]
    customers, segments = tables["customers"], tables["customer_segments"]
    return {
        "vw_daily_sales": reports.period_sales(orders, "day"),
        "vw_monthly_sales": reports.period_sales(orders, "month"),
        "vw_product_sales": reports.product_sales(items, products),
        "vw_country_sales": reports.country_sales(orders),
        "vw_customer_purchase_history": reports.customer_purchase_history(customers, segments, as_of),
        "vw_rfm_analysis": reports.rfm_detail(segments, customers, as_of),
        "vw_category_analysis": reports.category_sales(items, products),
        "vw_customer_product_affinity": reports.customer_category_affinity(orders, items, products),
        "vw_time_analysis": reports.weekday_hour_sales(orders),
        "vw_segment_performance": reports.segment_performance(segments, customers),
    }


def publish_views(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date | str,
                  scope: str = "session") -> DataFrame:
    """Replace the ten report views and return (view_name, num_rows) as of now.

    Views are temporary views over lazy plans: querying one recomputes it
    from the tables, nothing is stored. ``scope="global"`` publishes them in
    the application-wide ``global_temp`` database, where every session of
    the application (for example a SQL endpoint) can query them.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be 'session' or 'global', not {scope!r}")
    for name, df in report_frames(tables, as_of).items():
        if scope == "global":
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return count_views(spark, scope)


def count_views(spark: SparkSession, scope: str = "session") -> DataFrame:
    """(view_name, num_rows) of the published report views, as they are now."""
    counts = [spark.table(SCOPES[scope] + name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("num_rows"))
              for name in VIEW_NAMES]
    return reduce(DataFrame.unionByName, counts)


def follow_warehouse(warehouse: Warehouse, as_of: dt.date | str | None = None, scope: str = "session") -> DataFrame:
    """Publish the report views and renew them after each commit made through ``warehouse``.

    So a view queried after a load shows the new rows. After commits of another
    application, call this again. Without a date, views measure from the day of
    the last change. Returns (view_name, num_rows) as of now.
    """
    def publish() -> DataFrame:
        return publish_views(warehouse.spark, warehouse.tables(), as_of or dt.date.today(), scope)

    def renew(changed: set[str]) -> None:
        if changed != {"data_processing_log"}:
            publish()

    warehouse.after_commit[:] = [renew]
    return publish()


def sql_query(spark: SparkSession, text: str, params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) bound as values, never pasted into the text."""
    return spark.sql(text, args=params or {})


ORDERS_OF_COUNTRY_SQL = """
SELECT order_id, customer_id, order_date, country, total_amount
FROM stored_orders
WHERE country = :country AND to_date(order_date) BETWEEN :date_from AND :date_to
"""

# The same extract as a DuckDB reference statement with the values in place.
ORDERS_OF_COUNTRY_REFERENCE_SQL = """
SELECT order_id, customer_id, order_date, country, total_amount FROM stored_orders
WHERE country = 'Bremora' AND order_date::DATE BETWEEN DATE '2022-06-01' AND DATE '2022-12-31'
"""


def _published_views_sql() -> str:
    r = reports
    views = {
        "vw_daily_sales": r.DAILY_SALES_SQL, "vw_monthly_sales": r.MONTHLY_SALES_SQL,
        "vw_product_sales": r.PRODUCT_SALES_SQL, "vw_country_sales": r.COUNTRY_SALES_SQL,
        "vw_customer_purchase_history": r.CUSTOMER_PURCHASE_HISTORY_SQL, "vw_rfm_analysis": r.RFM_DETAIL_SQL,
        "vw_category_analysis": r.CATEGORY_SALES_SQL,
        "vw_customer_product_affinity": r.CUSTOMER_CATEGORY_AFFINITY_SQL,
        "vw_time_analysis": r.WEEKDAY_HOUR_SALES_SQL, "vw_segment_performance": r.SEGMENT_PERFORMANCE_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS num_rows FROM ({sql})"
                              for n, sql in views.items())


PUBLISH_VIEWS_SQL = _published_views_sql()
