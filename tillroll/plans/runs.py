"""Reports and checks run straight from a folder of Parquet tables.

Each function takes the session and the folder that holds the landed
``invoice_lines`` and the warehouse's ``stored_*`` tables, and returns a
lazy DataFrame. These are the functions a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (baskets, cancellations, catalog, cleaning, cube, entities, forecasts, lifetime,
                                maintenance, quality, reports, rfm)
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_lines, read_stored

# Reference date for recency and day counts in the scheduled reports.
AS_OF = dt.date(2024, 1, 1)
# First days of the purchasing plan and of the campaign to win customers back.
DEMAND_START = dt.date(2023, 3, 4)
REPEAT_START = dt.date(2023, 1, 1)


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.typed_lines(read_lines(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lines(_typed(spark, folder))


def _categorized(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.categorize(_clean(spark, folder))


def _staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Categorized clean lines written once, for queries that read them several times."""
    return stage_table(_categorized(spark, folder), "clean-lines")


# Cleaning and the batch entities.

def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def categorize(spark: SparkSession, folder: str) -> DataFrame:
    return _categorized(spark, folder).select("row_seq", "Category")


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    return cleaning.cleaning_report(typed, cleaning.clean_lines(typed))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined lines side by side; return the quarantine as written."""
    from tillroll.session import fresh_dir
    out = fresh_dir(spark, "cleaning")
    from tillroll.parallel import run_all
    typed = cleaning.typed_lines(read_lines(spark, folder), keep_landed=True)
    run_all({"clean": lambda: cleaning.clean_lines(typed).write.parquet(f"{out}/clean_lines"),
             "quarantine": lambda: cleaning.quarantine_lines(typed).write.parquet(f"{out}/quarantine")})
    return spark.read.parquet(f"{out}/quarantine").select("row_seq", "source_file", "reason")


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_distribution(_categorized(spark, folder))


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    return entities.build_customers(_clean(spark, folder))


def build_products(spark: SparkSession, folder: str) -> DataFrame:
    return entities.build_products(_categorized(spark, folder))


def build_orders(spark: SparkSession, folder: str) -> DataFrame:
    return entities.build_orders(_clean(spark, folder), "last")


def merge_split_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return entities.build_orders(_clean(spark, folder), "merge")


def build_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return entities.build_order_items(stage_table(_clean(spark, folder), "clean-lines"))


def normalize(spark: SparkSession, folder: str) -> DataFrame:
    return entities.batch_summary(entities.normalize(_staged_lines(spark, folder), numbered=False))


def split_invoice_loss(spark: SparkSession, folder: str) -> DataFrame:
    return entities.split_invoice_loss(_clean(spark, folder))


def batch_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    orders = entities.build_orders(_clean(spark, folder), "last")
    return reports.monthly_growth(reports.period_sales(orders, "month"))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments(entities.build_customers(_clean(spark, folder)), AS_OF)


def rfm_segments_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments(entities.build_customers(_clean(spark, folder)), AS_OF, method="approx")


# First week of December 2023: a short purchase window in which most
# customers have a single invoice, so frequency edges collide.
FALLBACK_WINDOW = (dt.date(2023, 12, 1), dt.date(2023, 12, 7))


def rfm_fallback_scores(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    start, end = FALLBACK_WINDOW
    day = F.to_date("InvoiceDate")
    window_lines = clean.filter((day >= F.lit(start)) & (day <= F.lit(end)))
    return rfm.rfm_segments(entities.build_customers(window_lines), AS_OF)


def batch_segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    # Customers feed both the scoring and the summary; staging them keeps
    # the raw lines from being cleaned twice.
    customers = stage_table(entities.build_customers(_clean(spark, folder)), "customers")
    segments = rfm.rfm_segments(customers, AS_OF, stage=False).filter(F.col("segment").isNotNull())
    return reports.segment_performance(segments, customers)


# Checks on lines and batch entities.

def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_lines(read_lines(spark, folder))


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_country_conflicts(_clean(spark, folder))


def product_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_attribute_conflicts(_clean(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(read_lines(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    batch = entities.normalize(_staged_lines(spark, folder), numbered=False)
    return quality.check_columns(batch.as_dict())


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    batch = entities.normalize(_staged_lines(spark, folder), numbered=False)
    return quality.check_unique_keys({
        "customers": (read_stored(spark, folder, "customers"), "customer_id"),
        "products": (read_stored(spark, folder, "products"), "product_id"),
        "orders": (read_stored(spark, folder, "orders"), "order_id"),
        "order_items": (read_stored(spark, folder, "order_items"), "order_item_id"),
        "customer_segments": (read_stored(spark, folder, "customer_segments"), "customer_id"),
        "batch_customers": (batch.customers, "customer_id"),
        "batch_products": (batch.products, "product_id"),
        "batch_orders": (batch.orders, "order_id"),
    })


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    def stored(table: str) -> DataFrame:
        return read_stored(spark, folder, table)
    return quality.check_foreign_keys(stored("customers"), stored("products"), stored("orders"),
                                      stored("order_items"), stored("customer_segments"))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_counts({t: read_stored(spark, folder, t)
                                 for t in ("customers", "products", "orders", "order_items", "customer_segments")})


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_total_reconciliation(read_stored(spark, folder, "orders"),
                                              read_stored(spark, folder, "order_items"))


# Warehouse reports.

def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_sales(read_stored(spark, folder, "orders"), "day")


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_sales(read_stored(spark, folder, "orders"), "month")


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_sales(read_stored(spark, folder, "orders"), "quarter")


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_growth(monthly_sales(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales(read_stored(spark, folder, "order_items"), read_stored(spark, folder, "products"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(product_sales(spark, folder), 20)


def top10_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top10_products(product_sales(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_sales(read_stored(spark, folder, "order_items"), read_stored(spark, folder, "products"))


def country_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_sales(read_stored(spark, folder, "orders"))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_countries(country_sales(spark, folder), 10)


def segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_performance(read_stored(spark, folder, "customer_segments"),
                                       read_stored(spark, folder, "customers"))


def customer_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_purchase_history(read_stored(spark, folder, "customers"),
                                             read_stored(spark, folder, "customer_segments"), AS_OF)


def rfm_detail(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rfm_detail(read_stored(spark, folder, "customer_segments"),
                              read_stored(spark, folder, "customers"), AS_OF)


def customer_category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_category_affinity(read_stored(spark, folder, "orders"),
                                              read_stored(spark, folder, "order_items"),
                                              read_stored(spark, folder, "products"))


def weekday_hour_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_hour_sales(read_stored(spark, folder, "orders"))


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_customers(read_stored(spark, folder, "orders"))


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_distribution(read_stored(spark, folder, "customer_segments"))


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.score_distribution(read_stored(spark, folder, "customer_segments"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohorts(read_stored(spark, folder, "orders"))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_customer_rate(read_stored(spark, folder, "orders"))


def category_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_month_sales(read_stored(spark, folder, "orders"),
                                        read_stored(spark, folder, "order_items"),
                                        read_stored(spark, folder, "products"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_size_distribution(read_stored(spark, folder, "order_items"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime.customer_lifetime_value(read_stored(spark, folder, "customers"), AS_OF)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime.segment_migration(read_stored(spark, folder, "orders"))


def refresh_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Customer totals after a load, from stored and newly landed orders together."""
    lines = stage_table(_clean(spark, folder), "clean-lines")
    customers = maintenance.upsert_customers(read_stored(spark, folder, "customers"), entities.build_customers(lines))
    orders = maintenance.upsert_orders(read_stored(spark, folder, "orders"), entities.build_orders(lines, "last"))
    return lifetime.lifetime_totals(customers, orders)


def match_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.match_cancellations(_typed(spark, folder))


def restate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of the landed lines, net of cancellations in the month of their sale."""
    return cancellations.restate_revenue(_typed(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(read_stored(spark, folder, "order_items"))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.recommend_products(read_stored(spark, folder, "orders"), read_stored(spark, folder, "order_items"),
                                      read_stored(spark, folder, "products"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cube as a table for dashboards and return it as written."""
    names = ("orders", "order_items", "products", "customer_segments")
    return stage_table(cube.sales_cube(*(read_stored(spark, folder, name) for name in names)), "sales-cube")


def forecast_demand(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_demand(read_stored(spark, folder, "orders"), read_stored(spark, folder, "order_items"),
                                     DEMAND_START)


def predict_repeat_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.predict_repeat_purchase(read_stored(spark, folder, "orders"), REPEAT_START)
