"""Properties: results do not depend on partitioning; revenue totals agree across entities."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import as_rows, table_dir
from tillroll.operators import catalog, cleaning, entities, reports
from tillroll.plans import runs
from tillroll.sources.tables import read_lines

QUERIES = (runs.build_customers, runs.build_products, runs.build_orders, runs.build_order_items,
           runs.rfm_segments, runs.split_invoice_loss, runs.customer_country_conflicts)


def test_results_do_not_depend_on_shuffle_partitions(spark):
    folder = table_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([as_rows(q(spark, folder).toPandas()) for q in QUERIES])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_revenue_agrees_across_entities(spark, sf001):
    clean = catalog.categorize(cleaning.clean_lines(cleaning.typed_lines(read_lines(spark, sf001))))
    batch = entities.normalize(clean, "merge")
    lines_total = clean.agg(F.sum("TotalPrice")).first()[0]
    items_total = batch.order_items.agg(F.sum("total_price")).first()[0]
    customers_total = batch.customers.agg(F.sum("total_spent")).first()[0]
    category_total = sum(r.total_revenue for r in reports.category_sales(batch.order_items, batch.products)
                         .collect())
    grouped = clean.filter(F.col("InvoiceDate").isNotNull() & F.col("Country").isNotNull())
    grouped_total = grouped.agg(F.sum("TotalPrice")).first()[0]
    merged_orders_total = batch.orders.agg(F.sum("total_amount")).first()[0]
    n_items = batch.order_items.count()
    n_orders = batch.orders.count()
    n_customers = batch.customers.count()
    # Each stored amount is rounded to cents once, so totals agree within half a cent per row.
    assert abs(items_total - lines_total) <= n_items * 0.005
    assert abs(customers_total - lines_total) <= n_customers * 0.005
    # Items without a product (NULL stock code) find no product in the inner join.
    with_product = batch.order_items.filter(F.col("product_id").isNotNull()).agg(F.sum("total_price")).first()[0]
    assert abs(float(category_total) - float(with_product)) < 0.01
    assert abs(merged_orders_total - grouped_total) <= n_orders * 0.005
