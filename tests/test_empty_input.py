"""Empty landed lines and empty warehouse tables give empty results with the right schema."""

from __future__ import annotations

import pytest

from conftest import table_dir
from tillroll.plans import runs
from tillroll.session import fresh_dir

STEMS = ("invoice_lines", "stored_customers", "stored_products", "stored_orders", "stored_order_items",
         "stored_segments", "load_log")

QUERIES = [runs.clean_lines, runs.categorize, runs.build_customers, runs.build_products, runs.build_orders,
           runs.merge_split_invoices, runs.build_order_items, runs.normalize, runs.split_invoice_loss,
           runs.batch_monthly_growth, runs.rfm_segments, runs.rfm_segments_approx, runs.duplicate_lines,
           runs.late_arrivals, runs.category_distribution, runs.daily_sales, runs.monthly_growth,
           runs.top_products, runs.category_sales, runs.country_sales, runs.segment_performance,
           runs.customer_purchase_history, runs.customer_category_affinity, runs.weekday_hour_sales,
           runs.table_counts, runs.check_foreign_keys, runs.customer_cohorts, runs.quarantine_bad_lines]


@pytest.fixture(scope="module")
def empty_folder(spark):
    source = table_dir("sf0.001")
    target = fresh_dir(spark, "empty-tables")
    for stem in STEMS:
        spark.read.parquet(f"{source}/{stem}.parquet").limit(0).write.parquet(f"{target}/{stem}.parquet")
    return target


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_empty_tables(spark, empty_folder, query):
    full = query(spark, table_dir("sf0.001"))
    empty = query(spark, empty_folder)
    rows = empty.collect()
    assert empty.schema.simpleString() == full.schema.simpleString()
    if query in (runs.normalize, runs.table_counts):
        assert all((r.num_rows or 0) == 0 for r in rows)
    else:
        assert rows == []


def test_empty_cleaning_report(spark, empty_folder):
    row = runs.cleaning_report(spark, empty_folder).first()
    assert row.rows_before == 0 and row.rows_after == 0 and row.removed_pct is None
