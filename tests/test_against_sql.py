"""Every report and batch query against its DuckDB reference statement."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, duck, table_dir
from tillroll.operators import baskets, cleaning, cube, entities, lifetime, maintenance, quality, reports, rfm
from tillroll.plans import jobs, load, runs, views

CASES = [
    (runs.clean_lines, cleaning.CLEAN_LINES_RESULT_SQL),
    (runs.categorize, entities.CATEGORIZE_SQL),
    (runs.cleaning_report, cleaning.CLEANING_REPORT_SQL),
    (runs.quarantine_bad_lines, cleaning.QUARANTINE_SQL),
    (runs.category_distribution, entities.CATEGORY_DISTRIBUTION_SQL),
    (runs.build_customers, entities.BUILD_CUSTOMERS_SQL),
    (runs.build_products, entities.BUILD_PRODUCTS_SQL),
    (runs.build_orders, entities.BUILD_ORDERS_SQL),
    (runs.merge_split_invoices, entities.MERGE_SPLIT_INVOICES_SQL),
    (runs.build_order_items, entities.BUILD_ORDER_ITEMS_SQL),
    (runs.normalize, entities.NORMALIZE_SQL),
    (runs.split_invoice_loss, entities.SPLIT_INVOICE_LOSS_SQL),
    (runs.batch_monthly_growth, entities.BATCH_MONTHLY_GROWTH_SQL),
    (runs.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    (runs.rfm_fallback_scores, rfm.RFM_FALLBACK_SCORES_SQL),
    (runs.batch_segment_performance, rfm.BATCH_SEGMENT_PERFORMANCE_SQL),
    (runs.duplicate_lines, quality.DUPLICATE_LINES_SQL),
    (runs.customer_country_conflicts, quality.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    (runs.product_attribute_conflicts, quality.PRODUCT_ATTRIBUTE_CONFLICTS_SQL),
    (runs.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (runs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (runs.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (runs.check_columns, quality.CHECK_COLUMNS_SQL),
    (runs.table_counts, quality.TABLE_COUNTS_SQL),
    (runs.order_total_reconciliation, reports.ORDER_TOTAL_RECONCILIATION_SQL),
    (runs.daily_sales, reports.DAILY_SALES_SQL),
    (runs.monthly_sales, reports.MONTHLY_SALES_SQL),
    (runs.quarterly_sales, reports.QUARTERLY_SALES_SQL),
    (runs.monthly_growth, reports.MONTHLY_GROWTH_SQL),
    (runs.product_sales, reports.PRODUCT_SALES_SQL),
    (runs.top_products, reports.TOP_PRODUCTS_SQL),
    (runs.top10_products, reports.TOP10_PRODUCTS_SQL),
    (runs.category_sales, reports.CATEGORY_SALES_SQL),
    (runs.country_sales, reports.COUNTRY_SALES_SQL),
    (runs.top_countries, reports.TOP_COUNTRIES_SQL),
    (runs.segment_performance, reports.SEGMENT_PERFORMANCE_SQL),
    (runs.customer_purchase_history, reports.CUSTOMER_PURCHASE_HISTORY_SQL),
    (runs.rfm_detail, reports.RFM_DETAIL_SQL),
    (runs.customer_category_affinity, reports.CUSTOMER_CATEGORY_AFFINITY_SQL),
    (runs.weekday_hour_sales, reports.WEEKDAY_HOUR_SALES_SQL),
    (runs.segment_distribution, quality.SEGMENT_DISTRIBUTION_SQL),
    (runs.score_distribution, quality.SCORE_DISTRIBUTION_SQL),
    (runs.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    (runs.repeat_customer_rate, reports.REPEAT_CUSTOMER_RATE_SQL),
    (runs.category_month_sales, reports.CATEGORY_MONTH_SALES_SQL),
    (runs.basket_size_distribution, reports.BASKET_SIZE_DISTRIBUTION_SQL),
    (runs.customer_lifetime_value, lifetime.CUSTOMER_LIFETIME_VALUE_SQL),
    (runs.segment_migration, lifetime.SEGMENT_MIGRATION_SQL),
    (runs.refresh_lifetime_totals, lifetime.REFRESH_LIFETIME_TOTALS_SQL),
    (runs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (runs.recommend_products, baskets.RECOMMEND_PRODUCTS_SQL),
    (runs.sales_cube, cube.SALES_CUBE_SQL),
    (jobs.upsert_customers_from_folder, maintenance.UPSERT_CUSTOMERS_SQL),
    (jobs.upsert_products_from_folder, maintenance.UPSERT_PRODUCTS_SQL),
    (jobs.upsert_orders_from_folder, maintenance.UPSERT_ORDERS_SQL),
    (jobs.rfm_job_from_folder, rfm.RFM_JOB_SQL),
    (jobs.sql_query_from_folder, views.ORDERS_OF_COUNTRY_REFERENCE_SQL),
    (jobs.export_entities_from_folder, entities.ENTITY_COUNTS_SQL),
    (jobs.sales_job_from_folder, jobs.SALES_JOB_SQL),
    (jobs.export_reports_from_folder, jobs.EXPORT_REPORTS_SQL),
    (jobs.run_all_steps_from_folder, jobs.RUN_ALL_STEPS_SQL),
    (jobs.publish_views_from_folder, views.PUBLISH_VIEWS_SQL),
    (jobs.load_batch_from_folder, load.LOAD_BATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001, sql))


ODD_CASES = CASES


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_odd_tables(spark, query, sql):
    folder = table_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables beside the scale folders")
    assert_same(query(spark, folder), duck(folder, sql))
