"""Plan checks: per-line work stays in native expressions; filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from tillroll.plans import runs

LINE_AND_REPORT_QUERIES = [
    runs.clean_lines, runs.categorize, runs.build_customers, runs.build_products, runs.build_orders,
    runs.build_order_items, runs.split_invoice_loss, runs.duplicate_lines, runs.late_arrivals,
    runs.customer_country_conflicts, runs.product_attribute_conflicts, runs.daily_sales, runs.monthly_growth,
    runs.product_sales, runs.category_sales, runs.country_sales, runs.segment_performance,
    runs.customer_category_affinity, runs.weekday_hour_sales, runs.approx_daily_customers,
    runs.customer_cohorts, runs.order_total_reconciliation,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LINE_AND_REPORT_QUERIES, ids=[q.__name__ for q in LINE_AND_REPORT_QUERIES])
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_scan_is_pruned(spark, sf001):
    text = _formatted(spark, runs.country_sales(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("order_date" not in line for line in schemas)


def test_filters_reach_the_scan(spark, sf001):
    text = _formatted(spark, runs.customer_category_affinity(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(order_id)" in line for line in pushed)


def test_no_cross_join_in_cleaning(spark, sf001):
    plan = _plan(runs.clean_lines(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
