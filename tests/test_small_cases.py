"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.segments import segment_of
from tillroll.operators import catalog, cleaning, entities, maintenance, reports, rfm

RAW_SCHEMA = ("row_seq long, InvoiceNo string, StockCode string, Description string, Quantity int, "
              "InvoiceDate string, UnitPrice double, CustomerID string, Country string")

# A made-up thirteen-line export: a repeated line, a bad date, a missing
# description, a cancellation, lines without customer or invoice, a return
# and a zero price.
SMALL_EXPORT = [
    ("1001", "A1", "OAK BOX", 2, "2011-01-02 09:00:00", 5.00, "1", "France"),
    ("1001", "B2", "RED BAG", 1, "2011-01-02 09:00:00", 3.00, "1", "France"),
    ("1001", "B2", "RED BAG", 1, "2011-01-02 09:00:00", 3.00, "1", "France"),
    ("1002", "A1", "OAK CHEST", 3, "2011-01-31 23:59:00", 4.00, "2", "Spain"),
    ("1002", "C3", "PARTY BUNTING", 2, "2011-02-01 00:00:00", 2.50, "2", "Spain"),
    ("1003", "D4", None, 4, "2011-04-09 14:30:00", 1.25, "1", "Italy"),
    ("1004", "E5", "DESK LAMP", 1, "not-a-date", 6.00, "3", "Spain"),
    ("1005", "E5", "DESK LAMP", 2, "2011-04-10 10:00:00", 6.00, "3", "Spain"),
    ("C1006", "A1", "OAK BOX", 1, "2011-04-11 10:00:00", 5.00, "1", "France"),
    ("1007", "A1", "OAK BOX", 1, "2011-04-11 11:00:00", 5.00, None, "France"),
    (None, "A1", "OAK BOX", 1, "2011-04-11 12:00:00", 5.00, "2", "Spain"),
    ("1008", "B2", "RED BAG", -1, "2011-04-12 10:00:00", 3.00, "2", "Spain"),
    ("1009", "B2", "RED BAG", 1, "2011-04-12 11:00:00", 0.00, "2", "Spain"),
]


def small_typed(spark, rows=SMALL_EXPORT, partitions=3):
    data = [(i + 1,) + r for i, r in enumerate(rows)]
    return cleaning.typed_lines(spark.createDataFrame(data, RAW_SCHEMA).repartition(partitions))


def test_small_export_cleaning(spark):
    typed = small_typed(spark)
    clean = cleaning.clean_lines(typed)
    assert sorted(r.row_seq for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert clean.agg(F.sum("TotalPrice")).first()[0] == Decimal("56.0000")
    report = cleaning.cleaning_report(typed, clean).first()
    assert (report.rows_before, report.rows_after, report.nulls_before, report.nulls_after) == (13, 8, 4, 1)
    reasons = {r.row_seq: r.reason for r in cleaning.quarantine_lines(typed).collect()}
    assert reasons == {9: "cancellation", 10: "missing_customer", 11: "missing_invoice",
                       12: "not_positive", 13: "not_positive"}


def test_small_export_entities(spark):
    clean = catalog.categorize(cleaning.clean_lines(small_typed(spark)))
    cats = [r.Category for r in clean.orderBy("row_seq").collect()]
    assert cats == ["Gift", "Storage", "Storage", "Other", "Storage", "Unknown", "Other", "Other"]
    customers = {r.customer_id: r for r in entities.build_customers(clean).collect()}
    assert customers["1"].country == "France" and customers["1"].total_purchases == 2
    assert customers["1"].total_spent == Decimal("21.00")
    assert customers["2"].first_purchase_date == dt.date(2011, 1, 31)
    assert customers["3"].total_spent == Decimal("18.00")
    products = {r.product_id: r for r in entities.build_products(clean).collect()}
    assert len(products) == 5 and products["PA1"].description == "OAK BOX"
    assert products["PA1"].category == "Gift" and products["PA1"].unit_price == Decimal("5.00")
    last = {r.order_id: (r.total_amount, r.order_date) for r in entities.build_orders(clean, "last").collect()}
    assert last == {"1001": (Decimal("16.00"), dt.datetime(2011, 1, 2, 9)),
                    "1002": (Decimal("5.00"), dt.datetime(2011, 2, 1)),
                    "1003": (Decimal("5.00"), dt.datetime(2011, 4, 9, 14, 30)),
                    "1005": (Decimal("12.00"), dt.datetime(2011, 4, 10, 10))}
    merged = {r.order_id: (r.total_amount, r.order_date) for r in entities.build_orders(clean, "merge").collect()}
    assert merged["1002"] == (Decimal("17.00"), dt.datetime(2011, 1, 31, 23, 59))
    growth = reports.monthly_growth(reports.period_sales(entities.build_orders(clean, "last"), "month")).collect()
    assert [(r.total_revenue, r.revenue_growth) for r in growth] == [(16.0, None), (5.0, -68.75), (17.0, 240.0)]
    items = entities.build_order_items(clean).filter(F.col("order_id") == "1001").orderBy("order_item_id")
    assert [r.product_id for r in items.collect()] == ["PA1", "PB2", "PB2"]


def test_small_export_is_partitioning_independent(spark):
    one = entities.build_customers(cleaning.clean_lines(small_typed(spark, partitions=1))).collect()
    many = entities.build_customers(cleaning.clean_lines(small_typed(spark, partitions=7))).collect()
    assert sorted(one) == sorted(many)


def _outlier_kept(spark, quantities, prices):
    rows = [(str(i), "X", "THING", q, "2011-01-01 10:00:00", float(p), "1", "Spain")
            for i, (q, p) in enumerate(zip(quantities, prices))]
    return [r.Quantity for r in cleaning.clean_lines(small_typed(spark, rows)).collect()]


def test_outlier_threshold(spark):
    assert 1000 not in _outlier_kept(spark, [1] * 10 + [1000], list(range(1, 12)))
    assert 1000 in _outlier_kept(spark, [1] * 9 + [1000], list(range(1, 11)))
    assert _outlier_kept(spark, [5], [2.0]) == []
    assert _outlier_kept(spark, [1, 2, 3], [2.0, 2.0, 2.0]) == []


def test_cancellation_prefix_is_upper_case_only(spark):
    rows = [(inv, "X", "THING", 1, "2011-01-01 10:00:00", 1.0, "1", "Spain") for inv in ("C1", "c1", "1C")]
    kept = cleaning.passing_line_rules(small_typed(spark, rows)).collect()
    assert sorted(r.InvoiceNo for r in kept) == ["1C", "c1"]


def test_category_edge_cases(spark):
    texts = ["CLOSET", "TEACUP", "BAG", "Unknown", "UNKNOWN", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, Description string")
    got = [r.Category for r in catalog.categorize(df).orderBy("i").collect()]
    assert got == ["Gift", "Kitchen", "Storage", "Unknown", "Other", "Unknown"]


def test_invoice_date_layouts(spark):
    texts = ["2023-03-02 13:45:00", "12/1/2023 8:05", "2/30/2023 8:05", "2023-03-02", "junk", "", None,
             "2023-03-02 13:45:60"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    from tillroll.functions.dates import parse_invoice_date
    got = [r.d for r in df.select("i", parse_invoice_date(F.col("t")).alias("d")).orderBy("i").collect()]
    assert got == [dt.datetime(2023, 3, 2, 13, 45), dt.datetime(2023, 12, 1, 8, 5), None, None, None, None,
                   None, None]


def _scores(spark, recency=None, frequency=None, monetary=None):
    n = len(recency or frequency or monetary)
    rows = [(str(i), (recency or [10] * n)[i], (frequency or [1] * n)[i], (monetary or [100] * n)[i])
            for i in range(n)]
    measures = spark.createDataFrame(rows, "customer_id string, recency long, frequency long, monetary long")
    scored = rfm.score_measures(measures, rfm.exact_edges(measures))
    return [r for r in scored.orderBy(F.col("customer_id").cast("int")).collect()]


def test_quantile_bins(spark):
    assert [r.frequency_score for r in _scores(spark, frequency=list(range(1, 11)))] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    vals = [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    assert [r.frequency_score for r in _scores(spark, frequency=vals)] == [1, 1, 1, 2, 3, 3, 4, 4, 5, 5]
    assert [r.frequency_score for r in _scores(spark, frequency=[1, 2, 3, 4, 5, 6])] == [1, 1, 2, 3, 4, 5]
    assert [r.frequency_score for r in _scores(spark, frequency=[10, 20])] == [1, 5]


def test_fallback_bins(spark):
    vals = [1, 1, 1, 1, 2, 3, 5, 6, 10, 11]
    assert [r.frequency_score for r in _scores(spark, frequency=vals)] == [1, 1, 1, 1, 2, 3, 3, 4, 4, 5]
    days = [0, 7, 8, 30, 31, 90, 91, 180, 181]
    # Two more zeros make the 0% and 20% recency edges equal, so fixed edges apply.
    got = _scores(spark, recency=[0, 0] + days)[2:]
    assert [r.recency_score for r in got] == [5, 5, 4, 4, 3, 3, 2, 2, 1]


def test_monetary_bins_in_cents_and_null_measure(spark):
    measures = spark.createDataFrame(
        [("a", None, 1, 100), ("b", 3, 2, 200), ("c", 4, 3, 300), ("d", 5, 4, 400), ("e", 6, 5, 500)],
        "customer_id string, recency long, frequency long, monetary long")
    rows = {r.customer_id: r for r in rfm.score_measures(measures, rfm.exact_edges(measures)).collect()}
    assert rows["a"].recency_score is None and rows["a"].segment is None and rows["a"].rfm_score is None
    # Without one of the measures a customer has no score at all; the others are scored as before.
    assert rows["a"].frequency_score is None and rows["a"].monetary_score is None
    assert rows["b"].frequency_score == 2


def test_segment_rules_cover_all_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    counts = {r.s: r.n for r in df.groupBy(segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"Champions": 10, "Loyal Customers": 23, "Potential Loyalists": 10, "New Customers": 8,
                      "Promising": 4, "At Risk": 8, "Need Attention": 10, "About to Sleep": 12,
                      "Hibernating": 8, "Cannot Lose": 32}


def test_purchase_history_keeps_unscored_customers(spark):
    customers = spark.createDataFrame(
        [("1", "Spain", None, None, 0, Decimal("0.00"))],
        "customer_id string, country string, first_purchase_date date, last_purchase_date date, "
        "total_purchases int, total_spent decimal(18,2)")
    segments = spark.createDataFrame([], "customer_id string, segment string")
    row = reports.customer_purchase_history(customers, segments, "2024-01-01").first()
    assert row.customer_id == "1" and row.average_order_value is None and row.segment is None


def test_upsert_replaces_totals_and_item_replacement(spark):
    schema = ("customer_id string, country string, first_purchase_date date, last_purchase_date date, "
              "total_purchases int, total_spent decimal(18,2)")
    stored = spark.createDataFrame([("1", "Spain", None, None, 5, Decimal("100.00")),
                                    ("2", "Spain", None, None, 1, Decimal("9.00"))], schema)
    batch = spark.createDataFrame([("1", "Spain", None, None, 1, Decimal("30.00"))], schema)
    merged = {r.customer_id: r.total_spent for r in maintenance.upsert_customers(stored, batch).collect()}
    assert merged == {"1": Decimal("30.00"), "2": Decimal("9.00")}
    item_schema = ("order_item_id long, order_id string, product_id string, quantity int, "
                   "unit_price decimal(18,2), total_price decimal(18,2)")
    items = spark.createDataFrame([(1, "A", "P1", 1, Decimal(1), Decimal(1)), (2, "A", "P2", 1, Decimal(1), Decimal(1)),
                                   (3, "A", "P3", 1, Decimal(1), Decimal(1)), (4, "B", "P1", 1, Decimal(1), Decimal(1))],
                                  item_schema)
    orders = spark.createDataFrame([("A",)], "order_id string")
    new_items = spark.createDataFrame([("A", 1, "P9", 2, Decimal(1), Decimal(2))],
                                      "order_id string, order_item_id long, product_id string, quantity int, "
                                      "unit_price decimal(18,2), total_price decimal(18,2)")
    out = maintenance.replace_order_items(items, orders, new_items).collect()
    assert sorted((r.order_id, r.product_id) for r in out) == [("A", "P9"), ("B", "P1")]
    ids = [r.order_item_id for r in out]
    assert len(set(ids)) == 2 and min(i for i in ids if i != 4) > 4


def test_small_export_reports_and_load(spark):
    from tillroll.operators.entities import build_batch
    from tillroll.plans import load
    from tillroll.session import fresh_dir
    from tillroll.sources.warehouse import Warehouse

    clean = catalog.categorize(cleaning.clean_lines(small_typed(spark)))
    batch = build_batch(clean)
    revenue = {r.category: r.total_revenue for r in reports.category_sales(batch.order_items, batch.products).collect()}
    assert revenue == {"Gift": 22.0, "Other": 18.0, "Storage": 11.0, "Unknown": 5.0}
    sales = {r.product_id: r for r in reports.product_sales(batch.order_items, batch.products).collect()}
    assert sales["PA1"].average_unit_price == 4.5
    gift = [r for r in reports.category_sales(batch.order_items, batch.products).collect() if r.category == "Gift"][0]
    assert gift.average_unit_price == 4.4
    slots = [(r.day_of_week, r.hour_of_day) for r in reports.weekday_hour_sales(batch.orders).collect()]
    assert slots == [(0, 9), (0, 10), (2, 0), (6, 14)]

    warehouse = Warehouse.open_or_create(spark, fresh_dir(spark, "wh-small"))
    rejected = load.load_batch(warehouse, batch)
    assert rejected.status == "FAILED" and warehouse.table("orders").count() == 0
    without_bad_date = [r for r in SMALL_EXPORT if r[0] != "1004"]
    clean2 = catalog.categorize(cleaning.clean_lines(small_typed(spark, without_bad_date)))
    accepted = load.load_batch(warehouse, build_batch(clean2))
    assert accepted.status == "COMPLETED" and accepted.violations == 0
    assert warehouse.table("orders").count() == 4
    log = warehouse.table("data_processing_log").orderBy("log_id").collect()
    assert [r.status for r in log] == ["FAILED", "COMPLETED"]


def test_typing_is_idempotent(spark):
    typed = small_typed(spark)
    again = cleaning.typed_lines(typed)
    assert sorted(again.collect()) == sorted(typed.collect())
    assert again.schema == typed.schema
