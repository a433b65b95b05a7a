"""The batch jobs: ingest, scoring and reporting, and the step runner.

* ``etl_job``: landed lines -> clean -> categorize -> four entities ->
  CSV exports -> validated all-or-nothing warehouse load with an audit row.
* ``rfm_job``: score every stored customer, replace customer_segments,
  export the segments.
* ``sales_job``: compute the seven sales reports from the warehouse and
  export the five published ones.
* ``run_all_steps``: run the asked steps in fixed order, skipping the work
  when the warehouse is already populated unless forced.

Each job takes a ``Warehouse`` and an output folder; the ``*_from_folder``
functions at the end start a fresh warehouse whose first version is a
folder of stored_* tables, under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog, cleaning, entities, quality, reports, rfm
from tillroll import parallel
from tillroll.plans import load as loading
from tillroll.plans import views
from tillroll.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SEGMENTS
from tillroll.session import fresh_dir
from tillroll.sources import csv_files
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_lines
from tillroll.sources.warehouse import Warehouse, from_table_folder

AS_OF = dt.date(2024, 1, 1)
ENTITY_SCHEMAS = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS, "order_items": ORDER_ITEMS}
ENTITY_COLUMNS = {
    "customers": CUSTOMERS.fieldNames(),
    "products": PRODUCTS.fieldNames(),
    "orders": ORDERS.fieldNames(),
    "order_items": ["order_id", "order_item_id", "product_id", "quantity", "unit_price", "total_price"],
}


def _rows(spark: SparkSession, pairs: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(pairs, schema)


def categorized_lines(raw: DataFrame) -> DataFrame:
    """Typed, cleaned and categorized lines of landed raw lines."""
    return catalog.categorize(cleaning.clean_lines(cleaning.typed_lines(raw)))


def batch_from_lines(raw: DataFrame) -> entities.Batch:
    """Clean, categorize and split landed lines into the four entities ('last' rule), lazily."""
    return entities.normalize(categorized_lines(raw), "last")


def staged_batch_from_lines(raw: DataFrame) -> entities.Batch:
    """The four entities of landed lines, computed in one pass over the lines and staged."""
    return loading.materialized_batch(categorized_lines(raw), "last")


def write_entity_exports(batch: entities.Batch, out_dir: str) -> dict[str, str]:
    """Write the four entities as CSV with header, concurrently; return the folder of each export."""
    return parallel.run_all({
        name: (lambda name=name, df=df: csv_files.publish_export(df.select(*ENTITY_COLUMNS[name]), out_dir, name))
        for name, df in batch.as_dict().items()})


def export_entities(batch: entities.Batch, out_dir: str) -> DataFrame:
    """Write the four entities as CSV with header; return (entity, num_rows) read back."""
    spark = batch.customers.sparkSession
    parts = []
    for name, folder in write_entity_exports(batch, out_dir).items():
        back = csv_files.read_csv(spark, folder, _schema_in_order(name))
        parts.append(back.agg(F.lit(name).alias("entity"), F.count(F.lit(1)).alias("num_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _schema_in_order(name: str):
    from pyspark.sql.types import StructType
    schema = ENTITY_SCHEMAS[name]
    return StructType([schema[c] for c in ENTITY_COLUMNS[name]])


def etl_job(raw: DataFrame, warehouse: Warehouse, out_dir: str) -> tuple[DataFrame, loading.LoadResult]:
    """Whole ingest of landed lines; returns (entity, num_rows) of the batch and the load result.

    The entities are cached for the duration of the job (see
    ``load.cached_batch``), so the raw lines are read and cleaned once for
    the exports, the validation and the merged tables. What is cached before
    them are the lines that outliers are sought among, as the outlier limits
    and the clean lines both come from these.
    """
    spark = raw.sparkSession
    typed = cleaning.typed_lines(raw)
    passing = cleaning.passing_line_rules(typed).select(*cleaning.CLEAN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = catalog.categorize(cleaning.clean_lines(typed, passing))
        with loading.cached_batch(lines, "last", passing) as (batch, counts):
            write_entity_exports(batch, out_dir)
            result = loading.load_batch(warehouse, batch, counts=counts)
    finally:
        passing.unpersist()
    rows = [(name, counts[name]) for name in ("customers", "products", "orders", "order_items")]
    return _rows(spark, rows, "entity string, num_rows bigint"), result


def rfm_job(warehouse: Warehouse, out_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Score every stored customer as of a date (default: today), replace customer_segments, export the segments."""
    as_of = as_of or dt.date.today()
    customers = warehouse.table("customers")
    segments = rfm.rfm_segments(customers, as_of, stage=False)
    version = loading.refresh_segments(warehouse, segments)
    stored = warehouse.table("customer_segments", version)
    csv_files.publish_export(stored, out_dir, "customer_segments")
    return stored


def sales_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven sales reports of a reporting run, keyed by report name."""
    orders, items, products = tables["orders"], tables["order_items"], tables["products"]
    monthly = reports.monthly_growth(reports.period_sales(orders, "month"))
    return {
        "daily_sales": reports.period_sales(orders, "day"),
        "monthly_sales": monthly,
        "quarterly_sales": reports.period_sales(orders, "quarter"),
        "top_products": reports.top_products(reports.product_sales(items, products), 20).drop("rank"),
        "product_categories": reports.category_sales(items, products),
        "country_sales": reports.country_sales(orders),
        "segment_performance": reports.segment_performance(tables["customer_segments"], tables["customers"]),
    }


PUBLISHED_REPORTS = ("monthly_sales", "top_products", "product_categories", "country_sales",
                     "segment_performance")


def export_reports(report_frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the five published reports, one ordered file each; return (report, num_rows, header).

    The five exports are independent jobs and are submitted concurrently.
    """
    spark = next(iter(report_frames.values())).sparkSession

    def export(name: str) -> tuple[str, int, str]:
        df = report_frames[name]
        folder = csv_files.publish_export(df, out_dir, name, single_file=True)
        num_rows = csv_files.read_csv(spark, folder, df.schema).count()
        first = spark.read.text(folder).limit(1).first()
        return name, num_rows, first[0] if first else ""

    done = parallel.run_all({name: (lambda name=name: export(name)) for name in PUBLISHED_REPORTS})
    return _rows(spark, [done[name] for name in PUBLISHED_REPORTS], "report string, num_rows bigint, header string")


def sales_job(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Compute the seven reports, export the five published ones; return (report, num_rows).

    Row counts of the exported reports come from reading the exports back;
    the two reports that are computed but not exported are counted directly.
    """
    spark = warehouse.spark
    frames = sales_reports(warehouse.tables())
    unexported = {name: (lambda df=df: df.count()) for name, df in frames.items() if name not in PUBLISHED_REPORTS}
    tasks = dict(unexported, _exports=lambda: export_reports(frames, out_dir).collect())
    done = parallel.run_all(tasks)
    counts = {r["report"]: r["num_rows"] for r in done["_exports"]}
    counts.update({name: done[name] for name in unexported})
    return _rows(spark, [(name, counts[name]) for name in frames], "report string, num_rows bigint")


STEPS = ("setup", "processing", "rfm", "sales")


def run_all_steps(warehouse: Warehouse, raw: DataFrame, out_dir: str, steps=STEPS, force: bool = False,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Run the asked steps in the fixed order setup, processing, rfm, sales.

    Setup republishes the report views, records a run marker and checks
    whether customers, products and orders all have rows; if so and not
    forced, the other steps are skipped. The check only happens when setup
    is asked for.
    """
    spark = raw.sparkSession
    as_of = as_of or dt.date.today()
    asked = [s for s in STEPS if s in set(steps)]
    unknown = set(steps) - set(STEPS)
    if unknown:
        raise ValueError(f"unknown step(s): {sorted(unknown)}")
    populated = False
    actions = []
    for seq, step in enumerate(asked, start=1):
        if step == "setup":
            tables = warehouse.tables()
            views.follow_warehouse(warehouse, as_of)
            loading.append_run_marker(warehouse)
            counts = quality.table_counts({t: tables[t] for t in ("customers", "products", "orders")})
            populated = bool(counts.select("populated").first()[0])
            actions.append((step, seq, "ran"))
            continue
        if populated and not force:
            actions.append((step, seq, "skipped"))
            continue
        if step == "processing":
            etl_job(raw, warehouse, out_dir)
        elif step == "rfm":
            rfm_job(warehouse, out_dir, as_of)
        elif step == "sales":
            sales_job(warehouse, out_dir)
        actions.append((step, seq, "ran"))
    return _rows(spark, actions, "step string, seq int, action string")


# Entry points over a folder of stored_* tables and landed lines. Each one
# starts a fresh warehouse under the shared checkpoint folder, whose first
# version reads the folder's tables in place.

def _fresh_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return from_table_folder(spark, fresh_dir(spark, "warehouse"), folder)


def etl_job_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    counts, _ = etl_job(read_lines(spark, folder), _fresh_warehouse(spark, folder), fresh_dir(spark, "exports"))
    return counts


def rfm_job_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_job(_fresh_warehouse(spark, folder), fresh_dir(spark, "exports"), AS_OF)


def sales_job_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sales_job(_fresh_warehouse(spark, folder), fresh_dir(spark, "exports"))


def run_all_steps_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return run_all_steps(_fresh_warehouse(spark, folder), read_lines(spark, folder), fresh_dir(spark, "exports"),
                         as_of=AS_OF)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return categorized_lines(read_lines(spark, folder))


def load_batch_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    with loading.cached_batch(_lines(spark, folder)) as (batch, counts):
        result = loading.load_batch(_fresh_warehouse(spark, folder), batch, counts=counts)
    return result.as_frame(spark)


def load_audit_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    with loading.cached_batch(_lines(spark, folder)) as (batch, counts):
        result = loading.load_batch(_fresh_warehouse(spark, folder), batch, counts=counts)
    return result.audit_frame(spark)


def refresh_segments_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _fresh_warehouse(spark, folder)
    segments = rfm.rfm_segments(warehouse.table("customers"), AS_OF, stage=False)
    version = loading.refresh_segments(warehouse, segments)
    return warehouse.table("customer_segments", version)


def upsert_customers_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    customers = stage_table(entities.build_customers(_lines(spark, folder)), "customers")
    return loading.apply_change(_fresh_warehouse(spark, folder), "customers", customers)


def upsert_products_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    products = stage_table(entities.build_products(_lines(spark, folder)), "products")
    return loading.apply_change(_fresh_warehouse(spark, folder), "products", products)


def upsert_orders_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    orders = stage_table(entities.build_orders(_lines(spark, folder), "last"), "orders")
    return loading.apply_change(_fresh_warehouse(spark, folder), "orders", orders)


def replace_order_items_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    with loading.cached_batch(_lines(spark, folder)) as (batch, _):
        return loading.apply_change(_fresh_warehouse(spark, folder), "order_items", batch.order_items, batch.orders)


def export_entities_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    with loading.cached_batch(_lines(spark, folder)) as (batch, _):
        # The returned counts read the written files, not the cached entities.
        return export_entities(batch, fresh_dir(spark, "exports"))


def export_segments_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    out_dir = fresh_dir(spark, "exports")
    rfm_job(_fresh_warehouse(spark, folder), out_dir, AS_OF)
    return csv_files.read_csv(spark, csv_files.current_export(spark, out_dir, "customer_segments"), SEGMENTS)


def export_reports_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    frames = sales_reports(_fresh_warehouse(spark, folder).tables())
    return export_reports(frames, fresh_dir(spark, "exports"))


def publish_views_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return views.follow_warehouse(_fresh_warehouse(spark, folder), AS_OF)


# Parameters of the scheduled country extract: one country's orders over the
# second half of 2022, both ends inclusive.
COUNTRY_EXTRACT = {"country": "Bremora", "date_from": dt.date(2022, 6, 1), "date_to": dt.date(2022, 12, 31)}


def sql_query_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    tables = _fresh_warehouse(spark, folder).tables()
    views.register_tables(spark, {"stored_orders": tables["orders"]})
    return views.sql_query(spark, views.ORDERS_OF_COUNTRY_SQL, COUNTRY_EXTRACT)


def _reference_sql():
    """DuckDB reference statements of the job summaries, built from the report statements."""
    r = reports
    sales = {
        "daily_sales": r.DAILY_SALES_SQL, "monthly_sales": r.MONTHLY_GROWTH_SQL,
        "quarterly_sales": r.QUARTERLY_SALES_SQL, "top_products": r.TOP_PRODUCTS_SQL,
        "product_categories": r.CATEGORY_SALES_SQL, "country_sales": r.COUNTRY_SALES_SQL,
        "segment_performance": r.SEGMENT_PERFORMANCE_SQL,
    }
    sales_job_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS report, count(*) AS num_rows FROM ({sql})" for name, sql in sales.items())
    headers = {
        "monthly_sales": "month,num_orders,num_customers,total_revenue,average_order_value,revenue_growth,"
                         "order_growth,customer_growth",
        "top_products": "product_id,description,category,num_orders,total_quantity_sold,total_revenue,"
                        "average_unit_price",
        "product_categories": "category,num_products,num_orders,total_quantity_sold,total_revenue,"
                              "average_unit_price",
        "country_sales": "country,num_orders,num_customers,total_revenue,average_order_value",
        "segment_performance": "segment,num_customers,avg_purchase_frequency,avg_customer_spend,"
                               "total_segment_revenue,earliest_purchase,latest_purchase",
    }
    export_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS report, count(*) AS num_rows, '{headers[name]}' AS header FROM ({sales[name]})"
        for name in PUBLISHED_REPORTS)
    steps_sql = """
WITH p AS (SELECT (SELECT count(*) FROM stored_customers) > 0 AND (SELECT count(*) FROM stored_products) > 0
                  AND (SELECT count(*) FROM stored_orders) > 0 AS populated)
SELECT step, seq, CASE WHEN seq = 1 OR NOT populated THEN 'ran' ELSE 'skipped' END AS action
FROM (VALUES ('setup', 1), ('processing', 2), ('rfm', 3), ('sales', 4)) AS s(step, seq), p
"""
    return sales_job_sql, export_sql, steps_sql


SALES_JOB_SQL, EXPORT_REPORTS_SQL, RUN_ALL_STEPS_SQL = _reference_sql()
