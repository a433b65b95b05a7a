"""Continuous ingest of landed invoice lines with Structured Streaming.

* ``start_clean_lines``: each landed line gets the per-line cleaning rules
  (not the outlier test, which needs all lines) and its category, and is
  appended to a clean-lines table; failing lines go to a quarantine table
  with their reason. Both are file sinks, whose checkpoint and commit log
  make the output exactly-once across restarts.
* ``start_daily_sales`` and ``start_customer_totals``: keyed tables updated
  after every micro-batch. The per-batch work is an upsert into versioned
  tables (see ``tillroll.sources.warehouse``); each commit records the id of
  the micro-batch it applied, so a batch replayed after a stop is skipped and
  no line is counted twice. Late lines update their own day or customer
  whenever they land: no watermark drops them.

The upserts keep an intermediate table at (day, invoice, customer) or
(customer, invoice) grain, so distinct counts stay exact without holding a
set per day or per customer in one place. Every keyed table is kept in hash
buckets of its key (see ``tillroll.sources.buckets``), and a micro-batch
rewrites only the buckets that hold one of its days or customers.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from tillroll.functions.money import to_money
from tillroll.operators import catalog, cleaning
from tillroll.operators.maintenance import upsert
from tillroll.schemas import CUSTOMERS, LANDED_LINES
from tillroll.sources import fs
from tillroll.sources.buckets import BucketedTable
from tillroll.sources.warehouse import CommitConflict, Warehouse

CLEAN_STREAM_COLUMNS = cleaning.CLEAN_COLUMNS + ("Category",)


def raw_line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    files_per_trigger: int | None = None, schema: StructType = LANDED_LINES) -> DataFrame:
    """Landed Parquet line files of ``folder`` as a stream, read with a declared schema.

    The schema is declared, not inferred, so the stream can start before
    any file has landed.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def clean_line_stream(raw: DataFrame) -> DataFrame:
    """Per-line cleaning rules and category of each arriving line (no outlier test)."""
    passing = cleaning.passing_line_rules(cleaning.typed_lines(raw))
    return catalog.categorize(passing).select(*CLEAN_STREAM_COLUMNS)


def rejected_line_stream(raw: DataFrame) -> DataFrame:
    """Arriving lines that break a per-line rule, with raw values and the first rule broken."""
    typed = cleaning.typed_lines(raw, keep_landed=True)
    return cleaning.as_landed(typed.withColumn("reason", cleaning.line_rejection(typed))
                              .filter(F.col("reason").isNotNull()))


def start_clean_lines(raw: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Start the clean-lines and quarantine sinks; returns both running queries."""
    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(path)
    return [sink(clean_line_stream(raw), clean_dir, "clean"),
            sink(rejected_line_stream(raw), quarantine_dir, "quarantine")]


# Keyed state of the daily totals and customer records.
DAY_INVOICES = StructType([
    StructField("sale_date", DateType()), StructField("InvoiceNo", StringType()),
    StructField("CustomerID", StringType()), StructField("revenue", DecimalType(38, 4)),
])
DAILY = StructType([
    StructField("sale_date", DateType()), StructField("num_invoices", LongType()),
    StructField("num_customers", LongType()), StructField("revenue", DecimalType(38, 4)),
])
CUSTOMER_INVOICES = StructType([
    StructField("CustomerID", StringType()), StructField("InvoiceNo", StringType()),
    StructField("first_seq", LongType()), StructField("first_country", StringType()),
    StructField("first_day", DateType()), StructField("last_day", DateType()),
    StructField("spent", DecimalType(38, 4)),
])
DAILY_TABLES = {"day_invoices": (DAY_INVOICES, None), "daily_sales": (DAILY, "sale_date")}
CUSTOMER_TABLES = {"customer_invoices": (CUSTOMER_INVOICES, None), "customers": (CUSTOMERS, "customer_id")}


def _checkpoint_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the checkpoint when its query first started."""
    return json.loads(fs.read_text(spark, f"{checkpoint_dir}/metadata"))["id"]


def _apply_once(store: Warehouse, batch_id: int, work, checkpoint: str = "") -> None:
    """Run ``work(base) -> changes`` and commit it once per micro-batch id.

    Batch ids count from 0 in every checkpoint, so a store takes batches of
    one checkpoint only: another one is an error, not a replay.
    """
    while True:
        base = store.version()
        applied = store.meta(base)
        if applied.get("checkpoint", checkpoint) != checkpoint:
            raise ValueError(f"{store.root} holds batches of another checkpoint; resume that one or use a new store")
        if applied.get("batch_id", -1) >= batch_id:
            return
        changes = work(base)
        try:
            store.commit(changes, base, "stream", {"batch_id": batch_id, "checkpoint": checkpoint})
            return
        except CommitConflict:
            continue


def _merge(old: DataFrame, new: DataFrame, keys: list[str], aggs: list) -> DataFrame:
    """A keyed partial-aggregate table with ``new`` partials merged into the touched keys."""
    touched = new.select(*keys).distinct()
    untouched = old.join(touched, keys, "left_anti")
    merged_rows = (old.join(touched, keys, "left_semi").unionByName(new)
                   .groupBy(*keys).agg(*aggs))
    return untouched.unionByName(merged_rows.select(*old.columns))


def daily_sales_batch(store: Warehouse, lines: DataFrame, batch_id: int, checkpoint: str = "") -> None:
    """Apply one micro-batch of clean lines to the totals of its days."""
    def work(base: int) -> dict[str, list[str]]:
        keys = ["sale_date", "InvoiceNo", "CustomerID"]
        partial = (lines.filter(F.col("InvoiceDate").isNotNull())
                   .groupBy(F.to_date("InvoiceDate").alias("sale_date"), "InvoiceNo", "CustomerID")
                   .agg(F.sum("TotalPrice").cast("decimal(38,4)").alias("revenue"))).persist()
        try:
            if partial.isEmpty():
                return {}
            days = partial.select("sale_date").distinct()
            invoices = BucketedTable(store, "day_invoices", "sale_date", base).change(days)
            written = invoices.stage(_merge(invoices.rows, partial, keys,
                                            [F.sum("revenue").cast("decimal(38,4)").alias("revenue")]))
            daily = (store.read("day_invoices", written).join(days, "sale_date", "left_semi").groupBy("sale_date")
                     .agg(F.count_distinct("InvoiceNo").alias("num_invoices"),
                          F.count_distinct("CustomerID").alias("num_customers"),
                          F.sum("revenue").cast("decimal(38,4)").alias("revenue")))
            totals = BucketedTable(store, "daily_sales", "sale_date", base).change(days)
            return {"day_invoices": [*invoices.kept, *written],
                    "daily_sales": [*totals.kept, *totals.stage(upsert(totals.rows, daily, "sale_date"))]}
        finally:
            partial.unpersist()
    _apply_once(store, batch_id, work, checkpoint)


def customer_totals_batch(store: Warehouse, lines: DataFrame, batch_id: int, checkpoint: str = "") -> None:
    """Apply one micro-batch of clean lines to the records of its customers."""
    def work(base: int) -> dict[str, list[str]]:
        first = F.min(F.when(F.col("Country").isNotNull(), F.struct("row_seq", "Country")))
        partial = (lines.groupBy("CustomerID", "InvoiceNo")
                   .agg(first.alias("f"), F.min(F.to_date("InvoiceDate")).alias("first_day"),
                        F.max(F.to_date("InvoiceDate")).alias("last_day"),
                        F.sum("TotalPrice").cast("decimal(38,4)").alias("spent"))
                   .select("CustomerID", "InvoiceNo", F.col("f.row_seq").alias("first_seq"),
                           F.col("f.Country").alias("first_country"), "first_day", "last_day", "spent")).persist()
        first_line = F.min(F.when(F.col("first_seq").isNotNull(), F.struct("first_seq", "first_country")))
        try:
            if partial.isEmpty():
                return {}
            ids = partial.select("CustomerID").distinct()
            invoices = BucketedTable(store, "customer_invoices", "CustomerID", base).change(ids)
            written = invoices.stage(_merge(
                invoices.rows, partial, ["CustomerID", "InvoiceNo"],
                [first_line.getField("first_seq").alias("first_seq"),
                 first_line.getField("first_country").alias("first_country"), F.min("first_day").alias("first_day"),
                 F.max("last_day").alias("last_day"), F.sum("spent").cast("decimal(38,4)").alias("spent")]))
            customers = (store.read("customer_invoices", written).join(ids, "CustomerID", "left_semi")
                         .groupBy(F.col("CustomerID").alias("customer_id"))
                         .agg(first_line.getField("first_country").alias("country"),
                              F.min("first_day").alias("first_purchase_date"),
                              F.max("last_day").alias("last_purchase_date"),
                              F.count(F.lit(1)).cast("int").alias("total_purchases"),
                              to_money(F.sum("spent")).alias("total_spent")))
            records = BucketedTable(store, "customers", "customer_id", base).change(ids)
            return {"customer_invoices": [*invoices.kept, *written],
                    "customers": [*records.kept, *records.stage(upsert(records.rows, customers, "customer_id"))]}
        finally:
            partial.unpersist()
    _apply_once(store, batch_id, work, checkpoint)


def _start_upserts(lines: DataFrame, apply, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        apply(batch, batch_id, _checkpoint_id(batch.sparkSession, checkpoint_dir))

    writer = (lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_sales(raw: DataFrame, store_root: str, checkpoint_dir: str,
                      available_now: bool = True) -> tuple[StreamingQuery, Warehouse]:
    """Keep daily invoice, customer and revenue totals of the arriving clean lines."""
    store = Warehouse.open_or_create(raw.sparkSession, store_root, schemas=DAILY_TABLES)
    query = _start_upserts(clean_line_stream(raw), lambda df, bid, ckpt: daily_sales_batch(store, df, bid, ckpt),
                           checkpoint_dir, available_now)
    return query, store


def start_customer_totals(raw: DataFrame, store_root: str, checkpoint_dir: str,
                          available_now: bool = True) -> tuple[StreamingQuery, Warehouse]:
    """Maintain customer records from the arriving clean lines, upserting touched customers."""
    store = Warehouse.open_or_create(raw.sparkSession, store_root, schemas=CUSTOMER_TABLES)
    query = _start_upserts(clean_line_stream(raw), lambda df, bid, ckpt: customer_totals_batch(store, df, bid, ckpt),
                           checkpoint_dir, available_now)
    return query, store


def daily_sales_table(store: Warehouse) -> DataFrame:
    """The current daily totals, revenue as double."""
    return (store.table("daily_sales").select("sale_date", "num_invoices", "num_customers",
                                              F.col("revenue").cast("double").alias("revenue"))
            .orderBy("sale_date"))


# Entry points over a folder whose invoice_lines Parquet files are the
# landing stream; sinks, stores and checkpoints go under the shared folder.

def _lines_source(spark: SparkSession, folder: str) -> DataFrame:
    # The table is one file or a folder of part files. A stream takes a single file only from a pattern; this one
    # matches no other name.
    return raw_line_stream(spark, f"{folder.rstrip('/')}/{{invoice_lines}}.parquet")


def stream_clean_lines_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.session import fresh_dir
    base = fresh_dir(spark, "stream")
    raw = _lines_source(spark, folder)
    for q in start_clean_lines(raw, f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoints"):
        q.awaitTermination()
    # Read with the stream's schema: a sink that received no line has no files to infer it from.
    return spark.read.schema(clean_line_stream(raw).schema).parquet(f"{base}/clean")


def stream_daily_sales_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.session import fresh_dir
    base = fresh_dir(spark, "stream")
    query, store = start_daily_sales(_lines_source(spark, folder), f"{base}/store", f"{base}/checkpoint")
    query.awaitTermination()
    return daily_sales_table(store)


def stream_customer_totals_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.session import fresh_dir
    base = fresh_dir(spark, "stream")
    query, store = start_customer_totals(_lines_source(spark, folder), f"{base}/store", f"{base}/checkpoint")
    query.awaitTermination()
    return store.table("customers")


def _passing_sql(body: str) -> str:
    from tillroll.operators.catalog import CATEGORY_CASE_SQL
    from tillroll.operators.cleaning import CLEAN_LINES_SQL
    return CLEAN_LINES_SQL + f", categorized AS (SELECT *, {CATEGORY_CASE_SQL} AS Category FROM passing)" + body


STREAM_CLEAN_LINES_SQL = _passing_sql("""
SELECT row_seq, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       TotalPrice, Category FROM categorized
""")
STREAM_DAILY_SALES_SQL = _passing_sql("""
SELECT InvoiceDate::DATE AS sale_date, count(DISTINCT InvoiceNo) AS num_invoices,
       count(DISTINCT CustomerID) AS num_customers, sum(TotalPrice)::DOUBLE AS revenue
FROM passing WHERE InvoiceDate IS NOT NULL GROUP BY 1 ORDER BY 1
""")
STREAM_CUSTOMER_TOTALS_SQL = _passing_sql("""
SELECT CustomerID AS customer_id,
       arg_min(Country, row_seq) FILTER (WHERE Country IS NOT NULL) AS country,
       min(InvoiceDate::DATE) AS first_purchase_date, max(InvoiceDate::DATE) AS last_purchase_date,
       count(DISTINCT InvoiceNo)::INTEGER AS total_purchases,
       round(sum(TotalPrice), 2)::DECIMAL(18,2) AS total_spent
FROM passing GROUP BY CustomerID
""")
