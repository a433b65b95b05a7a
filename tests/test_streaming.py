"""Streaming ingest: restarts neither lose nor repeat lines; replayed batches are skipped."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import as_rows, duck
from tillroll.session import fresh_dir
from tillroll.sources.tables import read_lines
from tillroll.streaming import lines as streams


def _land(spark, folder, target, part_filter):
    """Write a share of the folder's invoice lines as one more landed Parquet file."""
    read_lines(spark, folder).filter(part_filter).coalesce(1).write.mode("append").parquet(target)


def test_restart_keeps_every_line_once(spark, sf001):
    base = fresh_dir(spark, "stream-test")
    landing = f"{base}/landing"
    early = F.col("row_seq") % 3 == 0
    _land(spark, sf001, landing, early)
    raw = streams.raw_line_stream(spark, landing, files_per_trigger=1)
    for q in streams.start_clean_lines(raw, f"{base}/clean", f"{base}/quarantine", f"{base}/ckpt"):
        q.awaitTermination()
    daily_q, daily = streams.start_daily_sales(raw, f"{base}/daily", f"{base}/ckpt-daily")
    daily_q.awaitTermination()
    cust_q, cust = streams.start_customer_totals(raw, f"{base}/cust", f"{base}/ckpt-cust")
    cust_q.awaitTermination()
    _land(spark, sf001, landing, ~early)
    raw = streams.raw_line_stream(spark, landing, files_per_trigger=1)
    for q in streams.start_clean_lines(raw, f"{base}/clean", f"{base}/quarantine", f"{base}/ckpt"):
        q.awaitTermination()
    daily_q, daily = streams.start_daily_sales(raw, f"{base}/daily", f"{base}/ckpt-daily")
    daily_q.awaitTermination()
    cust_q, cust = streams.start_customer_totals(raw, f"{base}/cust", f"{base}/ckpt-cust")
    cust_q.awaitTermination()

    clean = spark.read.parquet(f"{base}/clean")
    quarantine = spark.read.parquet(f"{base}/quarantine")
    total = read_lines(spark, sf001).count()
    assert clean.count() + quarantine.count() == total
    assert clean.select("row_seq").distinct().count() == clean.count()
    assert as_rows(clean.toPandas()) == as_rows(duck(sf001, streams.STREAM_CLEAN_LINES_SQL))
    assert as_rows(streams.daily_sales_table(daily).toPandas()) == as_rows(duck(sf001, streams.STREAM_DAILY_SALES_SQL))
    assert as_rows(cust.table("customers").toPandas()) == as_rows(duck(sf001, streams.STREAM_CUSTOMER_TOTALS_SQL))


def test_replayed_batch_is_applied_once(spark, sf001):
    base = fresh_dir(spark, "stream-test")
    store = streams.Warehouse.open_or_create(spark, f"{base}/daily", schemas=streams.DAILY_TABLES)
    lines = streams.clean_line_stream(read_lines(spark, sf001))
    streams.daily_sales_batch(store, lines, 0)
    once = as_rows(streams.daily_sales_table(store).toPandas())
    streams.daily_sales_batch(store, lines, 0)
    assert as_rows(streams.daily_sales_table(store).toPandas()) == once
    assert os.path.basename(base).startswith("stream-test")


def test_only_the_table_itself_is_streamed(spark, sf001):
    folder = fresh_dir(spark, "stream-test")
    lines = read_lines(spark, sf001).limit(100)
    lines.write.parquet(f"{folder}/invoice_lines.parquet")
    lines.write.parquet(f"{folder}/invoice_lines_old.parquet")
    once = streams.clean_line_stream(spark.read.parquet(f"{folder}/invoice_lines.parquet")).count()
    assert streams.stream_clean_lines_from_folder(spark, folder).count() == once > 0
