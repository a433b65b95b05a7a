"""The nightly run: bad rows set aside, everything else up to date in one commit; every failure logged."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll.operators import lifetime, maintenance, rfm
from tillroll.plans import jobs, load, refresh, views
from tillroll.session import fresh_dir
from tillroll.sources.tables import read_lines
from tillroll.sources.warehouse import from_table_folder


def expected_view_rows(folder: str) -> list[tuple]:
    """Rows per view before and after, with every table rebuilt by SQL."""
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    before = dict(con.sql(views.PUBLISH_VIEWS_SQL).fetchall())
    rebuilt = {
        "products": f"SELECT * FROM ({maintenance.UPSERT_PRODUCTS_SQL}) WHERE stock_code IS NOT NULL",
        "orders": f"SELECT * FROM ({maintenance.UPSERT_ORDERS_SQL}) WHERE order_date IS NOT NULL",
        "order_items": f"SELECT * EXCLUDE origin FROM ({maintenance.REPLACE_ORDER_ITEMS_ROWS_SQL}) "
                       "WHERE origin = 'kept' OR product_id IS NOT NULL",
        "customers": lifetime.REFRESH_LIFETIME_TOTALS_SQL,
    }
    for name, sql in rebuilt.items():
        con.execute(f"CREATE TABLE new_{name} AS {sql}")
    for name in rebuilt:
        con.execute(f"CREATE OR REPLACE VIEW stored_{name} AS SELECT * FROM new_{name}")
    con.execute(f"CREATE TABLE new_segments AS {rfm.RFM_JOB_SQL}")
    con.execute("CREATE OR REPLACE VIEW stored_segments AS SELECT * FROM new_segments")
    return sorted((name, before[name], n) for name, n in con.sql(views.PUBLISH_VIEWS_SQL).fetchall())


def test_views_show_the_merged_tables(spark, sf001):
    assert sorted(tuple(r) for r in refresh.nightly_refresh_from_folder(spark, sf001).collect()) == expected_view_rows(sf001)


def test_bad_rows_are_kept_with_their_reason_and_reruns_change_nothing(spark, sf001):
    warehouse, quarantine = from_table_folder(spark, fresh_dir(spark, "wh"), sf001), fresh_dir(spark, "quarantine")
    base = warehouse.version()
    # Some invoices get a date that can't be read, made up for the test.
    raw = read_lines(spark, sf001).withColumn("InvoiceDate", F.expr("if(crc32(InvoiceNo) % 50 = 0, 'TBC', InvoiceDate)"))
    batch = jobs.staged_batch_from_lines(raw)
    merged = load.merged_tables(warehouse, batch, base)
    violations = maintenance.batch_violations(batch, merged["customers"], merged["products"], merged["orders"]).first()[0]

    assert refresh.nightly_refresh(raw, warehouse, quarantine, "2024-01-01") == base + 1
    aside = {name: spark.read.parquet(f"{quarantine}/{name}") for name in batch.as_dict()}
    assert sum(rows.count() for rows in aside.values()) == violations > 0
    assert {r.reason for r in aside["order_items"].select("reason").distinct().collect()} == {
        "missing product_id", "unknown order"}
    assert aside["products"].where("stock_code IS NOT NULL OR reason <> 'missing or repeated key'").isEmpty()
    log = warehouse.table("data_processing_log").orderBy(F.desc("log_id")).first()
    assert (log.process_name, log.status) == ("nightly_refresh", "COMPLETED")
    assert log.records_processed == sum(rows.count() for rows in batch.as_dict().values())

    def stored():
        return {name: sorted(warehouse.table(name).drop("order_item_id").collect(), key=repr)
                for name in (*load.LOADED_TABLES, "customer_segments")}

    first = stored()
    refresh.nightly_refresh(raw, warehouse, quarantine, "2024-01-01")
    assert stored() == first


def test_every_failed_load_is_logged(spark, sf001, monkeypatch):
    warehouse = from_table_folder(spark, fresh_dir(spark, "wh"), sf001)
    batch = load.materialize(jobs.batch_from_lines(read_lines(spark, sf001).limit(100)))

    def broken(*args):
        raise RuntimeError("validation broke")

    monkeypatch.setattr(maintenance, "judged_batch", broken)
    for run in (lambda: load.load_batch(warehouse, batch),
                lambda: refresh.nightly_refresh(read_lines(spark, sf001), warehouse, fresh_dir(spark, "quarantine"))):
        before = warehouse.table("data_processing_log").count()
        with pytest.raises(RuntimeError, match="validation broke"):
            run()
        log = warehouse.table("data_processing_log")
        assert log.count() == before + 1
        last = log.orderBy(F.desc("log_id")).first()
        assert (last.status, last.error_message, last.records_processed) == ("FAILED", "validation broke", None)


def test_a_failing_view_leaves_a_published_load_completed(spark, sf001):
    warehouse = from_table_folder(spark, fresh_dir(spark, "wh"), sf001)
    batch = load.materialize(jobs.batch_from_lines(read_lines(spark, sf001).where(
        "StockCode IS NOT NULL AND try_to_timestamp(InvoiceDate) IS NOT NULL").limit(200)))

    def broken(changed):
        if "orders" in changed:
            raise RuntimeError("view broke")

    warehouse.after_commit.append(broken)
    with pytest.raises(RuntimeError, match="view broke"):
        load.load_batch(warehouse, batch)
    assert warehouse.table("data_processing_log").orderBy(F.desc("log_id")).first().status == "COMPLETED"
