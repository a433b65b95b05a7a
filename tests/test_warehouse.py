"""Warehouse commits: all-or-nothing loads, audit rows, restart after a stop."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import entities
from tillroll.plans import jobs, load
from tillroll.session import fresh_dir
from tillroll.sources import buckets
from tillroll.sources.tables import read_lines, read_stored
from tillroll.sources.warehouse import Warehouse, from_table_folder


def _counts(wh: Warehouse, version=None) -> dict[str, int]:
    return {t: wh.table(t, version).count() for t in load.LOADED_TABLES}


def _valid_batch(spark, folder):
    """The folder's batch without the rows that break load rules."""
    batch = jobs.batch_from_lines(read_lines(spark, folder))
    orders = batch.orders
    items = batch.order_items.filter(F.col("product_id").isNotNull()).join(
        orders.select("order_id"), "order_id", "left_semi")
    products = batch.products.filter(F.col("product_id").isNotNull())
    return entities.Batch(batch.customers, products, orders, items)


def test_rejected_batch_changes_nothing_but_the_log(spark, sf001):
    wh = from_table_folder(spark, fresh_dir(spark, "wh-test"), sf001)
    before = _counts(wh)
    log_before = wh.table("data_processing_log").count()
    batch = jobs.batch_from_lines(read_lines(spark, sf001))
    result = load.load_batch(wh, batch)
    assert result.status == "FAILED" and result.violations > 0
    assert _counts(wh) == before
    assert wh.table("data_processing_log").count() == log_before + 1
    assert result.audit["records_processed"] is None and result.audit["error_message"]


def test_valid_batch_loads_and_replays_to_the_same_tables(spark, sf001):
    wh = from_table_folder(spark, fresh_dir(spark, "wh-test"), sf001)
    result = load.load_batch(wh, _valid_batch(spark, sf001))
    assert result.status == "COMPLETED" and result.violations == 0
    first = {t: sorted(wh.table(t).drop("order_item_id").collect()) for t in load.LOADED_TABLES}
    again = load.load_batch(wh, _valid_batch(spark, sf001))
    assert again.status == "COMPLETED"
    second = {t: sorted(wh.table(t).drop("order_item_id").collect()) for t in load.LOADED_TABLES}
    assert first == second
    ids = wh.table("order_items").select("order_item_id")
    assert ids.count() == ids.distinct().count()


def test_stopped_load_is_invisible_and_rerun_completes(spark, sf001):
    wh = from_table_folder(spark, fresh_dir(spark, "wh-test"), sf001)
    base = wh.version()
    batch = load.materialize(_valid_batch(spark, sf001))
    merged = load.merged_tables(wh, batch, base)
    # Stand-in for a stop: two tables staged, no commit.
    wh.stage("customers", merged["customers"])
    wh.stage("products", merged["products"])
    assert wh.version() == base
    result = load.load_batch(wh, batch)
    assert result.status == "COMPLETED"
    reference = from_table_folder(spark, fresh_dir(spark, "wh-test"), sf001)
    load.load_batch(reference, batch)
    for t in load.LOADED_TABLES:
        assert sorted(wh.table(t).drop("order_item_id").collect()) == \
            sorted(reference.table(t).drop("order_item_id").collect())


def test_replace_order_items_against_sql(spark, sf001):
    from conftest import as_rows, duck
    from tillroll.operators.maintenance import REPLACE_ORDER_ITEMS_ROWS_SQL
    result = jobs.replace_order_items_from_folder(spark, sf001)
    stored = read_stored(spark, sf001, "order_items")
    max_id = stored.agg(F.max("order_item_id")).first()[0]
    expected = duck(sf001, REPLACE_ORDER_ITEMS_ROWS_SQL)
    kept = expected[expected.origin == "kept"].drop(columns=["origin"])
    new = expected[expected.origin == "new"].drop(columns=["origin", "order_item_id"])
    got_kept = result.filter(F.col("order_item_id") <= max_id)
    got_new = result.filter(F.col("order_item_id") > max_id).drop("order_item_id")
    assert as_rows(got_kept.toPandas()) == as_rows(kept)
    assert as_rows(got_new.toPandas()) == as_rows(new)
    ids = result.select("order_item_id")
    assert ids.count() == ids.distinct().count()


def test_audit_log_is_compacted(spark, sf001):
    from tillroll.plans.load import append_audit, compact_audit
    wh = from_table_folder(spark, fresh_dir(spark, "wh-test"), sf001)
    before = wh.table("data_processing_log").count()
    ids = [append_audit(wh, {"log_id": 0, "process_name": "data_loading", "start_time": None, "end_time": None,
                             "records_processed": None, "status": "FAILED", "error_message": "made up for the test"})
           for _ in range(6)]
    compact_audit(wh)
    log = wh.table("data_processing_log")
    assert log.count() == before + len(ids)
    assert log.select("log_id").distinct().count() == log.count()
    assert len(wh.snapshot()["data_processing_log"]) == 1


def _orders(spark, first, last):
    return spark.range(first, last).selectExpr("concat('o', id) AS order_id", "'c1' AS customer_id",
                                               "timestamp'2024-01-01' AS order_date", "'Xland' AS country",
                                               "id AS total_amount")


def _order_warehouse(spark):
    """A warehouse with the orders o1 to o8."""
    wh = Warehouse.open_or_create(spark, fresh_dir(spark, "wh test"))
    wh.commit({"orders": [wh.stage("orders", _orders(spark, 1, 9))]}, wh.version())
    return wh


def _amounts(orders):
    return {r.order_id: int(r.total_amount) for r in orders.collect()}


def test_change_rewrites_only_buckets_with_its_keys(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 300)
    wh = _order_warehouse(spark)
    expected = {f"o{i}": i for i in range(1, 9)}
    assert _amounts(load.apply_change(wh, "orders", _orders(spark, 2, 3))) == expected  # the whole table is put in buckets
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2**20)
    before = wh.snapshot()["orders"]
    assert len(before) > 2

    resent = _orders(spark, 2, 3).withColumn("total_amount", F.lit(90))
    assert _amounts(load.apply_change(wh, "orders", resent)) == expected | {"o2": 90}
    after = wh.snapshot()["orders"]
    assert len(after) == len(before) and len(set(before) - set(after)) == 1

    assert _amounts(load.apply_change(wh, "orders", _orders(spark, 20, 60))) == (
        expected | {"o2": 90} | {f"o{i}": i for i in range(20, 60)})
    assert set(after) < set(wh.snapshot()["orders"])  # new keys leave all stored folders alone
    near = load.keyed_table(wh, "orders", wh.version()).rows_near(_orders(spark, 30, 31).select("order_id"))
    assert "o30" in _amounts(near) and near.count() < 48

    load.compact_table(wh, "orders")
    assert wh.table("orders").count() == 48
    folders = [path.rsplit("/", 1)[1] for path in wh.snapshot()["orders"]]
    assert len(folders) == len(set(folders))
    assert len(wh.unused_folders(1)) == 4 and wh.unused_folders(10) == []


def test_buckets_grow_with_their_table(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 4000)
    wh = _order_warehouse(spark)
    load.apply_change(wh, "orders", _orders(spark, 1, 2))
    first = load.keyed_table(wh, "orders", wh.version()).buckets
    load.apply_change(wh, "orders", _orders(spark, 9, 20_000))
    after = load.apply_change(wh, "orders", _orders(spark, 1, 2))
    assert load.keyed_table(wh, "orders", wh.version()).buckets > first
    assert after.count() == after.select("order_id").distinct().count() == 19_999


def test_views_show_rows_of_later_loads(spark):
    from tillroll.plans.views import follow_warehouse
    wh = _order_warehouse(spark)
    follow_warehouse(wh, "2024-01-02")
    assert spark.table("vw_country_sales").count() == 1
    load.apply_change(wh, "orders", _orders(spark, 1, 2).withColumn("country", F.lit("Yland")))
    assert {r.country for r in spark.table("vw_country_sales").collect()} == {"Xland", "Yland"}


def test_failed_write_is_logged(spark, sf001, monkeypatch):
    import pytest
    wh = from_table_folder(spark, fresh_dir(spark, "wh-test"), sf001)
    before, stage = wh.table("data_processing_log").count(), buckets.BucketChange.stage

    def broken(change, rows):
        if change.table.name == "orders":
            raise OSError("made up for the test")
        return stage(change, rows)

    monkeypatch.setattr(buckets.BucketChange, "stage", broken)
    with pytest.raises(OSError):
        load.load_batch(wh, _valid_batch(spark, sf001))
    log = wh.table("data_processing_log")
    assert log.count() == before + 1
    assert log.orderBy(F.desc("log_id")).first().status == "FAILED"
