"""The nightly run: newly landed lines into the warehouse, and everything that depends on it up to date.

A load rejects a whole batch for one bad row. This run sets bad rows aside with
their reason and merges all others. Customer totals are then recomputed from all
stored orders, and all customers are scored anew. One commit publishes the six
tables, its log row included, so that readers see last night's warehouse or
tonight's. Running again on the same lines gives the same warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import parallel
from tillroll.operators import lifetime, maintenance, rfm
from tillroll.operators.entities import Batch
from tillroll.plans import load, views
from tillroll.plans.jobs import AS_OF, staged_batch_from_lines
from tillroll.session import fresh_dir
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_lines
from tillroll.sources.warehouse import Warehouse, from_table_folder

PROCESS_NAME = "nightly_refresh"


def set_aside(judged: Batch, quarantine: str, when: dt.datetime) -> None:
    """Append the rows with a reason to the tables under ``quarantine``, one for each kind of row."""
    parallel.run_all({name: (lambda name=name, rows=rows: rows.where("reason IS NOT NULL").withColumn(
        "set_aside_at", F.lit(when).cast("timestamp_ntz")).write.mode("append").parquet(f"{quarantine}/{name}"))
        for name, rows in judged.as_dict().items()})


def stage_refresh(warehouse: Warehouse, good: Batch, base: int, as_of: dt.date | str) -> dict[str, list[str]]:
    """Write the five data tables as they are after ``good`` is merged; return their folders, not yet published."""
    # Items may belong to an order that was set aside; they replace its stored items all the same.
    replaced = good.orders.select("order_id").union(good.order_items.select("order_id")).distinct()
    staged = parallel.run_all({
        "products": lambda: load.stage_change(warehouse, "products", good.products, base),
        "orders": lambda: load.stage_change(warehouse, "orders", good.orders, base),
        "order_items": lambda: load.stage_change(warehouse, "order_items", good.order_items, base, replaced),
    })
    customers = maintenance.upsert_customers(warehouse.table("customers", base), good.customers)
    totals = lifetime.lifetime_totals(customers, warehouse.read("orders", staged["orders"]))
    staged["customers"] = load.keyed_table(warehouse, "customers", base).change().stage(totals)
    segments = rfm.rfm_segments(warehouse.read("customers", staged["customers"]), as_of, stage=False)
    staged["customer_segments"] = [warehouse.stage("customer_segments", segments)]
    return staged


def nightly_refresh(raw: DataFrame, warehouse: Warehouse, quarantine: str, as_of: dt.date | str | None = None) -> int:
    """Bring the warehouse up to date with landed lines; returns its new version.

    Customers are scored as of ``as_of``, today by default. Views that follow
    the warehouse (``views.follow_warehouse``) show the new tables afterwards. A
    run that fails changes nothing but the log; rows that it had set aside stay in
    the quarantine and come again with the next run.
    """
    start = dt.datetime.now()
    with load.failures_logged(warehouse, PROCESS_NAME, start):
        batch = staged_batch_from_lines(raw)
        base = warehouse.version()
        parents = load.known_parents(warehouse, batch, base)
        judged = maintenance.judged_batch(batch, parents["customers"], parents["products"], parents["orders"])
        judged = Batch(**parallel.run_all({name: (lambda name=name, rows=rows: stage_table(rows, f"judged-{name}"))
                                           for name, rows in judged.as_dict().items()}))
        set_aside(judged, quarantine, start)
        good = Batch(**{name: rows.where("reason IS NULL").drop("reason") for name, rows in judged.as_dict().items()})
        changes = stage_refresh(warehouse, good, base, as_of or dt.date.today())
        records = sum(rows.count() for rows in judged.as_dict().values())
        _, changes["data_processing_log"] = load.stage_audit(warehouse, load.audit_row(PROCESS_NAME, start, records), base)
        version = warehouse.commit(changes, base, PROCESS_NAME, notify=False)
    warehouse.notify(set(changes))
    return version


def nightly_refresh_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each published view before and after a nightly run over a folder's landed lines."""
    warehouse = from_table_folder(spark, fresh_dir(spark, "warehouse"), folder)
    before = {r.view_name: r.num_rows for r in views.follow_warehouse(warehouse, AS_OF).collect()}
    nightly_refresh(read_lines(spark, folder), warehouse, fresh_dir(spark, "quarantine"), AS_OF)
    after = {r.view_name: r.num_rows for r in views.count_views(spark).collect()}
    return spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                 "view_name string, rows_before bigint, rows_after bigint")
