"""Loading a batch into the warehouse, all or nothing, with an audit row.

The batch entities are materialized first and validated against the merged
tables. Then the buckets that hold a key of the batch are written anew with its
rows, and one warehouse commit publishes them beside the untouched buckets. A
batch with any violating row changes nothing. Every attempt appends one row to
the data_processing_log table, failed ones included, in a commit of its own.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import maintenance
from tillroll import parallel
from tillroll.operators.entities import Batch
from tillroll.schemas import LOAD_LOG
from tillroll.sources.buckets import BucketedTable
from tillroll.sources.staging import stage_table
from tillroll.sources.warehouse import CommitConflict, Warehouse

# Loaded table -> the key by which a batch replaces its rows.
REPLACED_BY = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_id"}
LOADED_TABLES = tuple(REPLACED_BY)


@dataclass(frozen=True)
class LoadResult:
    status: str
    records_processed: int
    violations: int
    version: int
    audit: dict

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.status, self.records_processed, self.violations)],
                                     "status string, records_processed bigint, violations bigint")

    def audit_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.audit], LOAD_LOG)


def materialize(batch: Batch) -> Batch:
    """Stage each entity as a table so validation and writes see one stable computation."""
    return Batch(**{name: stage_table(df, f"batch-{name}") for name, df in batch.as_dict().items()})


@contextmanager
def cached_batch(categorized: DataFrame, split_invoices: str = "last", cached: DataFrame | None = None):
    """Yield (batch, row counts) with the four entities cached for the duration of a job.

    The clean lines are cached only while the entities are first computed,
    so the raw lines are read and cleaned once (one job fills that cache,
    then the four entities are computed concurrently); the entities stay
    cached for the exports, validation and merges, and are released at the
    end. A lost cached block is recomputed from the lines' lineage.

    If ``categorized`` is computed from lines that are in a cache already,
    these are given as ``cached``; they are released in place of a second
    cache of the same lines.
    """
    from pyspark import StorageLevel
    from tillroll.operators.entities import build_batch
    lines = categorized.persist(StorageLevel.MEMORY_AND_DISK) if cached is None else cached
    batch = Batch(**{name: df.persist(StorageLevel.MEMORY_AND_DISK)
                     for name, df in build_batch(categorized, split_invoices).as_dict().items()})
    try:
        if cached is None:
            lines.count()
        counts = parallel.run_all({name: df.count for name, df in batch.as_dict().items()})
        lines.unpersist()
        yield batch, counts
    finally:
        lines.unpersist()
        for df in batch.as_dict().values():
            df.unpersist()


def materialized_batch(categorized: DataFrame, split_invoices: str = "last") -> Batch:
    """The four entities of categorized clean lines, staged as tables.

    The clean lines are cached for the four entity jobs only, so the raw
    lines are read and cleaned once; the cache is released afterwards.
    """
    from pyspark import StorageLevel
    from tillroll.operators.entities import build_batch
    cached = categorized.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return materialize(build_batch(cached, split_invoices))
    finally:
        cached.unpersist()


def merged_tables(warehouse: Warehouse, batch: Batch, base: int) -> dict[str, DataFrame]:
    """The four tables as they would be after applying ``batch`` to version ``base``."""
    stored = warehouse.tables(base)
    return {
        "customers": maintenance.upsert_customers(stored["customers"], batch.customers),
        "products": maintenance.upsert_products(stored["products"], batch.products),
        "orders": maintenance.upsert_orders(stored["orders"], batch.orders),
        "order_items": maintenance.replace_order_items(stored["order_items"], batch.orders, batch.order_items),
    }


def known_parents(warehouse: Warehouse, batch: Batch, base: int) -> dict[str, DataFrame]:
    """Customers, products and orders that rows of ``batch`` may refer to once it is applied to version ``base``.

    Of the stored tables, only the buckets that those references fall in are read.
    """
    references = {"customers": batch.orders.select("customer_id"), "products": batch.order_items.select("product_id"),
                  "orders": batch.order_items.select("order_id")}
    stored = parallel.run_all({name: (lambda name=name, keys=keys: keyed_table(warehouse, name, base).rows_near(keys))
                               for name, keys in references.items()})
    return {name: getattr(maintenance, f"upsert_{name}")(rows, getattr(batch, name)) for name, rows in stored.items()}


def keyed_table(warehouse: Warehouse, name: str, base: int) -> BucketedTable:
    """A loaded table in buckets of the key by which batches replace its rows."""
    return BucketedTable(warehouse, name, REPLACED_BY[name], base)


def stage_change(warehouse: Warehouse, name: str, batch: DataFrame, base: int,
                 batch_orders: DataFrame | None = None) -> list[str]:
    """Write table ``name`` of version ``base`` with ``batch`` applied; return its folders, not yet published.

    Order items are replaced for all of ``batch_orders``.
    """
    keys = (batch if batch_orders is None else batch_orders).select(REPLACED_BY[name])
    change = keyed_table(warehouse, name, base).change(keys)
    if name == "order_items":
        last_id = warehouse.table(name, base).agg(F.max("order_item_id")).first()[0] or 0
        merged = maintenance.replace_order_items(change.rows, batch_orders, batch, last_id)
    else:
        merged = getattr(maintenance, f"upsert_{name}")(change.rows, batch)
    return [*change.kept, *change.stage(merged)]


def apply_change(warehouse: Warehouse, name: str, batch: DataFrame, batch_orders: DataFrame | None = None) -> DataFrame:
    """Apply ``batch`` to one table in a commit of its own, without validation; return the table."""
    base = warehouse.version()
    version = warehouse.commit({name: stage_change(warehouse, name, batch, base, batch_orders)}, base, name)
    return warehouse.table(name, version)


def compact_table(warehouse: Warehouse, name: str) -> int:
    """Write each bucket of a loaded table as one folder again; returns the new version.

    Loads of new keys add folders to the buckets.
    """
    base = warehouse.version()
    change = keyed_table(warehouse, name, base).change()
    return warehouse.commit({name: change.stage(change.rows)}, base, "compact")


def _now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


def stage_audit(warehouse: Warehouse, row: dict, base: int) -> tuple[dict, list[str]]:
    """Write one data_processing_log row with the next free id; return it and the table's files, not yet published."""
    next_id = (warehouse.table("data_processing_log", base).agg(F.max("log_id")).first()[0] or 0) + 1
    row = dict(row, log_id=next_id)
    new = warehouse.stage("data_processing_log", warehouse.spark.createDataFrame([row], LOAD_LOG))
    return row, [*warehouse.snapshot(base)["data_processing_log"], new]


def append_audit(warehouse: Warehouse, row: dict) -> int:
    """Append one data_processing_log row in its own commit, retrying on a concurrent commit.

    Each append adds one small file; ``compact_audit`` joins them.
    """
    while True:
        base = warehouse.version()
        staged, paths = stage_audit(warehouse, row, base)
        try:
            warehouse.commit({"data_processing_log": paths}, base, "audit")
            return staged["log_id"]
        except CommitConflict:
            continue


def audit_row(process_name: str, start: dt.datetime, records: int | None = None, error: str | None = None) -> dict:
    """The log row of a load that ends now: COMPLETED with its number of records, or FAILED with an error."""
    return {"log_id": 0, "process_name": process_name, "start_time": start, "end_time": _now(),
            "records_processed": records if error is None else None,
            "status": "COMPLETED" if error is None else "FAILED", "error_message": error and error[:2000]}


@contextmanager
def failures_logged(warehouse: Warehouse, process_name: str, start: dt.datetime):
    """Append a FAILED row for any error inside, and raise it again."""
    try:
        yield
    except Exception as exc:
        append_audit(warehouse, audit_row(process_name, start, error=str(exc) or type(exc).__name__))
        raise


def compact_audit(warehouse: Warehouse) -> int:
    """Rewrite the data_processing_log table in one folder; returns the new version."""
    base = warehouse.version()
    path = warehouse.stage("data_processing_log", warehouse.table("data_processing_log", base).coalesce(1))
    return warehouse.commit({"data_processing_log": [path]}, base, "audit")


def load_batch(warehouse: Warehouse, batch: Batch, process_name: str = "data_loading",
               counts: dict[str, int] | None = None) -> LoadResult:
    """Validate ``batch`` against the warehouse and publish it, or change nothing.

    The batch's entities are read several times (counts, validation, merge);
    pass entities built over cached lines or staged tables (see
    ``materialize``) so the raw lines are not cleaned again each time.
    """
    start = _now()
    error = None
    changed: set[str] = set()
    with failures_logged(warehouse, process_name, start):
        if counts is None:
            counts = {name: df.count() for name, df in batch.as_dict().items()}
        records = int(sum(counts.values()))
        version = base = warehouse.version()
        parents = known_parents(warehouse, batch, base)
        violations = maintenance.batch_violations(batch, parents["customers"], parents["products"],
                                                  parents["orders"]).first()["violations"] or 0
        if violations:
            error = f"{violations} batch row(s) break key, required-column or link rules; nothing was loaded"
        else:
            entities = batch.as_dict()
            staged = parallel.run_all({name: (lambda name=name: stage_change(
                warehouse, name, entities[name], base, batch.orders if name == "order_items" else None))
                for name in LOADED_TABLES})
            try:
                version = warehouse.commit(staged, base, "load", notify=False)
                changed = set(staged)
            except CommitConflict as exc:
                error = str(exc)
    audit = audit_row(process_name, start, records, error)
    audit["log_id"] = append_audit(warehouse, audit)
    if changed:  # the load is published and recorded, whatever its listeners do
        warehouse.notify(changed)
    return LoadResult(audit["status"], records, int(violations), version, audit)


def append_run_marker(warehouse: Warehouse, process_name: str = "pipeline_execution") -> int:
    """Record the start of a pipeline run (status STARTED) in the log."""
    return append_audit(warehouse, {"log_id": 0, "process_name": process_name, "start_time": _now(),
                                    "end_time": None, "records_processed": None, "status": "STARTED",
                                    "error_message": None})


def refresh_segments(warehouse: Warehouse, segments: DataFrame) -> int:
    """Replace the whole customer_segments table with ``segments`` in one commit."""
    base = warehouse.version()
    path = warehouse.stage("customer_segments", segments)
    return warehouse.commit({"customer_segments": [path]}, base, "segments")


def _load_batch_sql() -> str:
    """DuckDB reference statement of one load's outcome over invoice_lines and the stored tables."""
    from tillroll.operators import entities as e
    body = e.ORDER_GROUPS_CTE + f"""
, b_customers AS ({e.BUILD_CUSTOMERS_BODY}),
b_products AS ({e.BUILD_PRODUCTS_BODY}),
b_orders AS ({e.BUILD_ORDERS_BODY}),
b_items AS ({e.BUILD_ORDER_ITEMS_BODY}),
m_customers AS (SELECT customer_id FROM stored_customers UNION SELECT customer_id FROM b_customers
                WHERE customer_id IS NOT NULL),
m_products AS (SELECT product_id FROM stored_products UNION SELECT product_id FROM b_products
               WHERE product_id IS NOT NULL),
m_orders AS (SELECT order_id FROM stored_orders UNION SELECT order_id FROM b_orders WHERE order_id IS NOT NULL),
c_bad AS (SELECT count(*) AS n FROM (
    SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS k FROM b_customers)
  WHERE customer_id IS NULL OR k > 1),
p_bad AS (SELECT count(*) AS n FROM (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS k FROM b_products)
  WHERE product_id IS NULL OR k > 1 OR unit_price IS NULL OR stock_code IS NULL),
o_bad AS (SELECT count(*) AS n FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS k FROM b_orders) o
  WHERE order_id IS NULL OR k > 1 OR order_date IS NULL
     OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM m_customers))),
i_bad AS (SELECT count(*) AS n FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS k FROM b_items) i
  WHERE order_id IS NULL OR order_item_id IS NULL OR k > 1 OR product_id IS NULL OR quantity IS NULL
     OR unit_price IS NULL OR total_price IS NULL
     OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM m_orders))
     OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM m_products))),
outcome AS (
  SELECT (SELECT n FROM c_bad) + (SELECT n FROM p_bad) + (SELECT n FROM o_bad) + (SELECT n FROM i_bad) AS violations,
         (SELECT count(*) FROM b_customers) + (SELECT count(*) FROM b_products)
         + (SELECT count(*) FROM b_orders) + (SELECT count(*) FROM b_items) AS records_processed)
"""
    return e._with_clean(body, categorized=True)


LOAD_OUTCOME_CTE = _load_batch_sql()
LOAD_BATCH_SQL = LOAD_OUTCOME_CTE + """
SELECT CASE WHEN violations = 0 THEN 'COMPLETED' ELSE 'FAILED' END AS status,
       records_processed::BIGINT AS records_processed, violations::BIGINT AS violations
FROM outcome
"""
