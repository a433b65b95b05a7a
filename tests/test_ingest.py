"""The ingest job reads the landed lines once and exports the same entities as separate steps give."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import table_dir
from tillroll.plans import jobs
from tillroll.session import fresh_dir
from tillroll.sources import csv_files
from tillroll.sources.tables import read_lines
from tillroll.sources.warehouse import Warehouse


def test_landed_lines_are_read_once(spark):
    lines = read_lines(spark, table_dir("sf0.001"))
    # Repeated lines, and lines without a customer, time or product.
    some = lines.where("row_seq % 7 = 0")
    lines = lines.unionByName(some).unionByName(some.withColumns({
        c: F.when(F.col("row_seq") % 3 != i, F.col(c)) for i, c in enumerate(("CustomerID", "InvoiceDate", "StockCode"))}))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    out = fresh_dir(spark, "exports")
    counts, _ = jobs.etl_job(lines.mapInArrow(counted, lines.schema), Warehouse.open_or_create(spark, fresh_dir(spark, "warehouse")), out)
    assert read.value == lines.count()
    counts = {r.entity: r.num_rows for r in counts.collect()}
    for name, expected in jobs.batch_from_lines(lines).as_dict().items():
        expected = expected.select(*jobs.ENTITY_COLUMNS[name])
        if name == "order_items":  # the numbers of repeated lines may change places
            expected = expected.drop("order_item_id")
        exported = csv_files.read_csv(spark, csv_files.current_export(spark, out, name), jobs._schema_in_order(name)).select(*expected.columns)
        assert counts[name] == expected.count() == exported.count() > 0
        assert expected.exceptAll(exported).isEmpty()
