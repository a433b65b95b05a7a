"""Tasks hold a small part of their lines, and lines of exports are read without moving them between tasks."""

from __future__ import annotations

import csv
import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.schemas import RAW_COLUMNS
from tillroll.session import fresh_dir
from tillroll.sources.landing import scan_csv, scan_exports
from tillroll.sources.xlsx import first_sheet_rows, read_first_sheet

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


@pytest.fixture
def settings(spark):
    """Set Spark settings for one test."""
    earlier = {}

    def put(**values: str) -> None:
        for name, value in values.items():
            key = "spark.sql." + name.replace("__", ".")
            earlier.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield put
    for key, value in earlier.items():
        spark.conf.set(key, value)


def _most_memory(df) -> int:
    """Run ``df``; the most bytes that one operator held, over all its tasks."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()

    def held(node) -> list[int]:
        metric = node.metrics().get("peakMemory")
        below = node.children()
        return [metric.get().value() if metric.isDefined() else 0, *(m for i in range(below.size()) for m in held(below.apply(i)))]

    return max(held(plan))


def _lines(spark, n: int):
    """Made-up lines in one partition, none like another."""
    return spark.range(0, n, 1, 1).select(
        F.col("id").alias("row_seq"), F.format_string("%09d", F.col("id") % 20_000).alias("InvoiceNo"),
        F.concat(F.lit("S"), F.col("id") % 50).alias("StockCode"), F.concat(F.lit("A CUP OF KIND "), F.col("id") % 100).alias("Description"),
        F.col("id").cast("int").alias("Quantity"), F.lit("2023-05-04 10:00:00").alias("InvoiceDate"),
        (F.col("id") % 7).cast("decimal(18,4)").alias("UnitPrice"), F.lit("17850").alias("CustomerID"), F.lit("France").alias("Country"))


def test_repeats_are_sought_in_a_share_of_the_lines_at_a_time(spark, settings):
    settings(adaptive__enabled="false")
    lines = _lines(spark, 600_000)
    plain = lines.groupBy(*RAW_COLUMNS).count().where("count > 1")
    assert _most_memory(quality.duplicate_lines(lines)) < 0.6 * _most_memory(plain)


def test_conflicts_are_found_without_sorting_the_lines(spark, settings):
    settings(adaptive__enabled="false", shuffle__partitions="1")
    out = quality.product_attribute_conflicts(_lines(spark, 600_000))
    assert _most_memory(out) < 80_000_000
    first = {r.stock_code: (r.num_descriptions, r.num_prices, r.kept_description, int(r.kept_price)) for r in out.collect()}
    assert first == {f"S{i}": (2, 7, f"A CUP OF KIND {i}", i % 7) for i in range(50)}


@pytest.mark.parametrize("numbered", [True, False])
def test_lines_of_exports_are_not_shuffled(spark, settings, numbered):
    folder = fresh_dir(spark, "landing-test").removeprefix("file:")
    os.makedirs(folder)
    columns = ["row_seq"] * numbered + list(RAW_COLUMNS)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        csv.writer(f).writerows([columns, *([i * 7919 % 100_003] * len(columns) for i in range(20_000))])
    settings(autoBroadcastJoinThreshold="20k")
    lines = scan_csv(spark, folder) if numbered else scan_exports(spark, folder)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert lines.count() == 20_000


def _workbook(path, rows: str) -> bytes:
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="x" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return path.read_bytes()


def test_a_sheet_is_not_held_whole(tmp_path):
    content = _workbook(tmp_path / "a.xlsx", "".join(
        f'<row r="{n}">' + "".join(f'<c r="{c}{n}"><v>{n}</v></c>' for c in "ABCDEFGH") + "</row>" for n in range(1, 60_001)))
    tracemalloc.start()
    assert sum(1 for _ in first_sheet_rows(content)) == 60_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16_000_000


def test_rows_written_in_unusual_ways(tmp_path):
    text = '<c r="B{0}" t="inlineStr"><is><t>{1}</t></is></c>'
    rows = ['<row r="1"><c r="A1" t="str"><v>n</v></c>' + text.format(1, "text") + "</row>",
            '<row r="2"><c r="A2"><v>1.0</v></c>' + text.format(2, "a &amp; &quot;b&quot;") + "</row>",
            '<row spans="1:2" r="4"><c s="1" r="A4"><f>1+1</f><v>2</v></c>' + text.format(4, "&#13;é") + "</row>",
            '<row r="5"/><row r="6" spans="1:2">' + text.format(6, "x") + "</row>",
            '<row r="7"><c r="A7"/><c r="B7" t="inlineStr"><is><r><t>rich</t></r><r><t> text</t></r></is></c></row>']
    expected = (["n", "text"], [["1", 'a & "b"'], [], ["2", "\ré"], [], [None, "x"], [None, "rich text"]])
    assert read_first_sheet(_workbook(tmp_path / "a.xlsx", "".join(rows))) == expected
    commented = "".join(rows) + "<!-- <row><c><v>9</v></c></row> -->"
    assert read_first_sheet(_workbook(tmp_path / "b.xlsx", commented)) == expected
