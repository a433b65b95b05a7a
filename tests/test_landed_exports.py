"""Exports as users have them, constant columns, raw values in quarantine, and streams over part files."""

from __future__ import annotations

import csv
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import table_dir
from tillroll.operators import cleaning
from tillroll.schemas import RAW_COLUMNS
from tillroll.session import fresh_dir
from tillroll.sources.landing import scan_exports, scan_landing_files
from tillroll.sources.xlsx import plain_number, read_first_sheet
from tillroll.streaming import lines as streams

LINE = {"InvoiceNo": "5001", "StockCode": "7", "Description": 'A "big", cup', "Quantity": "3",
        "InvoiceDate": "2023-05-04 10:00:00", "UnitPrice": "1.5", "CustomerID": "", "Country": "France"}


def _landing(spark) -> str:
    folder = fresh_dir(spark, "landing-test").removeprefix("file:")
    os.makedirs(folder)
    return folder


def test_csv_columns_are_found_by_name(spark):
    folder = _landing(spark)
    for name, columns in (("a.csv", list(LINE)), ("b.CSV", list(LINE)[::-1])):
        rows = [columns, [LINE[c] for c in columns], [{**LINE, "CustomerID": "12"}[c] for c in columns]]
        with open(os.path.join(folder, name), "w") as f:
            f.writelines(",".join('"' + v.replace('"', '""') + '"' for v in row) + "\n" for row in rows)
    out = scan_landing_files(spark, folder).orderBy("source_file", "row_seq").collect()
    assert [(r.CustomerID, r.Country, r.Quantity, r.Description) for r in out] == [
        (None, "France", 3, 'A "big", cup'), ("12", "France", 3, 'A "big", cup')] * 2


def test_workbook_with_shared_strings_and_no_line_numbers(spark):
    folder = _landing(spark)
    texts = [*LINE, *LINE.values()]
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = ["".join(f'<c r="{"ABCDEFGH"[i]}{row}" t="s"><v>{i + 8 * (row - 1)}</v></c>' for i in range(8)) for row in (1, 2)]
    with zipfile.ZipFile(os.path.join(folder, "a.xlsx"), "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="x" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {main}>" + "".join(f"<si><t>{t}</t></si>" for t in texts) + "</sst>")
        z.writestr("xl/worksheets/s.xml", f"<worksheet {main}><sheetData><row>{cells[0]}</row><row>{cells[1]}</row></sheetData></worksheet>")
    (row,) = scan_landing_files(spark, folder).collect()
    assert (row.InvoiceNo, row.CustomerID, row.Quantity, row.row_seq) == ("5001", None, 3, 1)


def _csv(folder: str, name: str, header: list[str], rows: list[dict]) -> None:
    with open(os.path.join(folder, name), "w", newline="") as f:
        csv.writer(f, quoting=csv.QUOTE_ALL).writerows([header, *([row.get(c, "") for c in header] for row in rows)])


def test_no_line_is_taken_for_a_header(spark):
    folder = _landing(spark)
    _csv(folder, "a.csv", list(LINE), [LINE, {**LINE, "InvoiceNo": "InvoiceNo", "StockCode": "StockCode"}, {}, LINE])
    lines = scan_exports(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.InvoiceNo) for r in lines] == [(1, "5001"), (2, "InvoiceNo"), (3, None), (4, "5001")]


def test_columns_beyond_many_others(spark):
    folder = _landing(spark)
    _csv(folder, "wide.csv", [*(f"other {i}" for i in range(600)), *LINE], [LINE])
    _csv(folder, "narrow.csv", [*LINE], [LINE])
    assert [(r.InvoiceNo, r.Country) for r in scan_exports(spark, folder).collect()] == [("5001", "France")] * 2


def test_lines_of_all_files_have_numbers_of_their_own(spark):
    folder = _landing(spark)
    _csv(folder, "a.csv", ["row_seq", *LINE], [{**LINE, "row_seq": str(i)} for i in range(4)])
    _csv(folder, "b.csv", [*LINE], [LINE] * 8)
    lines = scan_exports(spark, folder).orderBy("row_seq").collect()
    assert [(r.row_seq, r.source_file, r.line_no) for r in lines] == [
        *((i, "a.csv", i) for i in range(1, 5)), *((i + 4, "b.csv", i) for i in range(1, 9))]
    _csv(folder, "b.csv", ["row_seq", *LINE], [{**LINE, "row_seq": str(i)} for i in (9, 7)])
    assert {r.row_seq for r in scan_exports(spark, folder).collect()} == {0, 1, 2, 3, 7, 9}


def test_parts_of_one_file_are_numbered_through(spark):
    folder = _landing(spark)
    _csv(folder, "a.csv", [*LINE], [{**LINE, "InvoiceNo": str(i), "Description": 'a "b", c'} for i in range(1, 3001)])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        lines = scan_exports(spark, folder, multiline=False).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.line_no, r.InvoiceNo, r.Description) for r in lines) == [(i, str(i), 'a "b", c') for i in range(1, 3001)]


def test_csv_files_are_read_once(spark):
    folder = _landing(spark)
    _csv(folder, "a.csv", [*LINE], [LINE] * 30_000)
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem

    def bytes_read() -> int:
        return sum(s.getBytesRead() for s in files.getAllStatistics())

    before = bytes_read()
    assert scan_exports(spark, folder).count() == 30_000
    assert bytes_read() - before < 1.5 * os.path.getsize(os.path.join(folder, "a.csv"))


def test_numbered_lines_are_not_counted(spark):
    folder = _landing(spark)
    _csv(folder, "a.csv", ["row_seq", *LINE], [{**LINE, "row_seq": "7"}, {**LINE, "row_seq": "7"}, {"row_seq": "3"}])
    _csv(folder, "sub b.csv", [*LINE, "row_seq"], [{**LINE, "row_seq": "5.0"}])
    before = set(os.listdir(os.path.dirname(folder)))
    lines = scan_landing_files(spark, folder)
    assert len(set(os.listdir(os.path.dirname(folder))) - before) == 1  # the lines, and no table of counts
    assert sorted((r.row_seq, r.source_file, r.InvoiceNo) for r in lines.where("InvoiceNo IS NOT NULL").collect()) == [
        (5, "sub b.csv", "5001"), (7, "a.csv", "5001"), (7, "a.csv", "5001")]
    assert lines.count() == 4


@pytest.mark.parametrize("multiline", [True, False])
def test_odd_names_empty_files_and_blank_lines(spark, multiline):
    folder = _landing(spark)
    _csv(folder, "a b %20 é.csv", [*LINE], [LINE, {}])
    _csv(folder, "header only.csv", [*LINE], [])
    for name, text in (("empty.csv", ""), ("blank.csv", "\n\n"), ("short.csv", "\nInvoiceNo,StockCode\n\n5001\n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    lines = scan_exports(spark, folder, multiline=multiline).orderBy("row_seq").collect()
    assert [(r.row_seq, r.source_file, r.line_no, r.InvoiceNo, r.StockCode) for r in lines] == [
        (1, "a b %20 é.csv", 1, "5001", "7"), (2, "a b %20 é.csv", 2, None, None), (3, "short.csv", 1, "5001", None)]


def test_a_file_without_invoice_columns_is_an_error(spark):
    folder = _landing(spark)
    _csv(folder, "a.csv", ["InvoiceNo", "Other"], [LINE])
    with pytest.raises(ValueError, match="no header with invoice columns in .*a.csv"):
        scan_exports(spark, folder)


def test_number_cells_and_left_out_rows(tmp_path):
    assert [plain_number(v) for v in ("17850", "17850.0", "1.785E4", "0.1", "1E-3", "1.25E+1")] == [
        "17850", "17850", "17850", "0.1", "0.001", "12.5"]
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(tmp_path / "a.xlsx", "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="x" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", f'<worksheet {main}><sheetData>' + "".join(
            f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>' for r in (2, 3, 6)) + "</sheetData></worksheet>")
    assert read_first_sheet((tmp_path / "a.xlsx").read_bytes()) == (["2"], [["3"], [], [], ["6"]])


@pytest.mark.parametrize("price", [0.1, 0.7, 1.1, 2.55])
@pytest.mark.parametrize("parts", [1, 7])
def test_constant_prices_keep_no_line(spark, price, parts):
    rows = [(i, "5", "7", "x", i + 1, "2023-05-04 10:00:00", price, "1", "France") for i in range(10)]
    raw = spark.createDataFrame(rows, ["row_seq", *RAW_COLUMNS]).repartition(parts)
    assert cleaning.clean_lines(cleaning.typed_lines(raw)).count() == 0


def test_quarantine_keeps_landed_values(spark):
    rows = [(1, None, "7", "x", 1, "TBC", 1.0, "1", "France")]
    raw = spark.createDataFrame(rows, "row_seq long, InvoiceNo string, StockCode string, Description string, Quantity int, "
                                "InvoiceDate string, UnitPrice double, CustomerID string, Country string")
    for out in (cleaning.quarantine_lines(cleaning.typed_lines(raw, keep_landed=True)), streams.rejected_line_stream(raw)):
        (row,) = out.collect()
        assert (row.InvoiceDate, row.reason) == ("TBC", "missing_invoice")


def test_streams_read_a_table_of_part_files(spark):
    folder = fresh_dir(spark, "parts")
    lines = spark.read.parquet(f"{table_dir('sf0.001')}/invoice_lines.parquet")
    lines.repartition(3).write.parquet(f"{folder}/invoice_lines.parquet")
    typed = cleaning.typed_lines(lines)
    expected = typed.where(cleaning.line_rejection(typed).isNull()).count()
    assert streams.stream_clean_lines_from_folder(spark, folder).count() == expected > 0
    assert streams.stream_daily_sales_from_folder(spark, folder).agg(F.sum("num_invoices")).first()[0] > 0


def test_another_checkpoint_is_an_error(spark):
    base = fresh_dir(spark, "stream-test")
    raw = streams.raw_line_stream(spark, f"{table_dir('sf0.001')}/invoice_lines*.parquet")
    streams.start_daily_sales(raw, f"{base}/daily", f"{base}/first")[0].awaitTermination()
    with pytest.raises(Exception, match="another checkpoint"):
        streams.start_daily_sales(raw, f"{base}/daily", f"{base}/second")[0].awaitTermination()


@pytest.mark.parametrize("customers", [5, 12, 1000])
def test_approximate_scores_of_few_customers(spark, customers):
    import datetime as dt

    from tillroll.operators import rfm
    rows = [(str(i), dt.date(2023, 1, 1) + dt.timedelta(days=i * 7 % 330), 1 + i * i % 97, float(i * 31 % 1009 + 1))
            for i in range(customers)]
    table = spark.createDataFrame(rows, "customer_id string, last_purchase_date date, total_purchases int, total_spent double")
    table = table.withColumn("total_spent", F.col("total_spent").cast("decimal(18,2)"))
    exact, near = ({r.customer_id: r[1:4] for r in rfm.rfm_segments(table, "2024-01-01", method=m).collect()}
                   for m in ("exact", "approx"))
    differ = [i for i in exact if exact[i] != near[i]]
    assert len(differ) <= 0.02 * customers
    assert all(abs(a - b) <= 1 for i in differ for a, b in zip(exact[i], near[i]))
