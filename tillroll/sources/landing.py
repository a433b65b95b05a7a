"""Reading landed export files (CSV and workbooks) into typed raw lines.

Every file under a landing folder whose name ends in .csv or .xlsx (any
letter case) is read as text and cast to the raw line types. A value that does
not fit its type becomes NULL and the row stays; an empty field is NULL.
``source_file`` is the file's path relative to the landing folder.

The first record of a file is its header. Columns are found by the names there,
in any order and among any number of others. ``line_no`` is a line's place below
the header of its file, and ``row_seq`` its place among the lines of all files:
as numbered by the exports if every line has a number, else by file and line.

Files are decoded once, into a table in the shared folder. Fields may hold line
breaks, so a CSV file is parsed by one task unless ``multiline=False`` says that
none does: Spark then splits large files over many tasks. Workbooks are zip
archives, and each is decoded by one task.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.functions.dates import parse_invoice_date
from tillroll.functions.money import RAW_PRICE
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources import fs
from tillroll.sources import xlsx
from tillroll.sources.csv_files import READ_OPTIONS
from tillroll.sources.staging import stage_table

# The workbook decoder runs in Python workers. Pickling this module and the
# decoder by value ships their code with each task, so workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

FILE_COLUMNS = ("row_seq",) + RAW_COLUMNS
# A line's file, the first byte of the part of it that one task reads, its place among the lines of that part
# (rising by one, from any number), and its texts.
TEXT_SCHEMA = StructType([StructField("path", StringType()), StructField("block", LongType()), StructField("place", LongType()),
                          *[StructField(c, StringType()) for c in FILE_COLUMNS]])
CSV_GLOB = "*.[cC][sS][vV]"
ROWS_AT_ONCE = 10_000
XLSX_GLOB = "*.[xX][lL][sS][xX]"


def _relative(path_col: Column, root: str, spark: SparkSession) -> Column:
    root_path = unquote(urlparse(fs.qualify(spark, root)).path).rstrip("/")
    return F.regexp_extract(F.url_decode(path_col), re.escape(root_path) + "/(.*)$", 1)


def _whole_number(text: Column) -> Column:
    """Text of a whole number ('12', '12.0', '1.2E1') as int; NULL if not whole or out of range."""
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast("int"))


def typed_from_text(text: DataFrame) -> DataFrame:
    """Cast text columns of landed lines to the raw line types; other columns stay."""
    return text.withColumns({
        "Quantity": _whole_number(F.col("Quantity")), "InvoiceDate": parse_invoice_date(F.col("InvoiceDate")),
        "UnitPrice": F.col("UnitPrice").try_cast(RAW_PRICE)})


def _column_names(path: str, line: str | None) -> list[str] | None:
    """The column names in ``line``, the first of the CSV file ``path`` that isn't empty; None without a line."""
    if line is None:
        return None
    if line.count('"') % 2:
        raise ValueError(f"the header of {path} has a line break inside a name")
    names = next(csv.reader([line.removeprefix("\ufeff")]))
    if line and not {"InvoiceNo", "StockCode"} <= set(names):
        raise ValueError(f"no header with invoice columns in {path}")
    return names


def _csv_lines(spark: SparkSession, folder: str, multiline: bool) -> DataFrame | None:
    """The lines of every CSV file as in ``TEXT_SCHEMA``; None without a line."""
    headers: dict[str, list[str] | None] = {}
    while True:
        fields = [f"_c{i}" for i in range(max([1, *(len(names or []) for names in headers.values())]))]
        options = READ_OPTIONS | {"multiLine": str(multiline).lower(), "recursiveFileLookup": "true",
                                  "pathGlobFilter": CSV_GLOB, "maxColumns": str(len(fields) + 1)}
        records = spark.read.options(**options).schema(", ".join(f"{f} string" for f in fields)).csv(folder)
        # The scan lists the folder anew, so that files may have landed since their headers were read.
        unread = set(records.inputFiles()) - set(headers)
        if not unread:
            break
        headers |= {path: _column_names(path, line) for path, line in fs.first_lines(spark, unread).items()}
    # Where the header of each file has each column; NULL: nowhere.
    places = [(path, [names.index(c) if c in names else None for c in FILE_COLUMNS])
              for path, names in headers.items() if names is not None]
    if not places:
        return None
    places = F.broadcast(spark.createDataFrame(places, "file string, places array<int>"))
    records = records.select(F.array(*fields).alias("fields"), F.input_file_name().alias("path"),
                             F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    found = F.when(F.col("file").isNull(), F.raise_error(F.concat(F.lit("no header was read of "), "path"))).otherwise(F.col("places"))
    return records.join(places, F.col("path") == F.col("file"), "left").withColumn("places", found).select(
        "path", "block", "place", *[F.get("fields", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(FILE_COLUMNS)])


def _decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            rows = xlsx.first_sheet_rows(content.as_py(), frozenset({"InvoiceDate"}))
            header = next(rows, [])
            width, line_no = len(header), 0
            while block := list(islice(rows, ROWS_AT_ONCE)):
                columns = list(zip(*[(row + [None] * (width - len(row)))[:width] for row in block]))
                texts = [pa.array(columns[header.index(c)], pa.string()) if c in header else pa.nulls(len(block), pa.string())
                         for c in FILE_COLUMNS]
                numbers = pa.array(range(line_no + 1, line_no + len(block) + 1), pa.int64())
                line_no += len(block)
                yield pa.RecordBatch.from_arrays([pa.repeat(path, len(block)).cast(pa.string()),
                                                  pa.repeat(pa.scalar(0, pa.int64()), len(block)), numbers, *texts],
                                                 names=TEXT_SCHEMA.names)


def _workbook_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines in the first sheet of every workbook as in ``TEXT_SCHEMA``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", XLSX_GLOB)
             .load(folder).select(F.input_file_name().alias("path"), "content"))
    return files.mapInArrow(_decode_workbooks, TEXT_SCHEMA)


def _with_positions(lines: DataFrame, folder: str, exported_numbers: bool) -> DataFrame:
    """``lines`` with ``source_file``, ``line_no`` and, without ``exported_numbers``, ``row_seq`` by file and line."""
    # One row per file and part of it; written, so that its size is known and the lines need no shuffle to meet it.
    name = _relative(F.col("path"), folder, lines.sparkSession)
    in_file, in_all = Window.partitionBy("path").orderBy("block"), Window.orderBy("source_file", "path", "block")
    parts = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = stage_table(parts.withColumn("source_file", name).select(
        "path", "block", "source_file", *[(F.sum("n").over(earlier) - F.col("n") - F.col("first") + 1).alias(shift)
                                          for shift, earlier in (("in_file", in_file), ("in_all", in_all))]).coalesce(1), "file-parts")
    row_seq = F.col("row_seq") if exported_numbers else F.col("place") + F.col("in_all")
    return lines.join(parts, ["path", "block"]).withColumns({"line_no": F.col("place") + F.col("in_file"), "row_seq": row_seq})


def scan_exports(spark: SparkSession, folder: str, kinds: tuple[str, ...] = ("csv", "xlsx"),
                 multiline: bool = True, line_numbers: bool = True) -> DataFrame:
    """Typed lines of every export under ``folder`` with ``row_seq``, ``source_file`` and ``line_no``.

    ``multiline=False`` reads CSV files in parallel parts. It is right only if no
    field holds a line break; quotes and commas inside fields are fine. Without
    ``line_numbers`` there is no ``line_no``, and lines that the exports number
    needn't be counted.
    """
    read = {"csv": lambda: _csv_lines(spark, folder, multiline), "xlsx": lambda: _workbook_lines(spark, folder)}
    parts = [part for kind in kinds if _has_files(spark, folder, f".{kind}") and (part := read[kind]()) is not None]
    if not parts:
        raise FileNotFoundError(f"no {' or '.join(f'.{k}' for k in kinds)} export files under {folder}")
    landed = typed_from_text(reduce(DataFrame.unionByName, parts).select(
        "path", "block", "place", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in FILE_COLUMNS]))
    landed = landed.withColumn("row_seq", F.col("row_seq").try_cast("decimal(20,0)").cast("long"))
    seen = Observation()
    lines = stage_table(landed.observe(seen, F.count_if(F.col("row_seq").isNull()).alias("unnumbered")), "landed-lines")
    numbered = seen.get["unnumbered"] == 0
    if numbered and not line_numbers:
        files = spark.createDataFrame([(path,) for path in landed.inputFiles()], "path string")
        lines = lines.join(F.broadcast(files.withColumn("source_file", _relative(F.col("path"), folder, spark))), "path", "left")
    else:
        lines = _with_positions(lines, folder, numbered)
    return lines.select("row_seq", "source_file", *["line_no"] * line_numbers, *RAW_COLUMNS)


def scan_csv(spark: SparkSession, folder: str, multiline: bool = True) -> DataFrame:
    """Typed lines of every CSV export under ``folder`` (see ``scan_exports``)."""
    return scan_exports(spark, folder, ("csv",), multiline, line_numbers=False)


def scan_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of the first sheet of every workbook export under ``folder``."""
    return scan_exports(spark, folder, ("xlsx",), line_numbers=False)


def scan_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of every .csv and .xlsx export under ``folder``; error if there is none."""
    return scan_exports(spark, folder, line_numbers=False)


def _has_files(spark: SparkSession, folder: str, suffix: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not filesystem.exists(path):
        return False
    it = filesystem.listFiles(path, True)
    while it.hasNext():
        if it.next().getPath().getName().lower().endswith(suffix):
            return True
    return False
