"""CSV exports with a header, and reading them back with a declared schema.

Each export goes to a new folder and becomes the current one through a
numbered pointer file created exclusively, so an export replaces the
earlier one for readers without deleting anything, and a failed export
never leaves a half-written current version.

Text is written verbatim: leading and trailing blanks are kept, quotes are
doubled inside quoted fields, a NULL is an empty field and an empty string
is a quoted empty field.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import fs

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}
# On reading, an unquoted empty field is NULL and a quoted empty field is
# the empty string: the parser reports the two with different markers, so
# the NULL marker must be one that text never holds.
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000", "emptyValue": "", "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "mode": "PERMISSIVE", "encoding": "UTF-8",
}
_POINTERS = "_current"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with header to the new folder ``path``.

    ``single_file`` writes one file in the frame's order; use it only for
    bounded outputs such as reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written with a header back with ``schema``."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def publish_export(df: DataFrame, out_dir: str, name: str, single_file: bool = False) -> str:
    """Write export ``name`` under ``out_dir`` and make it the current one; returns its folder."""
    spark = df.sparkSession
    base = f"{out_dir.rstrip('/')}/{name}"
    folder = write_csv(df, f"{base}/{uuid.uuid4().hex}", single_file)
    while True:
        seq = max([int(n) for n in fs.list_names(spark, f"{base}/{_POINTERS}") if n.isdigit()] or [0]) + 1
        if fs.create_new(spark, f"{base}/{_POINTERS}/{seq:020d}", folder):
            return folder


def current_export(spark: SparkSession, out_dir: str, name: str) -> str:
    """Folder of the current export ``name`` under ``out_dir``."""
    base = f"{out_dir.rstrip('/')}/{name}"
    seqs = [n for n in fs.list_names(spark, f"{base}/{_POINTERS}") if n.isdigit()]
    if not seqs:
        raise FileNotFoundError(f"no export {name!r} under {out_dir}")
    return fs.read_text(spark, f"{base}/{_POINTERS}/{max(seqs)}")
