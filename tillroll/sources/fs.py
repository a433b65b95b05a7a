"""Small file operations through Hadoop's FileSystem API.

They work for any path the cluster can reach (local, HDFS, object stores),
so commit markers and pointers are written where the data lives. Only tiny
metadata files go through here; data is always written by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from tillroll import parallel


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False if it already exists (never overwrites)."""
    fs, p = _fs_and_path(spark, path)
    try:
        out = fs.create(p, False)
    except Exception as exc:  # the file appeared first: another writer won
        if fs.exists(p):
            return False
        raise exc
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_lines(spark: SparkSession, urls: Iterable[str]) -> dict[str, str | None]:
    """The first line of each text file that isn't empty; '' if all are, None without a line.

    ``urls`` name the files as ``DataFrame.inputFiles`` does. Only the start of each file is read.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    new_path, new_uri = jvm.org.apache.hadoop.fs.Path, jvm.java.net.URI
    new_reader, new_decoder = jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader

    def first_line(url: str) -> str | None:
        path = new_path(new_uri(url))
        reader = new_reader(new_decoder(path.getFileSystem(conf).open(path), "UTF-8"))
        try:
            line = first = reader.readLine()
            while line == "":
                line = reader.readLine()
            return first if line is None else line
        finally:
            reader.close()

    return parallel.run_all({url: partial(first_line, url) for url in urls})


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (with its scheme)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    fs, p = _fs_and_path(spark, path)
    return fs.getContentSummary(p).getLength()
