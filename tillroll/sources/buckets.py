"""Warehouse tables kept in hash buckets of their key, so that a change rewrites few of their rows.

Each bucket is one folder, or several, named ``bucket=<number>-of-<buckets>``.
A change writes the buckets anew that hold a key it replaces. Buckets that only
get new keys keep their folders and get one more, so a batch of new orders
costs as much as its own rows, however long the history is. The number of
buckets follows the size of the table: it starts at one, and when the buckets
have grown to twice their intended size, the next change writes the whole table
in more of them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import conform
from tillroll.sources import fs
from tillroll.sources.warehouse import Warehouse

BUCKET_BYTES = 512 * 2**20
MEASURED_BUCKETS = 16  # hashing makes buckets alike, so a few tell the size of all
_FOLDER = re.compile(r"/bucket=(\d+)-of-(\d+)$")


class BucketedTable:
    """Table ``name`` as of version ``base``, in buckets of the column ``key``."""

    def __init__(self, warehouse: Warehouse, name: str, key: str, base: int):
        self.warehouse, self.name, self.key = warehouse, name, key
        self.schema = warehouse.schemas[name][0]
        self.paths = warehouse.snapshot(base).get(name, [])
        places = [_FOLDER.search(path) for path in self.paths]
        # A table taken over from elsewhere, or written whole, has no buckets yet.
        self.buckets = int(places[0][2]) if places and all(places) else 0
        self.folders: dict[int, list[str]] = {}
        for path, place in zip(self.paths, places):
            if self.buckets:
                self.folders.setdefault(int(place[1]), []).append(path)

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """All stored rows with one of ``keys`` (one column of any name), among others of the same buckets."""
        return self.warehouse.read(self.name, self._paths(self._buckets_of(keys)) if self.buckets > 1 else self.paths)

    def change(self, keys: DataFrame | None = None) -> "BucketChange":
        """Begin a change that replaces the rows of ``keys`` (one column of any name), or else all rows."""
        buckets = self._buckets_needed()
        if keys is None or buckets == 1 or buckets != self.buckets:
            return BucketChange(self, buckets, self.paths)
        keys = keys.toDF(self.key)
        replaced = self._buckets_of(self.rows_near(keys).select(self.key).join(keys, self.key, "left_semi"))
        return BucketChange(self, buckets, self._paths(replaced))

    def bucket_of(self, key: Column, buckets: int) -> Column:
        return F.pmod(F.xxhash64(key.cast(self.schema[self.key].dataType)), F.lit(buckets))

    def _buckets_of(self, keys: DataFrame) -> set[int]:
        """The buckets that ``keys`` fall in; no more numbers reach the driver than the table has buckets."""
        return {r[0] for r in keys.select(self.bucket_of(F.col(keys.columns[0]), self.buckets)).distinct().collect()}

    def _paths(self, buckets: set[int]) -> list[str]:
        return [path for bucket in sorted(buckets) for path in self.folders.get(bucket, [])]

    def _buckets_needed(self) -> int:
        measured = min(self.buckets, MEASURED_BUCKETS)
        paths = self._paths(set(range(measured))) if self.buckets else self.paths
        size = sum(fs.size(self.warehouse.spark, path) for path in paths) * (self.buckets / measured if measured else 1)
        if self.buckets and size <= 2 * self.buckets * BUCKET_BYTES:
            return self.buckets
        return 1 << (int(size) // BUCKET_BYTES).bit_length()


class BucketChange:
    """The stored ``rows`` that a change writes anew, and the folders that are ``kept`` beside them."""

    def __init__(self, table: BucketedTable, buckets: int, rewritten: list[str]):
        self.table, self.buckets = table, buckets
        self.rows = table.warehouse.read(table.name, rewritten)
        self.kept = [path for path in table.paths if path not in set(rewritten)]

    def stage(self, rows: DataFrame) -> list[str]:
        """Write ``rows``, which replace ``self.rows`` and bring new keys; return the new folders, not yet published.

        All rows with a key of the change are in these folders.
        """
        table = self.table
        out = f"{table.warehouse.root}/data/{table.name}/{uuid.uuid4().hex}"
        number = table.bucket_of(F.col(table.key), self.buckets).cast("string")
        placed = conform(rows, table.schema).withColumn("bucket", F.concat(number, F.lit(f"-of-{self.buckets}")))
        if self.buckets > 1:  # few files per bucket; adaptive execution still splits one that holds a hot key
            placed = placed.hint("rebalance", "bucket")
        placed.write.partitionBy("bucket").parquet(out)
        return [f"{out}/{name}" for name in fs.list_names(table.warehouse.spark, out) if name.startswith("bucket=")]
