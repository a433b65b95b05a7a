"""The warehouse: versioned Parquet tables switched together by commits.

Parquet has no transactions, so a load writes every changed table to a new
folder first and then publishes them all at once by creating the next
numbered commit file, which names the folder(s) of every table. Readers
always open the latest commit, so they see the old or the new warehouse and
never a mix; a load stopped before its commit leaves only unreferenced
folders behind, and rerunning it starts from the last commit. Commit files
are created only if absent, so on a file system with atomic exclusive
create (HDFS) only one of two concurrent writers can publish a given
version; elsewhere, keep one writer per warehouse. Nothing is ever
overwritten or deleted; ``unused_folders`` lists what may go.

A commit names all folders of a table, so a change may write some of them anew
and keep the others where they are (see ``tillroll.sources.buckets``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import WAREHOUSE, conform
from tillroll.sources import fs

TABLES = tuple(WAREHOUSE)
_COMMITS = "_commits"


class CommitConflict(RuntimeError):
    """Another writer published the same warehouse version first."""


class Warehouse:
    """Versioned warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None):
        self.spark = spark
        self.root = fs.qualify(spark, root.rstrip("/"))
        self.schemas = schemas or WAREHOUSE
        self.after_commit: list[Callable[[set[str]], None]] = []  # called with the names of the changed tables

    # Reading.
    def versions(self) -> list[int]:
        names = fs.list_names(self.spark, f"{self.root}/{_COMMITS}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def snapshot(self, version: int | None = None) -> dict[str, list[str]]:
        """Table name -> list of Parquet locations, as of ``version`` (default: latest)."""
        v = self.version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no warehouse at {self.root}")
        return self._commit(v)["tables"]

    def meta(self, version: int | None = None) -> dict:
        """Free-form metadata stored with a commit (e.g. the last applied stream batch)."""
        v = self.version() if version is None else version
        return {} if v is None else self._commit(v).get("meta", {})

    def _commit(self, v: int) -> dict:
        return json.loads(fs.read_text(self.spark, self._commit_path(v)))

    def table(self, name: str, version: int | None = None) -> DataFrame:
        return self.read(name, self.snapshot(version).get(name, []))

    def read(self, name: str, paths: list[str]) -> DataFrame:
        """Rows of table ``name`` that stand in ``paths``."""
        schema = self.schemas[name][0]
        parts = [conform(part, schema) for part in self._parts(paths)]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def _parts(self, paths: list[str]) -> list[DataFrame]:
        """Files written here and files taken over from elsewhere, whose column types may differ."""
        own = [p for p in paths if p.startswith(f"{self.root}/")]
        return [self.spark.read.parquet(*part) for part in (own, [p for p in paths if p not in set(own)]) if part]

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        v = self.version() if version is None else version
        return {name: self.table(name, v) for name in self.schemas}

    # Writing.
    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` (conformed to the table's schema) to a new folder; not yet visible."""
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        conform(df, self.schemas[name][0]).write.parquet(path)
        return path

    def commit(self, changes: dict[str, list[str]], base: int | None, note: str = "",
               meta: dict | None = None, notify: bool = True) -> int:
        """Publish ``changes`` on top of version ``base`` as version ``base + 1``.

        Without ``notify``, the caller calls ``notify`` itself once it has
        recorded that the data is published.
        """
        tables = dict(self.snapshot(base)) if base is not None else {t: [] for t in self.schemas}
        tables.update(changes)
        new = 0 if base is None else base + 1
        body = json.dumps({"version": new, "parent": base, "note": note, "tables": tables,
                           "meta": meta or {}}, indent=1)
        if not fs.create_new(self.spark, self._commit_path(new), body):
            raise CommitConflict(f"warehouse version {new} at {self.root} was published by another writer")
        if notify:
            self.notify(set(changes))
        return new

    def notify(self, changed: set[str]) -> None:
        """Tell all listeners which tables a commit has changed."""
        for listener in self.after_commit:
            listener(changed)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """Data folders that none of the last ``keep_versions`` versions reads.

        They can be deleted while no load is running; a running load's new
        folders are listed too, as no version names them yet.
        """
        if keep_versions < 1:
            raise ValueError("keep_versions must be at least 1")
        used = {path for v in self.versions()[-keep_versions:] for paths in self.snapshot(v).values() for path in paths}
        depth = self.root.count("/") + 4  # root/data/table/folder
        used_folders = {"/".join(path.split("/")[:depth]) for path in used}
        folders = [f"{self.root}/data/{name}/{folder}" for name in self.schemas
                   for folder in fs.list_names(self.spark, f"{self.root}/data/{name}")]
        return sorted(set(folders) - used_folders)

    def _commit_path(self, v: int) -> str:
        return f"{self.root}/{_COMMITS}/{v:020d}.json"

    @classmethod
    def open_or_create(cls, spark: SparkSession, root: str, initial: dict[str, list[str]] | None = None,
                       schemas: dict | None = None) -> "Warehouse":
        """Open the warehouse at ``root``; create version 0 from ``initial`` locations if none.

        Tables missing from ``initial`` start empty. The initial locations are
        only read, never written; their files must hold all columns, so none
        may be partitioned by folder.
        """
        wh = cls(spark, root, schemas)
        if wh.version() is None:
            tables = {t: [] for t in wh.schemas}
            tables.update({k: [fs.qualify(spark, p) for p in v] for k, v in (initial or {}).items()})
            try:
                wh.commit(tables, None, "create")
            except CommitConflict:
                pass
        return wh


def from_table_folder(spark: SparkSession, root: str, folder: str) -> Warehouse:
    """A warehouse at ``root`` whose first version is the stored_* tables of ``folder``."""
    from tillroll.sources.tables import STORED_FILES
    initial = {}
    for name, stem in STORED_FILES.items():
        path = f"{folder.rstrip('/')}/{stem}.parquet"
        if fs.exists(spark, path):
            initial[name] = [path]
    return Warehouse.open_or_create(spark, root, initial)
