"""Tables about files, in which everything known of a file changes at once.

Each load writes its rows to folders of its own, then replaces a small index
that names, for each file, the load to read. Readers join to the index, so they
see a file's old rows or its new ones, never a mix or a gap, and a load that
fails half-way changes nothing. A load costs its own rows and one index row
for each file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import fs, store

INDEX_SCHEMA = "file string, modified_at timestamp, load string"


class FileTables:
    """Tables under ``path`` whose rows have a ``file`` column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._loads: list[str] = []

    def index(self) -> DataFrame:
        """The files staged: file, modified_at and load."""
        return store.read_current(self.spark, f"{self.path}/index", INDEX_SCHEMA)

    def replace(self, tables: dict[str, DataFrame], files: DataFrame | None = None) -> None:
        """Replace all rows of ``files`` (file, modified_at) by those of ``tables``.

        A file without rows loses its old ones. Without ``files``, those that
        occur in the first table are replaced.
        """
        load = uuid.uuid4().hex
        for name, rows in tables.items():
            rows.write.parquet(f"{self.path}/{name}/load={load}")
        if files is None:
            first = self.spark.read.parquet(f"{self.path}/{next(iter(tables))}/load={load}")
            files = first.select("file", F.lit(None).cast("timestamp").alias("modified_at")).distinct()
        store.upsert_table(self.spark, f"{self.path}/index",
                           files.select("file", "modified_at", F.lit(load).alias("load")), ["file"])
        store.prune_own_versions(f"{self.path}/index")
        self._loads.append(load)
        self._remove_unused(list(tables))

    def _remove_unused(self, names: list[str]) -> None:
        """Remove loads that this object wrote and no file uses any more, but
        for the newest few, which readers may still hold."""
        old = self._loads[:-3]
        if not old:
            return
        used = {r.load for r in self.index().where(F.col("load").isin(old)).select("load").distinct().collect()}
        for load in set(old) - used:
            for name in names:
                fs.delete_tree(f"{self.path}/{name}/load={load}")
            self._loads.remove(load)

    def read(self, name: str, schema: str) -> DataFrame:
        """The current rows of the table ``name``; empty before the first load.
        Only the folders of loads that a file still uses are read."""
        rows = store.read_partitioned(self.spark, f"{self.path}/{name}", f"{schema}, load string")
        index = self.index().select("file", "load")
        used = [row.load for row in index.select("load").distinct().collect()]
        return rows.where(F.col("load").isin(used)).join(index, ["file", "load"], "left_semi").drop("load")
