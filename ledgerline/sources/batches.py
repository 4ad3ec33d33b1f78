"""Tables that a stream adds to, one micro-batch at a time.

Each batch writes its own partial result (counts, latest values, distinct
rows) under its batch id, so it costs what the batch holds, whatever the size
of the table, and a replayed batch replaces only itself. Readers combine the
partial results. Every so many batches the earlier ones are merged into one,
which becomes visible at once; the batches it covers are then skipped.

A table belongs to one stream checkpoint, whose batch ids it uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import fs, store

MERGE_EVERY = 100


class BatchTable:
    """Partial results with the columns of ``schema`` under ``path``.

    ``combine`` merges the partial results of several batches into rows of the
    same columns; applying it again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame],
                 merge_every: int = MERGE_EVERY):
        self.spark, self.schema, self.combine, self.merge_every = spark, schema, combine, merge_every
        self._batches, self._merged = f"{path.rstrip('/')}/batches", f"{path.rstrip('/')}/merged"
        self._columns = spark.createDataFrame([], schema).columns
        self._written: set[int] = set()

    def write(self, partial: DataFrame, batch_id: int) -> None:
        """Store a batch's partial result, replacing that of an earlier attempt."""
        if batch_id and batch_id % self.merge_every == 0:
            self.merge(batch_id - 1)
        store.overwrite_partitions(partial.select(*self._columns, F.lit(batch_id).cast("long").alias("batch_id")),
                                   self._batches, ["batch_id"])
        self._written.add(batch_id)

    def merge(self, last: int) -> None:
        """Merge all batches up to ``last``, which must be complete.

        Of the batches merged the time before, those that this object wrote are
        removed; newer ones stay for readers that still hold them.
        """
        merged, done = self._state()
        rows = merged.unionByName(self._since(done).where(F.col("batch_id") <= last).select(*self._columns))
        store.replace_table(self.combine(rows).select(*self._columns, F.lit(last).cast("long").alias("merged_to")),
                            self._merged)
        store.prune_own_versions(self._merged)
        for batch_id in sorted(b for b in self._written if done is not None and b <= done):
            fs.delete_tree(f"{self._batches}/batch_id={batch_id}")
            self._written.discard(batch_id)

    def read(self) -> DataFrame:
        """The combined result of all batches so far."""
        merged, done = self._state()
        return self.combine(merged.unionByName(self._since(done).select(*self._columns)))

    def _state(self) -> tuple[DataFrame, int | None]:
        merged = store.read_current(self.spark, self._merged, f"{self.schema}, merged_to long")
        return merged.select(*self._columns), merged.agg(F.max("merged_to")).first()[0]

    def _since(self, done: int | None) -> DataFrame:
        batches = store.read_partitioned(self.spark, self._batches, f"{self.schema}, batch_id long")
        return batches if done is None else batches.where(F.col("batch_id") > done)
