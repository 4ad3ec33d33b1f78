"""The shared text tables and small helpers for the text jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.session import run_dir, ship_package


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder under the cluster's shared
    one and read it back: it is computed once and outlives lost executors."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def map_rows(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[tuple]], schema: str,
             batch: int = 2000, keep: str | None = None) -> DataFrame:
    """Apply a generator to the rows of each partition.

    ``rows`` gets an iterator of dicts and yields tuples for ``schema``; tuples
    are sent back in batches of ``batch``, texts are read one batch at a time.
    ``keep`` names what earlier tasks left in ``KEPT`` for this one.
    """
    spark = df.sparkSession
    ship_package(spark)
    out = to_arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory(keep)

        def each() -> Iterator[dict]:
            for b in batches:
                for at in range(0, b.num_rows, 256):
                    yield from b.slice(at, 256).to_pylist()

        held: list[tuple] = []
        for row in rows(each()):
            held.append(row)
            if len(held) == batch:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), out.types)], schema=out)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), out.types)], schema=out)

    return df.mapInArrow(run, schema)


#: What tasks leave in their worker for later tasks of the same job, by name.
KEPT: dict[str, object] = {}


def release_memory(keep: str | None = None) -> None:
    """Give back what a worker holds of earlier tasks: workers are used again,
    and the next task may need the memory elsewhere. That is what Arrow keeps of
    the batches dealt with, and all that is ``KEPT`` under other names than ``keep``."""
    for name in [name for name in KEPT if name != keep]:
        del KEPT[name]
    pa.default_memory_pool().release_unused()


def to_arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def row_key(docs: DataFrame):
    """A key for each row of ``docs``, made of its doc_id and text: rows that
    share an id, or have none, are told apart by their texts."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def hashed_share(rows: DataFrame, key, limit: int) -> DataFrame:
    """All of ``rows``, or, if there are more than ``limit``, about that many:
    those whose ``key`` hashes low. Which ones doesn't depend on their order."""
    n = rows.count()
    if n <= limit:
        return rows
    steps = 1 << 40
    return rows.where(F.pmod(F.xxhash64(key), F.lit(steps)) < int(0.95 * limit / n * steps)).limit(limit)


def labelled_sample(labels: DataFrame, column: str, keep, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents as (doc_id, label) among the rows
    where ``keep`` holds; NULL labels are left out. The bound makes the result
    safe to broadcast."""
    known = labels.where(keep & F.col(column).isNotNull() & F.col("doc_id").isNotNull())
    return hashed_share(known.groupBy("doc_id").agg(F.max(column).cast("int").alias("label")), F.col("doc_id"), limit)


def fold_of(doc_id, folds: int):
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds
