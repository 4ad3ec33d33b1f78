"""Files taken in from a folder as they land, every version once.

Spark's file source knows a file by its path alone, so it misses one that is
overwritten in place. Here the folder's listing is compared with the versions
noticed before, by modification time and length, and each new version is
noted in a table. The stream reads those notices: its checkpoint says which
versions are taken in, and a stop at any point loses and repeats none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.catalog import NAME_TEXT
from ledgerline.sources import fs, store
from ledgerline.sources.files import fetch_files
from ledgerline.streaming.common import run_until_drained

NOTICE_SCHEMA = "path string, version int, modified_at timestamp, size_bytes long"
VERSION_SCHEMA = "path string, version int, size_bytes long, sha256 string, content binary"


def note_versions(spark: SparkSession, root: str, folder: str, notices: str, text: str = NAME_TEXT) -> None:
    """Add a notice for each new version of the files directly in
    ``root/folder`` whose name holds ``text`` and starts with neither '_' nor '.'."""
    listed = [(f"{folder}/{name}", dt.datetime.fromtimestamp(modified / 1000, dt.timezone.utc), length)
              for name, modified, length in fs.list_files(f"{root.rstrip('/')}/{folder}")
              if text in name and name[0] not in "_."]
    seen = store.read_partitioned(spark, notices, NOTICE_SCHEMA).groupBy("path").agg(
        F.max(F.struct("version", "modified_at", "size_bytes")).alias("last"))
    found = spark.createDataFrame(listed, "path string, modified_at timestamp, size_bytes long").join(seen, "path", "left")
    same = (F.col("last.modified_at") == F.col("modified_at")) & (F.col("last.size_bytes") == F.col("size_bytes"))
    fresh = found.where(~F.coalesce(same, F.lit(False))).select(
        "path", (F.coalesce("last.version", F.lit(0)) + 1).cast("int").alias("version"), "modified_at", "size_bytes").persist()
    try:
        if not fresh.isEmpty():
            fresh.write.mode("append").parquet(notices)
    finally:
        fresh.unpersist()


def take_versions(batch: DataFrame, batch_id: int, root: str, out_dir: str) -> None:
    """Store the bytes of the versions noted in a batch under its id. Of a file
    noted twice before it was read, the bytes are those of the later version."""
    latest = batch.groupBy("path").agg(F.max("version").alias("version"))
    found = fetch_files(latest, root, keep={"version": "int"}).where("content IS NOT NULL")
    store.overwrite_partitions(found.select(
        "path", "version", F.length("content").cast("long").alias("size_bytes"), F.sha2("content", 256).alias("sha256"),
        "content", F.lit(batch_id).cast("long").alias("batch_id")), f"{out_dir}/versions", ["batch_id"])


def read_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every version taken in so far, with its bytes."""
    return store.read_partitioned(spark, f"{out_dir}/versions", f"{VERSION_SCHEMA}, batch_id long").drop("batch_id")


def run_inbound_files(spark: SparkSession, root: str, folder: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Take in all versions that have landed in ``root/folder`` since the last
    run, and return all taken in so far: path (relative to ``root``), version
    (from 1), size_bytes, sha256 and content."""
    note_versions(spark, root, folder, f"{out_dir}/notices")
    if store.folder_has_data(f"{out_dir}/notices"):
        stream = spark.readStream.schema(NOTICE_SCHEMA).parquet(f"{out_dir}/notices")
        run_until_drained(stream.writeStream.foreachBatch(lambda batch, n: take_versions(batch, n, root, out_dir)), checkpoint)
    return read_versions(spark, out_dir)
