"""Incremental workbook ingest driven by a stream of catalog file versions.

Each micro-batch reads and stages only the files that are new or changed. Their
rows, column-count status, header audit and version change together (see
``ledgerline.sources.by_file``), at a cost that follows the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.workbooks import (
    STAGING_COLUMNS, STAGING_SCHEMA, file_column_status, header_audit_rows, ingest_rows, rows_of_files, selected_files)
from ledgerline.sources.by_file import FileTables
from ledgerline.streaming.common import FILES_PER_BATCH, read_landing, run_until_drained


def newer_versions(batch: DataFrame, staged: DataFrame) -> DataFrame:
    """Qualifying files of the batch whose newest version in the batch is
    not yet staged: never seen, or modified after the staged version."""
    latest = selected_files(batch).groupBy("file").agg(
        F.max_by(F.struct("name", "item", "modified_at"), "modified_at").alias("v")).select(
        "file", "v.name", "v.item", "v.modified_at")
    seen = staged.select("file", F.col("modified_at").alias("staged_at"))
    fresh = latest.join(seen, "file", "left")
    newer = F.col("staged_at").isNull() | (F.col("modified_at") > F.col("staged_at"))
    return fresh.where(newer).drop("staged_at")


def from_table(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Read the sheet rows of files from a table of decoded rows. The range of
    their names is pushed down to the scan, which skips row groups outside it."""
    def read(files: DataFrame) -> DataFrame:
        low, high = files.agg(F.min("file"), F.max("file")).first()
        return rows_of_files(rows.where(F.col("file").between(F.lit(low), F.lit(high))), files)

    return read


def ingest_versions(batch: DataFrame, read_rows: Callable[[DataFrame], DataFrame], tables: FileTables) -> None:
    """Stage the new file versions of one batch, replacing all that is known of
    each file. A file whose new version has no rows loses its old ones."""
    files = newer_versions(batch, tables.index()).persist(StorageLevel.MEMORY_AND_DISK)
    rows = None
    try:
        if files.isEmpty():
            return
        rows = read_rows(files).persist(StorageLevel.MEMORY_AND_DISK)
        tables.replace({"rows": ingest_rows(rows, files), "status": file_column_status(rows, files),
                        "audit": header_audit_rows(rows, files)}, files)
    finally:
        files.unpersist()
        if rows is not None:
            rows.unpersist()


def run_incremental_ingest(spark: SparkSession, landing: str, read_rows: Callable[[DataFrame], DataFrame], out_dir: str,
                           checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH,
                           interval: str | None = None) -> DataFrame:
    """Keep the staged rows current from catalog versions landing in ``landing``.

    ``read_rows`` returns the decoded sheet rows of the files (file, ...) that
    it is given: ``from_table`` reads them from a table, ``decode_paths`` from
    the workbooks themselves.
    """
    tables = FileTables(spark, out_dir)
    stream = read_landing(spark, landing, "file_catalog", files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_versions(batch, read_rows, tables)

    query = run_until_drained(stream.writeStream.foreachBatch(sink), checkpoint, interval=interval)
    return query if interval else read_staged_rows(spark, out_dir)


def read_staged_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return FileTables(spark, out_dir).read("rows", STAGING_SCHEMA).select(*STAGING_COLUMNS)
