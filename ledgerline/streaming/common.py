"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.batches import BatchTable
from ledgerline.sources.tables import SCHEMAS

# Landed files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def read_landing(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, oldest first, with the
    declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batches(stream: DataFrame, table: BatchTable, partial: Callable[[DataFrame], DataFrame]):
    """A writer that stores ``partial`` of each micro-batch in ``table``. The
    stream itself keeps no state, so rows count however late they land."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(partial(batch), batch_id)

    return stream.writeStream.foreachBatch(sink)


def run_until_drained(query_writer, checkpoint: str, name: str | None = None, timeout_s: int | None = None,
                      interval: str | None = None):
    """Start ``query_writer`` (a DataStreamWriter).

    Without ``interval``: process everything that has landed, in as many
    micro-batches as the source allows, then stop (a scheduled job). With an
    ``interval`` such as "1 minute": keep running, one micro-batch per
    interval, and return the running query for the caller to manage.
    """
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if interval:
        return query
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
