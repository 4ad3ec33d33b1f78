"""Catalog metadata kept current from streamed field edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.fieldmaps import apply_field_edits, unknown_item_edits
from ledgerline.sources import store
from ledgerline.sources.batches import BatchTable
from ledgerline.streaming.common import FILES_PER_BATCH, read_landing, run_until_drained, write_batches


def distinct_edits(edits: DataFrame) -> DataFrame:
    return edits.select("item", "field", "value", "seq").distinct()


def edits_table(spark: SparkSession, path: str) -> BatchTable:
    """The edits consumed so far, each once however often it was sent."""
    return BatchTable(spark, path, "item string, field string, value string, seq long", distinct_edits)


def publish_catalog(spark: SparkSession, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Apply all edits consumed so far to the starting ``catalog``.

    Replaces the table ``file_catalog`` and, for edits that name no catalog
    item, ``unknown_item_edits``. An edit's place in its field's order is its
    sequence number, so stale and re-sent edits change nothing.
    """
    edits = edits_table(spark, f"{out_dir}/edits").read()
    store.replace_table(unknown_item_edits(catalog, edits), f"{out_dir}/unknown_item_edits")
    version = store.replace_table(apply_field_edits(catalog, edits), f"{out_dir}/file_catalog")
    for name in ("unknown_item_edits", "file_catalog"):
        store.prune_own_versions(f"{out_dir}/{name}")
    return spark.read.parquet(version)


def run_metadata_apply(spark: SparkSession, landing: str, catalog: DataFrame, out_dir: str,
                       checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH,
                       interval: str | None = None) -> DataFrame:
    """Consume the landed edits, then publish the edited catalog. With an
    ``interval`` the caller publishes, as often as readers need it."""
    stream = read_landing(spark, landing, "metadata_updates", files_per_batch)
    query = run_until_drained(write_batches(stream, edits_table(spark, f"{out_dir}/edits"), distinct_edits),
                              checkpoint, interval=interval)
    return query if interval else publish_catalog(spark, catalog, out_dir)
