"""Output tables that are replaced atomically.

A table is a folder of immutable versions, ``<table>/v-<millis>-<id>/``. A
version becomes visible when Spark's job commit writes its ``_SUCCESS`` marker,
so readers see either the previous content or the new one, never a mix, and a
failed write leaves the previous version current. Old versions are kept for
readers that still hold them; ``superseded_versions`` names those that the
table's owner may remove.

Upserts read the current version and write the merged result as a new one, so a
job never overwrites the files it is reading.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import fs

_PREFIX = "v-"
_KEEP_VERSIONS = 3

# Versions written by this process; only these may be pruned by it.
_CREATED: set[str] = set()


def _versions(path: str) -> list[str]:
    names = [n for n in fs.list_names(path, dirs_only=True) if n.startswith(_PREFIX)]
    return sorted(n for n in names if fs.is_file(f"{path.rstrip('/')}/{n}/_SUCCESS"))


def current_version(path: str) -> str | None:
    """Path of the newest committed version of the table, or None."""
    names = _versions(path)
    return f"{path.rstrip('/')}/{names[-1]}" if names else None


def table_exists(path: str) -> bool:
    return current_version(path) is not None


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the newest committed version; an absent table reads as empty if
    a schema is given."""
    version = current_version(path)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version)


def new_version(path: str) -> str:
    """Path of a version to write; it is current once it holds ``_SUCCESS``."""
    return f"{path.rstrip('/')}/{_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def commit_version(version: str) -> None:
    """Make a version that Spark's job commit didn't mark itself the current one."""
    fs.write_bytes(f"{version}/_SUCCESS", b"")
    _CREATED.add(version)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's new current version and return its path."""
    version = new_version(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    _CREATED.add(version)
    return version


def superseded_versions(path: str, keep: int = _KEEP_VERSIONS) -> list[str]:
    """Committed versions of the table other than the newest ``keep``, oldest
    first: what its owner may remove once no reader holds them."""
    names = _versions(path)
    return [f"{path.rstrip('/')}/{name}" for name in names[:max(0, len(names) - keep)]]


def prune_own_versions(path: str, keep: int = _KEEP_VERSIONS) -> list[str]:
    """Remove the ``superseded_versions`` that this process wrote itself.

    Versions written by other runs or other writers are never touched.
    """
    removed = [version for version in superseded_versions(path, keep) if version in _CREATED]
    for version in removed:
        fs.delete_tree(version)
        _CREATED.discard(version)
    return removed


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                 replaced_keys: DataFrame | None = None) -> str:
    """Replace the rows whose ``keys`` appear in ``updates`` and add new ones.

    Every key present in ``updates`` (or in ``replaced_keys`` when given, for
    keys whose rows all disappear) is replaced as a whole: current rows with
    that key are dropped, all update rows with it are added.
    """
    if not table_exists(path):
        return replace_table(updates, path)
    current = read_current(spark, path)
    gone = (replaced_keys if replaced_keys is not None else updates).select(*keys).distinct()
    kept = current.join(gone, keys, "left_anti")
    return replace_table(kept.unionByName(updates), path)


def folder_has_data(path: str) -> bool:
    """True when ``path`` is an existing folder with at least one entry."""
    return bool(fs.list_names(path))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` has rows for.

    A merge keyed by the partition columns then costs the size of ``df``,
    not of the table: other partitions are not read or rewritten. Each
    partition is swapped in when the job commits.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table with a declared schema (partition columns
    included), or an empty frame when nothing has been written yet."""
    if not folder_has_data(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
