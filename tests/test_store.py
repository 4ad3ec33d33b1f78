"""Versioned output tables: atomic replacement, upserts and pruning."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import store
from ledgerline.sources.by_file import FileTables


def test_failed_write_leaves_the_previous_version_current(spark, scratch):
    path = f"{scratch}/table"
    first = store.replace_table(spark.createDataFrame([(1, "a")], "k long, v string"), path)
    failing = spark.range(10).select(F.col("id").alias("k"),
                                     F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure")))
                                     .otherwise(F.lit("b")).alias("v"))
    with pytest.raises(Exception):
        store.replace_table(failing, path)
    assert store.current_version(path) == first
    assert [tuple(r) for r in store.read_current(spark, path).collect()] == [(1, "a")]


def test_upsert_replaces_whole_keys_and_keeps_others(spark, scratch):
    path = f"{scratch}/table"
    store.replace_table(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, v string"), path)
    store.upsert_table(spark, path, spark.createDataFrame([(1, "z"), (3, "d")], "k long, v string"), ["k"])
    got = sorted(tuple(r) for r in store.read_current(spark, path).collect())
    assert got == [(1, "z"), (2, "c"), (3, "d")]


def test_prune_keeps_newest_and_foreign_versions(spark, scratch):
    path = f"{scratch}/table"
    foreign = f"{path}/v-000000000000001-0000abcd"
    spark.createDataFrame([(0,)], "k long").write.parquet(foreign)
    mine = [store.replace_table(spark.createDataFrame([(i,)], "k long"), path) for i in range(5)]
    assert store.superseded_versions(path, keep=2) == [foreign, *mine[:3]]
    removed = store.prune_own_versions(path, keep=2)
    assert sorted(removed) == sorted(mine[:3])
    names = store._versions(path)
    assert names[0] == "v-000000000000001-0000abcd" and len(names) == 3
    assert store.read_current(spark, path).first().k == 4


def test_a_load_that_fails_leaves_every_file_readable(spark, scratch):
    tables = FileTables(spark, f"{scratch}/files")
    schema = "file string, v long"
    tables.replace({"rows": spark.createDataFrame([("a", 1), ("b", 2)], schema)})
    failing = spark.createDataFrame([("a", 3)], schema).withColumn(
        "v", F.when(F.col("v") == 3, F.raise_error(F.lit("made-up failure")).cast("long")).otherwise(F.col("v")))
    with pytest.raises(Exception):
        # the first table is written before the second one fails
        tables.replace({"rows": spark.createDataFrame([("a", 9)], schema), "notes": failing})
    assert sorted(map(tuple, tables.read("rows", schema).collect())) == [("a", 1), ("b", 2)]


def test_a_load_replaces_whole_files_and_removes_unused_loads(spark, scratch):
    path, schema = f"{scratch}/files", "file string, v long"
    tables = FileTables(spark, path)
    assert tables.read("rows", schema).count() == 0
    tables.replace({"rows": spark.createDataFrame([("kept", 0)], schema)})
    for v in range(5):
        tables.replace({"rows": spark.createDataFrame([("a", v), ("a", v)], schema)})
    assert sorted(map(tuple, tables.read("rows", schema).collect())) == [("a", 4), ("a", 4), ("kept", 0)]
    assert len(os.listdir(f"{path}/rows")) == 4  # the first load, still in use, and the newest three
    gone = spark.createDataFrame([("a", None)], "file string, modified_at timestamp")
    tables.replace({"rows": spark.createDataFrame([], schema)}, gone)
    assert [tuple(r) for r in tables.read("rows", schema).collect()] == [("kept", 0)]
