"""Streaming jobs: restart after a stop neither loses nor double-counts rows.

Input files are written into a landing folder in two rounds; the job runs to
completion after each round on the same checkpoint, then once more with
nothing new. Every result must equal the batch job over all rows.
"""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from ledgerline.plans import prices, sales, trips
from ledgerline.operators.fieldmaps import apply_field_edits
from ledgerline.sources.batches import BatchTable
from ledgerline.sources.tables import read_table
from ledgerline.streaming.catalog import run_metadata_apply
from ledgerline.streaming.prices import run_month_end_prices
from ledgerline.streaming.sales import read_daily_distinct_products, run_daily_distinct_products
from ledgerline.streaming.trips import run_daily_cancellation_rate, run_trip_merge
from tests.support import assert_same_bag, spark_rows


def land(df, folder, part, n_parts, hash_col, file_no=None):
    """Write slice ``part`` of ``n_parts`` (by a hash of ``hash_col``) as one
    file numbered ``file_no`` (default ``part``) in the landing folder."""
    sliced = df.withColumn("__s", F.pmod(F.xxhash64(hash_col), F.lit(n_parts))).where(F.col("__s") == part)
    number = part if file_no is None else file_no
    out = f"{folder}-staging-{number}"
    sliced.drop("__s").coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            os.makedirs(folder, exist_ok=True)
            os.rename(f"{out}/{name}", f"{folder}/part-{number:03d}.parquet")


def test_daily_cancellation_rate_survives_restart(spark, sf001, scratch):
    all_trips = read_table(spark, sf001, "trips")
    users = read_table(spark, sf001, "app_users")
    early = all_trips.where(F.col("ingested_at") < F.lit(dt.datetime(2022, 6, 1)))
    late = all_trips.where(F.col("ingested_at") >= F.lit(dt.datetime(2022, 6, 1)))
    landing, result, ckpt = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/ckpt"
    land(early, landing, 0, 1, "trip_id")
    run_daily_cancellation_rate(spark, landing, users, result, ckpt)
    land(late, landing, 0, 1, "trip_id", file_no=1)
    run_daily_cancellation_rate(spark, landing, users, result, ckpt)
    again = spark_rows(run_daily_cancellation_rate(spark, landing, users, result, ckpt))
    assert_same_bag(again, spark_rows(trips.cancellation_rate_by_day(all_trips, users)))


def test_daily_cancellation_rate_counts_trips_in_any_order(spark, sf001, scratch):
    all_trips = read_table(spark, sf001, "trips")
    users = read_table(spark, sf001, "app_users")
    landing = f"{scratch}/landing"
    newest = F.col("request_at") >= F.lit(dt.date(2023, 1, 1))
    land(all_trips.where(newest), landing, 0, 1, "trip_id", file_no=0)
    land(all_trips.where(~newest), landing, 0, 1, "trip_id", file_no=1)
    got = run_daily_cancellation_rate(spark, landing, users, f"{scratch}/result", f"{scratch}/ckpt", files_per_batch=1)
    assert_same_bag(spark_rows(got), spark_rows(trips.cancellation_rate_by_day(all_trips, users)))


def test_trip_merge_resumes_and_ignores_resent_rows(spark, sf001, scratch):
    all_trips = read_table(spark, sf001, "trips")
    users = read_table(spark, sf001, "app_users")
    landing, clean, quarantine, ckpt = (f"{scratch}/landing", f"{scratch}/clean", f"{scratch}/quarantine",
                                        f"{scratch}/ckpt")
    for part in range(2):
        land(all_trips, landing, part, 3, "ingested_at")
    run_trip_merge(spark, landing, users, clean, quarantine, ckpt)
    # the rest of the feed, then the whole feed sent again: every row a re-sent trip
    land(all_trips, landing, 2, 3, "ingested_at")
    land(all_trips, landing, 0, 1, "trip_id", file_no=9)
    got = run_trip_merge(spark, landing, users, clean, quarantine, ckpt)
    expected = trips.classify_trip_load(all_trips, users).where("reason IS NULL").drop("reason")
    assert_same_bag(spark_rows(got), spark_rows(expected))
    again = run_trip_merge(spark, landing, users, clean, quarantine, ckpt)
    assert_same_bag(spark_rows(again), spark_rows(expected))


def test_month_end_prices_with_late_corrections(spark, sf001, scratch):
    feed = read_table(spark, sf001, "prices")
    landing = f"{scratch}/landing"
    for part in range(4):
        land(feed, landing, part, 4, "loaded_at")
    got = run_month_end_prices(spark, landing, f"{scratch}/result", f"{scratch}/ckpt")
    assert_same_bag(spark_rows(got), spark_rows(prices.month_end_prices_of(prices.clean_prices(feed))))


def test_daily_products_any_order(spark, odd, scratch):
    log = read_table(spark, odd, "activities")
    landing, result, ckpt = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/ckpt"
    land(log, landing, 0, 2, "product")
    run_daily_distinct_products(spark, landing, result, ckpt)
    land(log, landing, 1, 2, "product")
    run_daily_distinct_products(spark, landing, result, ckpt)
    got = run_daily_distinct_products(spark, landing, result, ckpt)
    assert_same_bag(spark_rows(got), spark_rows(sales.daily_product_rollup(log)))


def test_metadata_stream_ignores_stale_and_resent_edits(spark, odd, scratch):
    cat = read_table(spark, odd, "file_catalog")
    edits = read_table(spark, odd, "metadata_updates")
    landing = f"{scratch}/landing"
    for part in range(3):
        land(edits, landing, part, 3, "seq")
    land(edits, landing, 0, 1, "seq", file_no=9)
    got = run_metadata_apply(spark, landing, cat, f"{scratch}/tables", f"{scratch}/ckpt")
    assert_same_bag(spark_rows(got), spark_rows(apply_field_edits(cat, edits)))


def test_stream_keeps_running_with_an_interval(spark, odd, scratch):
    log = read_table(spark, odd, "activities")
    landing, result, ckpt = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/ckpt"
    land(log, landing, 0, 1, "product")
    query = run_daily_distinct_products(spark, landing, result, ckpt, interval="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_daily_distinct_products(spark, result)
    assert_same_bag(spark_rows(got), spark_rows(sales.daily_product_rollup(log)))


def pair_table(spark, path, merge_every=100):
    return BatchTable(spark, path, "k long, n long", lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), merge_every)


def test_a_batch_writes_only_its_own_partition(spark, scratch):
    table = pair_table(spark, f"{scratch}/table")
    table.write(spark.range(1000).selectExpr("id AS k", "1L AS n"), 0)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/table/batches/*/*.parquet")}
    table.write(spark.createDataFrame([(7, 5)], "k long, n long"), 1)
    table.write(spark.createDataFrame([(7, 5)], "k long, n long"), 1)  # a replay
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/table/batches/*/*.parquet")}
    assert before.items() <= after.items() and len(after) == len(before) + 1
    got = {r.k: r.n for r in table.read().collect()}
    assert len(got) == 1000 and got[7] == 6 and got[8] == 1


def test_merged_batches_count_once_and_foreign_ones_stay(spark, scratch):
    path = f"{scratch}/table"
    one = spark.createDataFrame([(1, 1)], "k long, n long")
    pair_table(spark, path).write(one, 0)  # an earlier run of the same stream
    table = pair_table(spark, path, merge_every=2)
    for batch_id in range(1, 8):
        table.write(one, batch_id)
        assert table.read().first().n == batch_id + 1
    left = {int(d.rsplit("=", 1)[1]) for d in glob.glob(f"{path}/batches/batch_id=*")}
    assert left == {0, 4, 5, 6, 7}
    assert pair_table(spark, path).read().first().n == 8
