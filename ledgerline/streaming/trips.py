"""Trip streams: the daily cancellation rate and the clean-trip merge."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.ratios import round_half_up_ratio
from ledgerline.plans.trips import DEFAULT_RANGE, TRIP_COLUMNS, classify_trip_load, eligible_trips, is_cancelled
from ledgerline.sources import store
from ledgerline.sources.batches import BatchTable
from ledgerline.streaming.common import FILES_PER_BATCH, read_landing, run_until_drained, write_batches


def trip_counts(trips: DataFrame, users: DataFrame, lo: dt.date = DEFAULT_RANGE[0],
                hi: dt.date = DEFAULT_RANGE[1]) -> DataFrame:
    """Eligible trips per request day: n with a status, c cancelled."""
    in_range = trips.where(F.col("request_at").between(F.lit(lo), F.lit(hi)))
    return eligible_trips(in_range, users).groupBy("request_at").agg(
        F.count("status").alias("n"), F.count_if(is_cancelled(F.col("status"))).alias("c"))


def trip_counts_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, "request_at date, n long, c long", lambda counts: counts.groupBy("request_at").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c")))


def read_cancellation_rates(spark: SparkSession, counts_path: str) -> DataFrame:
    """The rate per day over all batches counted so far."""
    return trip_counts_table(spark, counts_path).read().select(
        F.col("request_at").alias("day"), round_half_up_ratio(F.col("c"), F.col("n")).alias("cancellation_rate"))


def run_daily_cancellation_rate(spark: SparkSession, landing: str, users: DataFrame, counts_path: str,
                                checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH,
                                interval: str | None = None) -> DataFrame:
    """Consume the landed trips and keep the counts behind the daily rate current."""
    stream = read_landing(spark, landing, "trips", files_per_batch)
    query = run_until_drained(
        write_batches(stream, trip_counts_table(spark, counts_path), lambda batch: trip_counts(batch, users)),
        checkpoint, interval=interval)
    return query if interval else read_cancellation_rates(spark, counts_path)


def _month(col):
    return F.trunc(col, "month")


def merge_trip_batch(spark: SparkSession, batch: DataFrame, batch_id: int, users: DataFrame,
                     table_path: str, quarantine_path: str) -> None:
    """Validate one batch and add its new valid trips to the clean table.

    The clean table is partitioned by request month and batch. Rows sharing
    a trip_id are identical, so a known trip needs no rewrite: only trip ids
    not yet in the table are written, into this batch's own partitions,
    replacing whatever a failed earlier attempt of the same batch left
    there. Only the request months present in the batch are read to find
    known ids.
    """
    classified = (classify_trip_load(batch, users).withColumn("batch_id", F.lit(batch_id))
                  .withColumn("request_month", _month(F.col("request_at")))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        (classified.where(F.col("reason").isNotNull()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
        valid = classified.where(F.col("reason").isNull()).drop("reason")
        # Bounded by the calendar: the distinct request months of one batch.
        months = [r[0] for r in valid.select("request_month").distinct().collect()]
        if store.folder_has_data(table_path) and months:
            known = (spark.read.parquet(table_path)
                     .where(F.col("request_month").isin(months) & (F.col("batch_id") != batch_id))
                     .select("request_month", "trip_id"))
            valid = valid.join(known, ["request_month", "trip_id"], "left_anti")
        (valid.select(*TRIP_COLUMNS, "request_month", "batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("request_month", "batch_id").parquet(table_path))
    finally:
        classified.unpersist()


def run_trip_merge(spark: SparkSession, landing: str, users: DataFrame, table_path: str,
                   quarantine_path: str, checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH,
                   interval: str | None = None) -> DataFrame:
    """Merge every landed batch of trips into the clean trip table."""
    stream = read_landing(spark, landing, "trips", files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_trip_batch(spark, batch, batch_id, users, table_path, quarantine_path)

    query = run_until_drained(stream.writeStream.foreachBatch(sink), checkpoint, interval=interval)
    if interval:
        return query
    return read_clean_trips(spark, table_path)


def read_clean_trips(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*TRIP_COLUMNS)
