"""Daily distinct-product roll-up kept current from streamed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.sales import daily_product_rollup
from ledgerline.sources.batches import BatchTable
from ledgerline.streaming.common import FILES_PER_BATCH, read_landing, run_until_drained, write_batches


def daily_products(activities: DataFrame) -> DataFrame:
    """The distinct (day, product) pairs; a sale without a product counts as one."""
    return activities.select("sell_date", "product").distinct()


def daily_products_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, "sell_date date, product string", daily_products)


def read_daily_distinct_products(spark: SparkSession, path: str) -> DataFrame:
    """The roll-up of all batches consumed so far."""
    return daily_product_rollup(daily_products_table(spark, path).read())


def run_daily_distinct_products(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                                files_per_batch: int | None = FILES_PER_BATCH, interval: str | None = None) -> DataFrame:
    stream = read_landing(spark, landing, "activities", files_per_batch)
    query = run_until_drained(write_batches(stream, daily_products_table(spark, result_path), daily_products),
                              checkpoint, interval=interval)
    return query if interval else read_daily_distinct_products(spark, result_path)
