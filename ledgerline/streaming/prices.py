"""Month-end prices kept current from a streamed price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.plans.prices import valid_price
from ledgerline.sources.batches import BatchTable
from ledgerline.streaming.common import FILES_PER_BATCH, read_landing, run_until_drained, write_batches


def latest_of_month(valid: DataFrame) -> DataFrame:
    """Per series and month, the row latest by (day, load time).

    Of valid rows that is the month's last clean day with its latest
    correction: a late correction of the last day wins by its load time.
    """
    last = F.max_by(F.struct("day", "price", "loaded_at"), F.struct("day", "loaded_at")).alias("last")
    return valid.groupBy("series", "month").agg(last).select("series", "month", "last.*")


def month_end_of_batch(prices: DataFrame) -> DataFrame:
    return latest_of_month(prices.where(valid_price()).withColumn("month", month_start(F.col("day"))))


def month_end_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, "series string, month date, day date, price double, loaded_at timestamp",
                      latest_of_month)


def read_month_end_prices(spark: SparkSession, path: str) -> DataFrame:
    """The month-end prices of all batches consumed so far."""
    return month_end_table(spark, path).read().select("series", "month", F.col("day").alias("last_day"), "price")


def run_month_end_prices(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                         files_per_batch: int | None = FILES_PER_BATCH, interval: str | None = None) -> DataFrame:
    stream = read_landing(spark, landing, "prices", files_per_batch)
    query = run_until_drained(write_batches(stream, month_end_table(spark, result_path), month_end_of_batch),
                              checkpoint, interval=interval)
    return query if interval else read_month_end_prices(spark, result_path)
