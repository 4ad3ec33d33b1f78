"""Product sales reports over the ``activities`` log.

Products compare exactly: case, white space and Unicode form all count.
Every roll-up deduplicates (day, product) pairs first, which Spark does as a
map-side partial aggregation, so the skewed best sellers and the repeated
rows collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import week_start
from ledgerline.functions.sketches import SKETCH_LG_K, distinct_estimate
from ledgerline.operators.rollup import distinct_rollup
from ledgerline.sources.tables import read_table


def daily_product_rollup(activities: DataFrame, collation: str | None = None) -> DataFrame:
    """Per sale day: distinct products (NULL counts as one) and their sorted list.

    Products compare exactly by default; pass a collation such as
    ``UTF8_LCASE`` to treat case variants as one product.
    """
    return distinct_rollup(activities, ["sell_date"], "product",
                           "num_distinct_products_sold", "distinct_products_sold", collation=collation)


def product_days(activities: DataFrame) -> DataFrame:
    """Per non-NULL product: rows, distinct sale days, first and last sale."""
    per_day = activities.where(F.col("product").isNotNull()).groupBy("product", "sell_date").agg(
        F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("product").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("days"),
        F.min("sell_date").alias("first_sale"), F.max("sell_date").alias("last_sale"))


def weekly_products(activities: DataFrame) -> DataFrame:
    """Per Monday-started week: sale rows and distinct non-NULL products."""
    per_pair = activities.groupBy(week_start(F.col("sell_date")).alias("week"), "product").agg(
        F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("week").agg(
        F.sum("n").cast("long").alias("rows"), F.count("product").alias("products"))


def distinct_products_estimate(activities: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch estimate of distinct non-NULL products per day (see ``distinct_estimate``)."""
    return activities.groupBy("sell_date").agg(distinct_estimate("product", lg_k).alias("products"))


def top_products(activities: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most sold products with their row counts.

    Counts are exact: per-product partial counts are combined map-side, so the
    shuffle carries one row per product per task however skewed the log is,
    and the final top-k keeps only ``k`` rows per task before merging.
    """
    counts = activities.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), F.col("product")).limit(k)


def daily_distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_product_rollup(read_table(spark, base_dir, "activities"))


def product_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_days(read_table(spark, base_dir, "activities"))


def weekly_distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_products(read_table(spark, base_dir, "activities"))


def approx_distinct_products_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_products_estimate(read_table(spark, base_dir, "activities"))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products(read_table(spark, base_dir, "activities"))


# Reference SQL (DuckDB dialect).

DAILY_DISTINCT_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT sell_date, product FROM activities)
SELECT sell_date, COUNT(*) AS num_distinct_products_sold,
       STRING_AGG(product, ', ' ORDER BY product) AS distinct_products_sold
FROM p GROUP BY sell_date
"""

PRODUCT_SALES_DAYS_SQL = """
SELECT product, COUNT(*) AS rows, COUNT(DISTINCT sell_date) AS days,
       MIN(sell_date) AS first_sale, MAX(sell_date) AS last_sale
FROM activities WHERE product IS NOT NULL GROUP BY product
"""

WEEKLY_DISTINCT_PRODUCTS_SQL = """
SELECT date_trunc('week', sell_date)::DATE AS week, COUNT(*) AS rows,
       COUNT(DISTINCT product) AS products
FROM activities GROUP BY 1
"""
