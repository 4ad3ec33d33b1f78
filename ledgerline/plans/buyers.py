"""Shop account reports over ``buyers`` and ``buyer_orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start, utc_day
from ledgerline.operators.absence import not_exists, not_in
from ledgerline.sources.tables import read_table, read_tables


def names_without_orders(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Names of buyers with no order, by correlated absence (NOT EXISTS)."""
    return not_exists(buyers, orders, "buyer_id", "buyer_id").select("name")


def names_outside_order_ids(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Names of buyers whose id is NOT IN the non-NULL order buyer ids."""
    return not_in(buyers, orders, "buyer_id", "buyer_id").select("name")


def orphan_orders(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose buyer id is NULL or names no buyer."""
    ids = buyers.select(F.col("buyer_id").alias("__bid"))
    return orders.join(ids, orders["buyer_id"] == ids["__bid"], "left_anti").select(
        "order_id", "buyer_id", "ordered_at",
        F.when(F.col("buyer_id").isNull(), "no_buyer_id").otherwise("unknown_buyer").alias("reason"))


def order_counts(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per buyer: number of orders and first and last order time.

    Orders are aggregated per buyer id before the join (one row per buyer
    leaves each map task), then attached to every buyer.
    """
    per_buyer = orders.where(F.col("buyer_id").isNotNull()).groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("ordered_at").alias("first_order"),
        F.max("ordered_at").alias("last_order"))
    return buyers.join(per_buyer, "buyer_id", "left").select(
        "buyer_id", "name", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "first_order", "last_order")


def buyers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return names_without_orders(*read_tables(spark, base_dir, "buyers", "buyer_orders"))


def buyers_without_orders_not_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return names_outside_order_ids(*read_tables(spark, base_dir, "buyers", "buyer_orders"))


def orphan_buyer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_orders(*read_tables(spark, base_dir, "buyers", "buyer_orders"))


def buyer_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_counts(*read_tables(spark, base_dir, "buyers", "buyer_orders"))


# Reference SQL (DuckDB dialect).

BUYERS_WITHOUT_ORDERS_SQL = """
SELECT b.name FROM buyers b
WHERE NOT EXISTS (SELECT 1 FROM buyer_orders o WHERE o.buyer_id = b.buyer_id)
"""

BUYERS_WITHOUT_ORDERS_NOT_IN_SQL = """
SELECT b.name FROM buyers b
WHERE b.buyer_id NOT IN (SELECT o.buyer_id FROM buyer_orders o WHERE o.buyer_id IS NOT NULL)
"""

ORPHAN_BUYER_ORDERS_SQL = """
SELECT o.order_id, o.buyer_id, o.ordered_at,
       CASE WHEN o.buyer_id IS NULL THEN 'no_buyer_id' ELSE 'unknown_buyer' END AS reason
FROM buyer_orders o
WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = o.buyer_id)
"""

BUYER_ORDER_COUNTS_SQL = """
SELECT b.buyer_id, b.name, COUNT(o.order_id) AS orders, MIN(o.ordered_at) AS first_order,
       MAX(o.ordered_at) AS last_order
FROM buyers b LEFT JOIN buyer_orders o ON o.buyer_id = b.buyer_id
GROUP BY b.buyer_id, b.name
"""


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month (UTC) of first order and number of months after it, how many of the
    cohort's buyers ordered. Orders without a buyer are left out."""
    months = (orders.where("buyer_id IS NOT NULL")
              .select("buyer_id", month_start(utc_day(F.col("ordered_at"))).alias("month")).distinct())
    first = months.groupBy("buyer_id").agg(F.min("month").alias("cohort"))
    active = months.join(first, "buyer_id").groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_buyers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_later", "cohort_size", "active_buyers",
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"))


def buyer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many buyers of each first-order month order again later."""
    return cohort_retention(read_table(spark, base_dir, "buyer_orders"))


BUYER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT buyer_id, date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month
           FROM buyer_orders WHERE buyer_id IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY buyer_id) AS cohort FROM m),
s AS (SELECT cohort, count(DISTINCT buyer_id) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, date_diff('month', c.cohort, month)::INT AS months_later, cohort_size, count(*) AS active_buyers,
       count(*) / cohort_size::DOUBLE AS retention
FROM c JOIN s ON s.cohort = c.cohort GROUP BY 1, 2, 3
"""
