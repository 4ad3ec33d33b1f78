"""Marketing reports over the daily results of campaigns.

Results sent twice share a ``result_id`` and count once. Both reports reduce
the results to one row per group before anything is compared or joined, so an
always-on campaign costs no more than its weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table, read_tables

AMOUNTS = ["spend_cents", "clicks", "conversions"]


def _sums() -> list:
    return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in AMOUNTS]


def weekly_performance(results: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign and week (named by its Monday): spend, clicks, conversions
    and cost per conversion, beside those of the week before.

    The week before is taken from its own row, moved seven days ahead and
    merged by one more aggregation, so no older week can stand in for it.
    """
    weekly = (results.dropDuplicates(["result_id"]).groupBy("campaign_id", F.trunc("day", "week").alias("week")).agg(*_sums())
              .withColumn("cost_per_conversion", F.expr("try_divide(spend_cents, conversions)")))
    figures = [*AMOUNTS, "cost_per_conversion"]
    moved = F.explode(F.array(
        F.struct(F.col("week").alias("at"), F.struct(*figures).alias("own"), F.lit(None).cast(
            "struct<spend_cents:bigint,clicks:bigint,conversions:bigint,cost_per_conversion:double>").alias("prior")),
        F.struct(F.date_add("week", 7).alias("at"), F.lit(None).cast(
            "struct<spend_cents:bigint,clicks:bigint,conversions:bigint,cost_per_conversion:double>").alias("own"),
            F.struct(*figures).alias("prior"))))
    both = (weekly.select("campaign_id", moved.alias("m")).groupBy("campaign_id", F.col("m.at").alias("week"))
            .agg(F.max("m.own").alias("own"), F.max("m.prior").alias("prior")).where("own IS NOT NULL"))
    named = both.join(campaigns.select("campaign_id", "name"), "campaign_id", "left")
    return named.select(
        "campaign_id", "week", "name", *[F.col(f"own.{c}").alias(c) for c in figures],
        *[F.col(f"prior.{c}").alias(f"prior_{c}") for c in figures],
        (F.col("own.cost_per_conversion") - F.col("prior.cost_per_conversion")).alias("cost_change"))


def channel_mix(results: DataFrame) -> DataFrame:
    """Per month and channel: campaigns, spend, clicks, conversions, their
    ratios, and the channel's share of the month's spend."""
    channel = F.coalesce(F.lower(F.trim("channel")), F.lit("unknown")).alias("channel")
    mix = results.dropDuplicates(["result_id"]).groupBy(F.trunc("day", "month").alias("month"), channel).agg(
        F.countDistinct("campaign_id").alias("campaigns"), *_sums())
    totals = mix.groupBy("month").agg(F.sum("spend_cents").alias("month_spend"))
    return mix.join(totals, "month").select(
        "month", "channel", "campaigns", *AMOUNTS,
        F.expr("try_divide(conversions, clicks)").alias("conversion_rate"),
        F.expr("try_divide(spend_cents, clicks)").alias("cost_per_click"),
        F.expr("try_divide(spend_cents, conversions)").alias("cost_per_conversion"),
        F.expr("try_divide(spend_cents, month_spend)").alias("spend_share"))


# Job entry points.

def campaign_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly figures of every campaign against the week before."""
    results, campaigns = read_tables(spark, base_dir, "campaign_daily", "campaigns")
    return weekly_performance(results, campaigns)


def marketing_channel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly channel mix."""
    return channel_mix(read_table(spark, base_dir, "campaign_daily"))


CAMPAIGN_PERFORMANCE_SQL = """
WITH r AS (SELECT DISTINCT ON (result_id) * FROM campaign_daily),
w AS (
  SELECT campaign_id, date_trunc('week', day)::DATE AS week, coalesce(sum(spend_cents), 0)::BIGINT AS spend_cents,
         coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0)::BIGINT AS conversions
  FROM r GROUP BY 1, 2),
c AS (SELECT *, spend_cents / nullif(conversions, 0)::DOUBLE AS cost FROM w)
SELECT c.campaign_id, c.week, n.name, c.spend_cents, c.clicks, c.conversions, c.cost AS cost_per_conversion,
       p.spend_cents, p.clicks, p.conversions, p.cost, c.cost - p.cost AS cost_change
FROM c LEFT JOIN campaigns n ON n.campaign_id = c.campaign_id
LEFT JOIN c p ON p.campaign_id = c.campaign_id AND p.week = c.week - 7
"""

MARKETING_CHANNEL_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (result_id) * FROM campaign_daily),
m AS (
  SELECT date_trunc('month', day)::DATE AS month, coalesce(lower(trim(channel)), 'unknown') AS channel,
         count(DISTINCT campaign_id) AS campaigns, coalesce(sum(spend_cents), 0)::BIGINT AS spend,
         coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0)::BIGINT AS conversions
  FROM r GROUP BY 1, 2)
SELECT month, channel, campaigns, spend, clicks, conversions, conversions / nullif(clicks, 0)::DOUBLE,
       spend / nullif(clicks, 0)::DOUBLE, spend / nullif(conversions, 0)::DOUBLE,
       spend / nullif(sum(spend) OVER (PARTITION BY month), 0)::DOUBLE
FROM m
"""
