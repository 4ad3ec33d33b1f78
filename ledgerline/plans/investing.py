"""What the price reports would have told an investor at the time.

Restated returns compare the stock report as it was published with the one
that today's feed gives; the momentum backtest asks whether past winners keep
winning. Both work on few rows per series: one for each trading day or month.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.prices import (
    BENCHMARK, CALENDAR_MONTH_RETURNS_SQL, REPORT_MONTHS, ROLLING_RETURNS_SQL, STOCK_REPORT_REFRESH_SQL, TRADING_DAYS_PER_MONTH,
    clean_prices, month_returns, trailing_month_returns, valid_price)
from ledgerline.session import ship_package
from ledgerline.sources.tables import read_table

DAY_MICROS = 86_400 * 1_000_000
#: Returns that differ by no more count as equal.
TOLERANCE = 1e-9
WINNERS = 10


def published_returns(loads: pd.DataFrame, months: tuple[int, ...] = REPORT_MONTHS,
                      days_per_month: int = TRADING_DAYS_PER_MONTH) -> pd.DataFrame:
    """Of one series, the returns of each day as published at its end and as
    they are now.

    ``loads`` (day, price, loaded_at) holds day numbers, valid prices and load
    times in microseconds. Walks through the days in order and adds, before each
    one's report, the prices loaded by then: late days are put in their place
    and corrections replace the price. Returns day, months, published, current.
    """
    arrivals = loads.sort_values(["loaded_at", "day"], kind="stable")
    queue = list(zip(arrivals["loaded_at"].tolist(), arrivals["day"].tolist(), arrivals["price"].tolist()))
    final = {day: price for _, day, price in queue}
    days = sorted(final)
    known: list[int] = []
    price: dict[int, float] = {}
    taken, rows = 0, []

    def value(order: list[int], prices: dict[int, float], day: int, back: int) -> float:
        at = bisect_left(order, day)
        if at < back or day not in prices:
            return np.nan
        return prices[day] / prices[order[at - back]] - 1

    for day in days:
        while taken < len(queue) and queue[taken][0] < (day + 1) * DAY_MICROS:
            _, loaded, p = queue[taken]
            if loaded not in price:
                insort(known, loaded)
            price[loaded] = p
            taken += 1
        for m in months:
            back = m * days_per_month
            rows.append((day, m, value(known, price, day, back), value(days, final, day, back)))
    return pd.DataFrame(rows, columns=["day", "months", "published", "current"])


def restatements(prices: DataFrame) -> DataFrame:
    """Returns of the daily stock report that late or corrected prices have
    changed since the end (UTC) of the day they were published for."""
    ship_package(prices.sparkSession)

    def changed(loads: pd.DataFrame) -> pd.DataFrame:
        found = published_returns(loads)
        gone = found["published"].isna() != found["current"].isna()
        found = found[gone | ((found["published"] - found["current"]).abs() > TOLERANCE)]
        return found.assign(series=loads["series"].iloc[0])[["series", "day", "months", "published", "current"]]

    # Copies go before the rows are grouped; a series then has a row for each trading day and correction.
    loads = prices.where(valid_price()).groupBy(
        "series", F.unix_date("day").alias("day"), F.unix_micros("loaded_at").alias("loaded_at")).agg(F.max("price").alias("price"))
    found = loads.groupBy("series").applyInPandas(changed, "series string, day int, months int, published double, current double")

    def known(column):
        return F.when(~F.isnan(column), F.col(column))

    return found.select("series", F.date_from_unix_date("day").alias("day"), "months", known("published").alias("published_return"),
                        known("current").alias("current_return")).withColumn("change", F.col("current_return") - F.col("published_return"))


def momentum_returns(clean: DataFrame, winners: int = WINNERS, benchmark: str = BENCHMARK) -> DataFrame:
    """Per month, the mean return of the series that had the best trailing
    12-month returns the month before, next to the benchmark's.

    Ties at the last place are all held. Holdings without a return in the month
    are left out and not replaced. ``growth`` compounds the months listed.
    """
    signals = trailing_month_returns(clean, (12,)).where((F.col("series") != benchmark) & F.col("rolling_return").isNotNull())
    best = Window.partitionBy("month").orderBy(F.desc("rolling_return"))
    held = signals.withColumn("place", F.rank().over(best)).where(F.col("place") <= winners).select(
        "series", F.add_months("month", 1).alias("month"))
    returns = month_returns(clean).select("series", "month", "prior_end_return")
    monthly = held.join(returns, ["series", "month"]).where("prior_end_return IS NOT NULL").groupBy("month").agg(
        F.count(F.lit(1)).alias("holdings"), F.avg("prior_end_return").alias("portfolio_return"))
    index = returns.where(F.col("series") == benchmark).select("month", F.col("prior_end_return").alias("benchmark_return"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each calendar month
    return monthly.join(index, "month", "left").select(
        "month", "holdings", "portfolio_return", "benchmark_return",
        F.product(1 + F.col("portfolio_return")).over(so_far).alias("growth"),
        F.product(1 + F.coalesce("benchmark_return", F.lit(0.0))).over(so_far).alias("benchmark_growth"))


# Job entry points.

def restated_stock_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return restatements(read_table(spark, base_dir, "prices"))


def momentum_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return momentum_returns(clean_prices(read_table(spark, base_dir, "prices")))


# Reference SQL (DuckDB dialect).

RESTATED_STOCK_RETURNS_SQL = f"""
WITH now AS ({STOCK_REPORT_REFRESH_SQL}),
snapshot AS (  -- each day's feed as it was at the end of that day
  SELECT n.series, n.day AS report_day, p.day, arg_max(p.price, p.loaded_at) AS price
  FROM now n JOIN prices p ON p.series = n.series AND p.price > 0 AND p.day <= n.day
    AND p.loaded_at AT TIME ZONE 'UTC' < n.day + INTERVAL 1 DAY
  GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY series, report_day ORDER BY day DESC) - 1 AS back FROM snapshot),
m AS (SELECT unnest([1, 3, 6, 12])::INT AS months),
both_returns AS (
  SELECT n.series, n.day, m.months, a.price / b.price - 1 AS published_return,
         CASE m.months WHEN 1 THEN return_1m WHEN 3 THEN return_3m WHEN 6 THEN return_6m ELSE return_12m END AS current_return
  FROM now n CROSS JOIN m
  LEFT JOIN placed a ON a.series = n.series AND a.report_day = n.day AND a.day = n.day
  LEFT JOIN placed b ON b.series = n.series AND b.report_day = n.day AND b.back = 21 * m.months)
SELECT *, current_return - published_return AS change FROM both_returns
WHERE (published_return IS NULL) <> (current_return IS NULL) OR abs(current_return - published_return) > 1e-9
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH signals AS (
  SELECT series, month, rank() OVER (PARTITION BY month ORDER BY rolling_return DESC) AS place
  FROM ({ROLLING_RETURNS_SQL}) WHERE months = 12 AND rolling_return IS NOT NULL AND series <> 'IDX-BROAD'),
r AS (SELECT series, month, prior_end_return FROM ({CALENDAR_MONTH_RETURNS_SQL})),
p AS (SELECT r.month, count(*) AS holdings, avg(prior_end_return) AS portfolio_return
      FROM signals s JOIN r ON r.series = s.series AND r.month = s.month + INTERVAL 1 MONTH
      WHERE place <= 10 AND prior_end_return IS NOT NULL GROUP BY 1)
SELECT p.month, holdings, portfolio_return, b.prior_end_return AS benchmark_return,
       product(1 + portfolio_return) OVER so_far AS growth, product(1 + coalesce(b.prior_end_return, 0)) OVER so_far AS benchmark_growth
FROM p LEFT JOIN r b ON b.month = p.month AND b.series = 'IDX-BROAD' WINDOW so_far AS (ORDER BY p.month)
"""
