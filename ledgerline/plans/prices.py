"""Return series over the daily ``prices`` feed.

The feed is first reduced to clean prices: per series and day, rows with a
NULL or non-positive price are set aside and the row with the latest
``loaded_at`` wins. That is one keyed aggregation (partial on the map side).

Every later step works per series along its clean days: windows partitioned
by series and ordered by day. The number of rows per series is bounded by the
number of trading days in the feed's date range, not by the size of the data;
more data means more series, i.e. more window partitions, never bigger ones.
The benchmark series has at most one row per trading day or month, a bound
fixed by the calendar, so it is broadcast explicitly.

The formulas are this package's own definitions of the stock report's returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_index, month_start
from ledgerline.operators.ranking import top_k_with_ties
from ledgerline.session import dataset_dir
from ledgerline.sources import store
from ledgerline.sources.tables import read_table

BENCHMARK = "IDX-BROAD"
TRADING_DAYS_PER_MONTH = 21
TRADING_DAYS_PER_YEAR = 252
REPORT_MONTHS = (1, 3, 6, 12)
ROLLING_MONTHS = (3, 6, 12)


def valid_price():
    return F.col("price") > 0


def clean_prices(prices: DataFrame) -> DataFrame:
    """One row per series and day: the valid price with the latest load time.

    A keyed aggregation with map-side partial aggregation, so repeated rows
    and corrections collapse before the shuffle however many copies a day
    has. Rows sharing series, day and load time are copies, so each column's
    value at the latest load time is that of one row. Later per-series windows
    shuffle only these reduced rows, once, by series.
    """
    return prices.where(valid_price()).groupBy("series", "day").agg(
        F.max_by("price", "loaded_at").alias("price"), F.max_by("volume", "loaded_at").alias("volume"),
        F.max("loaded_at").alias("loaded_at"))


def quarantined_prices(prices: DataFrame) -> DataFrame:
    """Feed rows that cannot be used: NULL or non-positive price."""
    return prices.where(F.col("price").isNull() | (F.col("price") <= 0))


def _by_series(order_col: str = "day") -> Window:
    return Window.partitionBy("series").orderBy(order_col)


def trading_day_return(clean: DataFrame, months: int = 1,
                       days_per_month: int = TRADING_DAYS_PER_MONTH) -> DataFrame:
    """Return over the last ``days_per_month * months`` clean days of the series."""
    n = days_per_month * months
    prior = F.lag("price", n).over(_by_series())
    return clean.select("series", "day", "price",
                        (F.col("price") / prior - 1).alias("trading_day_return"))


def stock_report(clean: DataFrame, months=REPORT_MONTHS,
                 days_per_month: int = TRADING_DAYS_PER_MONTH) -> DataFrame:
    """Per clean day, the 1-, 3-, 6- and 12-month trading-day returns.

    All lags share one window specification, so Spark evaluates them in a
    single sorted pass per series.
    """
    w = _by_series()
    cols = [(F.col("price") / F.lag("price", days_per_month * m).over(w) - 1).alias(f"return_{m}m")
            for m in months]
    return clean.select("series", "day", "price", *cols)


def daily_returns(clean: DataFrame) -> DataFrame:
    """Per clean day after the first: price over the previous clean price, minus one."""
    r = F.col("price") / F.lag("price", 1).over(_by_series()) - 1
    return clean.select("series", "day", r.alias("ret")).where(F.col("ret").isNotNull())


def monthly_prices(clean: DataFrame) -> DataFrame:
    """Per series and calendar month: first and last clean day and their prices."""
    return clean.groupBy("series", month_start(F.col("day")).alias("month")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.min_by("price", "day").alias("first_price"), F.max_by("price", "day").alias("last_price"))


def month_returns(clean: DataFrame) -> DataFrame:
    """Start-to-end return per month and the return against the prior month's end."""
    monthly = monthly_prices(clean)
    w = _by_series("month")
    prev_month, prev_last = F.lag("month").over(w), F.lag("last_price").over(w)
    prior_end = F.when(prev_month == F.add_months(F.col("month"), -1),
                       F.col("last_price") / prev_last - 1)
    return monthly.select("series", "month", "first_day", "last_day",
                          (F.col("last_price") / F.col("first_price") - 1).alias("month_return"),
                          prior_end.alias("prior_end_return"))


def month_end_prices_of(clean: DataFrame) -> DataFrame:
    return monthly_prices(clean).select("series", "month", "last_day",
                                        F.col("last_price").alias("price"))


def spreads(clean: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Each series' month return minus the benchmark's for the same month."""
    monthly = month_returns(clean).select("series", "month", "month_return")
    # One row per calendar month: bounded by the feed's date range.
    bench = F.broadcast(monthly.where(F.col("series") == benchmark).select(
        "month", F.col("month_return").alias("benchmark_return")))
    return (monthly.where(F.col("series") != benchmark).join(bench, "month", "left")
            .select("series", "month", "month_return", "benchmark_return",
                    (F.col("month_return") - F.col("benchmark_return")).alias("spread")))


def trailing_month_returns(clean: DataFrame, months=ROLLING_MONTHS) -> DataFrame:
    """Month-end price over the month-end price exactly n calendar months earlier.

    A range frame of width zero, n months back on a month index, finds that
    month's row or nothing, so gaps give NULL without a self-join.
    """
    ends = month_end_prices_of(clean).withColumn("midx", month_index(F.col("month")))
    w = Window.partitionBy("series").orderBy("midx")
    back = [(F.col("price") / F.first("price").over(w.rangeBetween(-n, -n)) - 1).alias(f"r{n}")
            for n in months]
    pairs = [F.struct(F.lit(n).cast("int").alias("months"), F.col(f"r{n}").alias("rolling_return"))
             for n in months]
    return ends.select("series", "month", *back).select(
        "series", "month", F.explode(F.array(*pairs)).alias("r")).select(
        "series", "month", "r.months", "r.rolling_return")


def growth_index(clean: DataFrame) -> DataFrame:
    first = F.first("price").over(_by_series())
    return clean.select("series", "day", (F.col("price") / first).alias("growth"))


def drawdowns(clean: DataFrame) -> DataFrame:
    """Per series: deepest fall from the running peak and the earliest day reaching it."""
    peak = F.max("price").over(_by_series().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dd = clean.select("series", "day", (1 - F.col("price") / peak).alias("dd"))
    return dd.groupBy("series").agg(
        F.max("dd").alias("max_drawdown"),
        F.min_by("day", F.struct(-F.col("dd"), F.col("day"))).alias("trough_day"))


def volatility(clean: DataFrame) -> DataFrame:
    rets = daily_returns(clean)
    return rets.groupBy("series", F.year("day").alias("year")).agg(
        F.count("ret").alias("n_returns"),
        (F.stddev_samp("ret") * F.sqrt(F.lit(float(TRADING_DAYS_PER_YEAR)))).alias("annual_volatility"))


def correlation_with_benchmark(clean: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Per other series, the days on which both have a return and the returns'
    correlation, NULL where it isn't defined. A series with one clean day has none."""
    rets = daily_returns(clean)
    # One row per trading day: bounded by the feed's date range.
    bench = F.broadcast(rets.where(F.col("series") == benchmark).select(
        "day", F.col("ret").alias("bret")))
    others = rets.where(F.col("series") != benchmark)
    series = clean.where(F.col("series") != benchmark).select("series").distinct()
    paired = others.join(bench, "day").groupBy("series").agg(
        F.count(F.lit(1)).alias("n_days"), F.corr("ret", "bret").alias("c"),
        F.var_samp("ret").alias("vx"), F.var_samp("bret").alias("vy"))
    result = paired.select(
        "series", "n_days",
        F.when((F.col("n_days") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("c"))
         .alias("correlation"))
    return (series.join(result, "series", "left")
            .select("series", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                    "correlation"))


def month_return_ranking(clean: DataFrame, k: int = 10) -> DataFrame:
    monthly = month_returns(clean).where(F.col("month_return").isNotNull())
    return top_k_with_ties(monthly, ["month"], "month_return", k, "rank").select(
        "month", "series", "month_return", "rank")


def return_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    return daily_returns(clean).groupBy("series").agg(
        F.count("ret").alias("n_returns"),
        F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy).alias("q")).select(
        "series", "n_returns", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"))


def gap_days(prices: DataFrame, clean_days: DataFrame, spans: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """(series, day) for each day inside a series' clean span (first_day to
    last_day) on which the benchmark has a clean price and the series has
    none. Each span is expanded into its calendar days (bounded by the feed's
    date range), kept where the benchmark has a price (broadcast: one row per
    trading day) and anti-joined to the series' clean days."""
    # One row per trading day: bounded by the feed's date range.
    bench_days = F.broadcast(prices.where((F.col("series") == benchmark) & valid_price())
                             .select("day").distinct())
    calendar = spans.select("series", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (calendar.join(bench_days, "day", "left_semi")
            .join(clean_days, ["series", "day"], "left_anti").select("series", "day"))


def price_gaps(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """The individual days behind ``missing_days`` of the quality report."""
    clean = clean_prices(prices)
    spans = clean.groupBy("series").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return gap_days(prices, clean.select("series", "day"), spans, benchmark)


def data_quality(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Per series: repeated, corrected, invalid and missing rows of the feed.

    Rows sharing series, day and load time are copies, so the number of
    distinct rows of a day is its number of distinct load times. Missing days
    are the benchmark's clean days inside the series' clean range with no
    clean price of the series: each series' range is expanded into its
    calendar days (bounded by the feed's date span), kept where the benchmark
    has a price (broadcast, one row per day) and anti-joined to the series'
    clean days.
    """
    # series and day are never NULL in the feed; saying so up front gives every
    # use of the per-day aggregate the same scan, so Spark computes it once
    keyed = prices.where(F.col("series").isNotNull() & F.col("day").isNotNull())
    per_day = keyed.groupBy("series", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("loaded_at").alias("loads"),
        F.count_if(F.col("price").isNull()).alias("null_rows"),
        F.count_if(F.col("price") <= 0).alias("nonpos_rows"),
        F.count_if(F.col("price") > 0).alias("valid_rows"))
    summary = per_day.groupBy("series").agg(
        F.sum("rows").alias("rows"), F.sum("loads").alias("distinct_rows"),
        F.sum("null_rows").alias("null_price_rows"), F.sum("nonpos_rows").alias("nonpositive_price_rows"),
        F.count_if(F.col("loads") >= 2).alias("corrected_days"),
        F.count_if(F.col("valid_rows") > 0).alias("clean_days"),
        F.min(F.when(F.col("valid_rows") > 0, F.col("day"))).alias("first_day"),
        F.max(F.when(F.col("valid_rows") > 0, F.col("day"))).alias("last_day"))
    clean_days = per_day.where(F.col("valid_rows") > 0).select("series", "day")
    spans = summary.where(F.col("first_day").isNotNull()).select("series", "first_day", "last_day")
    missing = gap_days(keyed, clean_days, spans, benchmark).groupBy("series").agg(
        F.count(F.lit(1)).alias("missing_days"))
    return summary.join(missing, "series", "left").select(
        "series", F.col("rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeat_rows"),
        F.col("null_price_rows").cast("long"), F.col("nonpositive_price_rows").cast("long"),
        F.col("corrected_days").cast("long"), F.col("clean_days").cast("long"),
        "first_day", "last_day", F.coalesce("missing_days", F.lit(0)).cast("long").alias("missing_days"))


def monthly_report(clean: DataFrame, benchmark: str = BENCHMARK, months=ROLLING_MONTHS) -> DataFrame:
    """The monthly stock report: per series and month, the month-end price,
    the month's start-to-end return and its return against the prior month's
    end, the benchmark's month return and the spread to it, and the trailing
    returns over ``months`` calendar months. One window pass per series on
    the monthly rows; the benchmark (one row per month) is broadcast."""
    monthly = monthly_prices(clean).withColumn("midx", month_index(F.col("month")))
    w = Window.partitionBy("series").orderBy("midx")
    prior_end = F.first("last_price").over(w.rangeBetween(-1, -1))
    trailing = [(F.col("last_price") / F.first("last_price").over(w.rangeBetween(-n, -n)) - 1).alias(f"return_{n}m")
                for n in months]
    report = monthly.select(
        "series", "month", "last_day", F.col("last_price").alias("price"),
        (F.col("last_price") / F.col("first_price") - 1).alias("month_return"),
        (F.col("last_price") / prior_end - 1).alias("prior_end_return"), *trailing)
    # One row per calendar month: bounded by the feed's date range.
    bench = F.broadcast(report.where(F.col("series") == benchmark).select(
        "month", F.col("month_return").alias("benchmark_return")))
    out = report.join(bench, "month", "left")
    return out.select("series", "month", "last_day", "price", "month_return", "prior_end_return",
                      "benchmark_return", (F.col("month_return") - F.col("benchmark_return")).alias("spread"),
                      *[f"return_{n}m" for n in months])


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_prices(read_table(spark, base_dir, "prices"))


# Job entry points.

def clean_daily_prices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine and the clean price table; return the clean table."""
    out_dir = out_dir or dataset_dir(spark, base_dir, "tables")
    prices = read_table(spark, base_dir, "prices")
    store.replace_table(quarantined_prices(prices), f"{out_dir}/price_quarantine")
    version = store.replace_table(clean_prices(prices), f"{out_dir}/clean_prices")
    return spark.read.parquet(version)


def stock_report_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily refresh: clean the feed, compute the report and replace it atomically."""
    out_dir = out_dir or dataset_dir(spark, base_dir, "tables")
    prices = read_table(spark, base_dir, "prices")
    store.replace_table(quarantined_prices(prices), f"{out_dir}/price_quarantine")
    version = store.replace_table(stock_report(clean_prices(prices)), f"{out_dir}/stock_report")
    return spark.read.parquet(version)


def trading_day_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return trading_day_return(_clean(spark, base_dir))


def calendar_month_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_returns(_clean(spark, base_dir))


def month_end_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_end_prices_of(_clean(spark, base_dir))


def return_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    return spreads(_clean(spark, base_dir))


def rolling_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return trailing_month_returns(_clean(spark, base_dir))


def cumulative_return_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth_index(_clean(spark, base_dir))


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return drawdowns(_clean(spark, base_dir))


def annual_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return volatility(_clean(spark, base_dir))


def benchmark_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_with_benchmark(_clean(spark, base_dir))


def monthly_return_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_return_ranking(_clean(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return return_quantiles(_clean(spark, base_dir))


def monthly_stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_report(_clean(spark, base_dir))


def price_gap_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_gaps(read_table(spark, base_dir, "prices"))


def price_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_quality(read_table(spark, base_dir, "prices"))


# Reference SQL (DuckDB dialect).

CLEAN_PRICES_SQL = """
SELECT series, day, arg_max(price, loaded_at) AS price, arg_max(volume, loaded_at) AS volume,
       MAX(loaded_at) AS loaded_at
FROM prices WHERE price > 0 GROUP BY series, day
"""

TRADING_DAY_RETURNS_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL})
SELECT series, day, price, price / LAG(price, 21) OVER (PARTITION BY series ORDER BY day) - 1 AS trading_day_return
FROM c
"""

STOCK_REPORT_REFRESH_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL})
SELECT series, day, price,
       price / LAG(price, 21) OVER w - 1 AS return_1m, price / LAG(price, 63) OVER w - 1 AS return_3m,
       price / LAG(price, 126) OVER w - 1 AS return_6m, price / LAG(price, 252) OVER w - 1 AS return_12m
FROM c WINDOW w AS (PARTITION BY series ORDER BY day)
"""

_MONTHLY_SQL = f"""
  SELECT series, date_trunc('month', day)::DATE AS month, MIN(day) AS first_day, MAX(day) AS last_day,
         arg_min(price, day) AS first_price, arg_max(price, day) AS last_price
  FROM ({CLEAN_PRICES_SQL}) c GROUP BY 1, 2
"""

CALENDAR_MONTH_RETURNS_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT a.series, a.month, a.first_day, a.last_day, a.last_price / a.first_price - 1 AS month_return,
       a.last_price / b.last_price - 1 AS prior_end_return
FROM m a LEFT JOIN m b ON b.series = a.series AND b.month = a.month - INTERVAL 1 MONTH
"""

MONTH_END_PRICES_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT series, month, last_day, last_price AS price FROM m
"""

RETURN_SPREADS_SQL = f"""
WITH m AS ({_MONTHLY_SQL}), r AS (SELECT series, month, last_price / first_price - 1 AS mr FROM m)
SELECT a.series, a.month, a.mr AS month_return, b.mr AS benchmark_return, a.mr - b.mr AS spread
FROM r a LEFT JOIN (SELECT * FROM r WHERE series = 'IDX-BROAD') b ON b.month = a.month
WHERE a.series <> 'IDX-BROAD'
"""

ROLLING_RETURNS_SQL = f"""
WITH m AS ({_MONTHLY_SQL}), n AS (SELECT unnest([3, 6, 12]) AS months)
SELECT a.series, a.month, n.months::INTEGER AS months, a.last_price / b.last_price - 1 AS rolling_return
FROM m a CROSS JOIN n
LEFT JOIN m b ON b.series = a.series AND b.month = a.month - to_months(n.months)
"""

CUMULATIVE_RETURN_INDEX_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL})
SELECT series, day, price / FIRST_VALUE(price) OVER (PARTITION BY series ORDER BY day) AS growth FROM c
"""

MAX_DRAWDOWN_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL}), d AS (
  SELECT series, day, 1 - price / MAX(price) OVER (PARTITION BY series ORDER BY day
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd FROM c
), m AS (SELECT series, MAX(dd) AS max_drawdown FROM d GROUP BY series)
SELECT m.series, m.max_drawdown, MIN(d.day) AS trough_day
FROM m JOIN d ON d.series = m.series AND d.dd = m.max_drawdown GROUP BY m.series, m.max_drawdown
"""

_DAILY_RETURNS_SQL = f"""
  SELECT * FROM (
    SELECT series, day, price / LAG(price) OVER (PARTITION BY series ORDER BY day) - 1 AS ret
    FROM ({CLEAN_PRICES_SQL}) c) WHERE ret IS NOT NULL
"""

ANNUAL_VOLATILITY_SQL = f"""
SELECT series, year(day)::INTEGER AS year, COUNT(ret) AS n_returns,
       STDDEV_SAMP(ret) * SQRT(252) AS annual_volatility
FROM ({_DAILY_RETURNS_SQL}) r GROUP BY 1, 2
"""

BENCHMARK_CORRELATION_SQL = f"""
WITH r AS ({_DAILY_RETURNS_SQL}), b AS (SELECT day, ret AS bret FROM r WHERE series = 'IDX-BROAD'),
s AS (SELECT DISTINCT series FROM ({CLEAN_PRICES_SQL}) WHERE series <> 'IDX-BROAD'),
p AS (
  SELECT r.series, COUNT(*) AS n_days, CORR(r.ret, b.bret) AS c,
         VAR_SAMP(r.ret) AS vx, VAR_SAMP(b.bret) AS vy
  FROM r JOIN b ON b.day = r.day WHERE r.series <> 'IDX-BROAD' GROUP BY r.series
)
SELECT s.series, COALESCE(p.n_days, 0) AS n_days,
       CASE WHEN p.n_days >= 2 AND p.vx > 0 AND p.vy > 0 THEN p.c END AS correlation
FROM s LEFT JOIN p ON p.series = s.series
"""

MONTHLY_RETURN_RANKING_SQL = f"""
WITH m AS ({_MONTHLY_SQL}), r AS (
  SELECT month, series, last_price / first_price - 1 AS month_return FROM m
), k AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY month ORDER BY month_return DESC)::BIGINT AS rank FROM r
  WHERE month_return IS NOT NULL
)
SELECT month, series, month_return, rank FROM k WHERE rank <= 10
"""

PRICE_DATA_QUALITY_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL}),
s AS (
  SELECT series, COUNT(*) AS rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM prices p2
           WHERE p2.series = p.series)) AS repeat_rows,
         COUNT(*) FILTER (WHERE price IS NULL) AS null_price_rows,
         COUNT(*) FILTER (WHERE price <= 0) AS nonpositive_price_rows
  FROM prices p GROUP BY series
),
cd AS (
  SELECT series, COUNT(*) AS corrected_days FROM (
    SELECT series, day FROM prices GROUP BY series, day HAVING COUNT(DISTINCT loaded_at) >= 2) GROUP BY series
),
cr AS (SELECT series, COUNT(*) AS clean_days, MIN(day) AS first_day, MAX(day) AS last_day FROM c GROUP BY series),
md AS (
  SELECT cr.series, COUNT(*) AS missing_days
  FROM cr JOIN c b ON b.series = 'IDX-BROAD' AND b.day BETWEEN cr.first_day AND cr.last_day
  WHERE NOT EXISTS (SELECT 1 FROM c x WHERE x.series = cr.series AND x.day = b.day)
  GROUP BY cr.series
)
SELECT s.series, s.rows, s.repeat_rows, s.null_price_rows, s.nonpositive_price_rows,
       COALESCE(cd.corrected_days, 0) AS corrected_days, COALESCE(cr.clean_days, 0) AS clean_days,
       cr.first_day, cr.last_day, COALESCE(md.missing_days, 0) AS missing_days
FROM s LEFT JOIN cd USING (series) LEFT JOIN cr USING (series) LEFT JOIN md USING (series)
"""

MONTHLY_STOCK_REPORT_SQL = f"""
WITH m AS ({_MONTHLY_SQL}),
r AS (
  SELECT a.series, a.month, a.last_day, a.last_price AS price, a.last_price / a.first_price - 1 AS month_return,
         a.last_price / p1.last_price - 1 AS prior_end_return,
         a.last_price / p3.last_price - 1 AS return_3m, a.last_price / p6.last_price - 1 AS return_6m,
         a.last_price / p12.last_price - 1 AS return_12m
  FROM m a
  LEFT JOIN m p1 ON p1.series = a.series AND p1.month = a.month - INTERVAL 1 MONTH
  LEFT JOIN m p3 ON p3.series = a.series AND p3.month = a.month - INTERVAL 3 MONTH
  LEFT JOIN m p6 ON p6.series = a.series AND p6.month = a.month - INTERVAL 6 MONTH
  LEFT JOIN m p12 ON p12.series = a.series AND p12.month = a.month - INTERVAL 12 MONTH
)
SELECT r.series, r.month, r.last_day, r.price, r.month_return, r.prior_end_return,
       b.month_return AS benchmark_return, r.month_return - b.month_return AS spread,
       r.return_3m, r.return_6m, r.return_12m
FROM r LEFT JOIN (SELECT month, month_return FROM r WHERE series = 'IDX-BROAD') b ON b.month = r.month
"""

PRICE_GAP_DAYS_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL}),
r AS (SELECT series, MIN(day) AS first_day, MAX(day) AS last_day FROM c GROUP BY series)
SELECT r.series, b.day
FROM r JOIN c b ON b.series = 'IDX-BROAD' AND b.day BETWEEN r.first_day AND r.last_day
WHERE NOT EXISTS (SELECT 1 FROM c x WHERE x.series = r.series AND x.day = b.day)
"""
