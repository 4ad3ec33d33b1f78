"""Price-return reports equal their reference SQL run by DuckDB."""

import pytest

from ledgerline.plans import prices
from ledgerline.sources.tables import read_table
from tests.support import assert_same_bag, duckdb_rows, spark_rows

CASES = [
    (prices.trading_day_returns, prices.TRADING_DAY_RETURNS_SQL),
    (prices.calendar_month_returns, prices.CALENDAR_MONTH_RETURNS_SQL),
    (prices.month_end_prices, prices.MONTH_END_PRICES_SQL),
    (prices.return_spreads, prices.RETURN_SPREADS_SQL),
    (prices.rolling_returns, prices.ROLLING_RETURNS_SQL),
    (prices.cumulative_return_index, prices.CUMULATIVE_RETURN_INDEX_SQL),
    (prices.max_drawdown, prices.MAX_DRAWDOWN_SQL),
    (prices.annual_volatility, prices.ANNUAL_VOLATILITY_SQL),
    (prices.benchmark_correlation, prices.BENCHMARK_CORRELATION_SQL),
    (prices.monthly_return_ranking, prices.MONTHLY_RETURN_RANKING_SQL),
    (prices.price_data_quality, prices.PRICE_DATA_QUALITY_SQL),
    (prices.monthly_stock_report, prices.MONTHLY_STOCK_REPORT_SQL),
    (prices.price_gap_days, prices.PRICE_GAP_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_report_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(spark_rows(job(spark, base)), duckdb_rows(sql, base), float_tol=1e-9)


def test_clean_prices_matches_sql(spark, sf001):
    got = prices.clean_prices(read_table(spark, sf001, "prices"))
    assert_same_bag(spark_rows(got), duckdb_rows(prices.CLEAN_PRICES_SQL, sf001))


def test_stock_report_refresh_writes_and_reruns(spark, sf001, scratch):
    first = spark_rows(prices.stock_report_refresh(spark, sf001, out_dir=scratch))
    again = spark_rows(prices.stock_report_refresh(spark, sf001, out_dir=scratch))
    assert_same_bag(first, duckdb_rows(prices.STOCK_REPORT_REFRESH_SQL, sf001))
    assert_same_bag(first, again)
