"""Each exact report equals its reference SQL run by DuckDB on the same tables."""

import pytest

from ledgerline.plans import buyers, investing, reports, sales, staff, trips
from tests.support import assert_same_bag, duckdb_rows, spark_rows

CASES = [
    (reports.case_sensitivity_report, reports.CASE_SENSITIVITY_REPORT_SQL),
    (investing.momentum_backtest, investing.MOMENTUM_BACKTEST_SQL),
    (investing.restated_stock_returns, investing.RESTATED_STOCK_RETURNS_SQL),
    (staff.top_earners_per_department, staff.TOP_EARNERS_PER_DEPARTMENT_SQL),
    (staff.department_salary_ranks, staff.DEPARTMENT_SALARY_RANKS_SQL),
    (staff.department_roster, staff.DEPARTMENT_ROSTER_SQL),
    (staff.department_salary_summary, staff.DEPARTMENT_SALARY_SUMMARY_SQL),
    (staff.employees_without_department, staff.EMPLOYEES_WITHOUT_DEPARTMENT_SQL),
    (staff.departments_without_employees, staff.DEPARTMENTS_WITHOUT_EMPLOYEES_SQL),
    (trips.daily_cancellation_rate, trips.DAILY_CANCELLATION_RATE_SQL),
    (trips.monthly_city_cancellation_rate, trips.MONTHLY_CITY_CANCELLATION_RATE_SQL),
    (trips.trips_with_party_status, trips.TRIPS_WITH_PARTY_STATUS_SQL),
    (trips.weekday_cancellation_rate, trips.WEEKDAY_CANCELLATION_RATE_SQL),
    (trips.daily_trip_status_counts, trips.DAILY_TRIP_STATUS_COUNTS_SQL),
    (trips.city_daily_trips, trips.CITY_DAILY_TRIPS_SQL),
    (trips.cancellation_exclusions, trips.CANCELLATION_EXCLUSIONS_SQL),
    (trips.trip_arrival_lag_report, trips.TRIP_ARRIVAL_LAG_REPORT_SQL),
    (trips.top_clients_per_city, trips.TOP_CLIENTS_PER_CITY_SQL),
    (buyers.buyers_without_orders, buyers.BUYERS_WITHOUT_ORDERS_SQL),
    (buyers.buyers_without_orders_not_in, buyers.BUYERS_WITHOUT_ORDERS_NOT_IN_SQL),
    (buyers.orphan_buyer_orders, buyers.ORPHAN_BUYER_ORDERS_SQL),
    (buyers.buyer_order_counts, buyers.BUYER_ORDER_COUNTS_SQL),
    (sales.daily_distinct_products, sales.DAILY_DISTINCT_PRODUCTS_SQL),
    (sales.product_sales_days, sales.PRODUCT_SALES_DAYS_SQL),
    (sales.weekly_distinct_products, sales.WEEKLY_DISTINCT_PRODUCTS_SQL),
    (reports.nightly_sql_reports, reports.NIGHTLY_SQL_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(spark_rows(job(spark, base)), duckdb_rows(sql, base))
