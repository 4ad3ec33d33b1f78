"""Campaign and cohort reports against their SQL, on plain and odd rows."""

import pytest

from ledgerline.plans import buyers, campaigns
from tests.support import assert_same_bag, duckdb_rows, spark_rows

REPORTS = [(campaigns.campaign_performance, campaigns.CAMPAIGN_PERFORMANCE_SQL),
           (campaigns.marketing_channel_report, campaigns.MARKETING_CHANNEL_REPORT_SQL),
           (buyers.buyer_cohort_retention, buyers.BUYER_COHORT_RETENTION_SQL)]


@pytest.mark.parametrize("report,sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_reports_match_sql(spark, sf001, odd, report, sql):
    for base in (sf001, odd):
        assert_same_bag(spark_rows(report(spark, base)), duckdb_rows(sql, base))


def test_cohort_months_do_not_depend_on_the_session_time_zone(spark, data_root):
    base = f"{data_root}/sf0.1"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_bag(spark_rows(buyers.buyer_cohort_retention(spark, base)), duckdb_rows(buyers.BUYER_COHORT_RETENTION_SQL, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
