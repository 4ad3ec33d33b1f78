"""The nightly relational report batch, and how much case matters to it.

The batch runs the four core reports and replaces one output table per report. Each
table is replaced atomically (a new committed version), one after the other,
so a failure part-way leaves every earlier table of the run fully replaced
and every later one untouched. Rerunning on the same input writes the same
rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.collation import CASELESS
from ledgerline.plans import buyers, sales, staff, trips
from ledgerline.session import dataset_dir
from ledgerline.sources import store
from ledgerline.sources.tables import read_tables

NIGHTLY_REPORTS = {
    "top_earners_per_department": staff.top_earners_per_department,
    "daily_cancellation_rate": trips.daily_cancellation_rate,
    "buyers_without_orders": buyers.buyers_without_orders,
    "daily_distinct_products": sales.daily_distinct_products,
}


def nightly_sql_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each report to ``out_dir/<report>``; return (report, rows written)."""
    out_dir = out_dir or dataset_dir(spark, base_dir, "reports")
    counts = []
    for name, job in NIGHTLY_REPORTS.items():
        version = store.replace_table(job(spark, base_dir), f"{out_dir}/{name}")
        counts.append(spark.read.parquet(version).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)


NIGHTLY_SQL_REPORTS_SQL = f"""
SELECT 'top_earners_per_department' AS report, (SELECT COUNT(*) FROM ({staff.TOP_EARNERS_PER_DEPARTMENT_SQL})) AS rows
UNION ALL SELECT 'daily_cancellation_rate', (SELECT COUNT(*) FROM ({trips.DAILY_CANCELLATION_RATE_SQL}))
UNION ALL SELECT 'buyers_without_orders', (SELECT COUNT(*) FROM ({buyers.BUYERS_WITHOUT_ORDERS_SQL}))
UNION ALL SELECT 'daily_distinct_products', (SELECT COUNT(*) FROM ({sales.DAILY_DISTINCT_PRODUCTS_SQL}))
"""


def compare_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: the rows of ``left`` and of ``right``, and how many on each side
    have no equal row left on the other. NULLs are equal, repeated rows pair off
    one to one. Both sides are counted in one aggregation."""
    columns = left.columns
    rows = (left.withColumns({"in_left": F.lit(1), "in_right": F.lit(0)})
            .unionByName(right.withColumns({"in_left": F.lit(0), "in_right": F.lit(1)})))
    counts = rows.groupBy(*columns).agg(F.sum("in_left").alias("l"), F.sum("in_right").alias("r"))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return counts.agg(total(F.col("l")).alias("left_rows"), total(F.col("r")).alias("right_rows"),
                      total(F.greatest(F.col("l") - F.col("r"), F.lit(0))).alias("only_left"),
                      total(F.greatest(F.col("r") - F.col("l"), F.lit(0))).alias("only_right"))


def _reports(spark: SparkSession, base_dir: str, collation: str | None) -> dict[str, DataFrame]:
    departments, employees, all_trips, users, activities = read_tables(
        spark, base_dir, "departments", "employees", "trips", "app_users", "activities")
    return {
        "top_earners_per_department": staff.rank_top_earners(departments, employees, collation=collation),
        "daily_cancellation_rate": trips.cancellation_rate_by_day(all_trips, users, collation=collation),
        "daily_distinct_products": sales.daily_product_rollup(activities, collation),
    }


def case_sensitivity_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far three reports change when text is compared without case.

    A database's default collation decides whether 'Sales' and 'sales' are one
    department; this shows what depends on it. Each caseless report is written
    to its own table ``<report>_caseless``. Returns, per report, the rows of both
    results and those without an equal on the other side. Of the daily products,
    only days and counts are compared, as a list may hold either spelling.
    """
    out_dir = out_dir or dataset_dir(spark, base_dir, "reports")
    found = []
    for name, caseless in _reports(spark, base_dir, CASELESS).items():
        plain = caseless.select(*[F.collate(c, "UTF8_BINARY").alias(c) if "string" in t else F.col(c) for c, t in caseless.dtypes])
        written = spark.read.parquet(store.replace_table(plain, f"{out_dir}/{name}_caseless"))
        exact = _reports(spark, base_dir, None)[name]
        columns = [c for c in exact.columns if c != "distinct_products_sold"]
        found.append(compare_results(exact.select(*columns), written.select(*columns)).toDF(
            "exact_rows", "caseless_rows", "only_exact", "only_caseless").select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, found)


_PRODUCT_COUNTS_SQL = """
SELECT sell_date, count(*) AS n FROM (SELECT DISTINCT sell_date, {product} AS product FROM activities) GROUP BY sell_date
"""
_CASELESS_USERS_SQL = trips.DAILY_CANCELLATION_RATE_SQL.replace("u.role", "lower(u.role)").replace(
    "u.banned = 'No'", "lower(u.banned) = 'no'").replace("contains(status", "contains(lower(status)")


def _difference_sql(name: str, exact: str, caseless: str) -> str:
    return f"""
SELECT '{name}' AS report, (SELECT count(*) FROM ({exact})) AS exact_rows, (SELECT count(*) FROM ({caseless})) AS caseless_rows,
       (SELECT count(*) FROM (({exact}) EXCEPT ALL ({caseless}))) AS only_exact,
       (SELECT count(*) FROM (({caseless}) EXCEPT ALL ({exact}))) AS only_caseless
"""


CASE_SENSITIVITY_REPORT_SQL = " UNION ALL ".join([
    _difference_sql("top_earners_per_department", staff.TOP_EARNERS_PER_DEPARTMENT_SQL,
                    staff.TOP_EARNERS_PER_DEPARTMENT_SQL.replace("PARTITION BY dname", "PARTITION BY lower(dname)")),
    _difference_sql("daily_cancellation_rate", trips.DAILY_CANCELLATION_RATE_SQL, _CASELESS_USERS_SQL),
    _difference_sql("daily_distinct_products", _PRODUCT_COUNTS_SQL.format(product="product"),
                    _PRODUCT_COUNTS_SQL.format(product="lower(product)")),
])
