"""Trip service reports over ``trips`` and ``app_users``.

Parties are looked up by id in the user table filtered to a role. The user
side is a dimension: Spark broadcasts it when its measured size is under the
broadcast threshold and otherwise sort-merge joins, with adaptive execution
splitting the hot client key (one corporate account makes about a tenth of all
trips). The trip load, which moves whole rows, hashes the users of each task
instead. Every aggregate is keyed by day, month or city, so partial aggregation
shrinks each map task's output to one row per key before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.collation import comparing
from ledgerline.functions.dates import month_start
from ledgerline.functions.sketches import SKETCH_LG_K, distinct_estimate
from ledgerline.functions.ratios import round_half_up_ratio, safe_ratio
from ledgerline.operators.ranking import top_k_with_ties
from ledgerline.session import dataset_dir
from ledgerline.sources import store
from ledgerline.sources.tables import read_table, read_tables

VALID_STATUSES = ("completed", "cancelled_by_driver", "cancelled_by_client")
DEFAULT_RANGE = (dt.date(2019, 1, 1), dt.date(2024, 12, 31))
TRIP_COLUMNS = ["trip_id", "client_id", "driver_id", "city_id", "status", "request_at", "ingested_at"]


def is_cancelled(status: Column) -> Column:
    """True when the status mentions 'cancelled' (case-sensitive); NULL stays NULL."""
    return status.contains("cancelled")


def role_users(users: DataFrame, role: str, id_name: str, flag_name: str | None = None) -> DataFrame:
    """Users of exactly ``role`` as (id_name[, flag_name = banned])."""
    cols = [F.col("user_id").alias(id_name)]
    if flag_name:
        cols.append(F.col("banned").alias(flag_name))
    return users.where(F.col("role") == role).select(*cols)


def eligible_trips(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Trips whose client and driver are known, correctly roled and not banned.

    Semi joins: a trip is kept once, whatever the user table holds.
    """
    ok = users.where(F.col("banned") == "No")
    clients = role_users(ok, "client", "__cid")
    drivers = role_users(ok, "driver", "__did")
    return (trips.join(clients, trips["client_id"] == clients["__cid"], "left_semi")
                 .join(drivers, trips["driver_id"] == drivers["__did"], "left_semi"))


def with_party_status(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Each trip with its client's and driver's ban flag, looked up by role."""
    clients = role_users(users, "client", "__cid", "client_banned")
    drivers = role_users(users, "driver", "__did", "driver_banned")
    joined = (trips.join(clients, trips["client_id"] == clients["__cid"], "left")
                   .join(drivers, trips["driver_id"] == drivers["__did"], "left"))
    return joined.select(*TRIP_COLUMNS[:-1], "client_banned", "driver_banned")


def cancellation_rate_by_day(trips: DataFrame, users: DataFrame,
                             lo: dt.date = DEFAULT_RANGE[0], hi: dt.date = DEFAULT_RANGE[1],
                             collation: str | None = None) -> DataFrame:
    """Share of eligible trips cancelled per request day, rounded half up to 2 places.

    Roles, ban flags and statuses must match exactly, or by ``collation`` if given.
    """
    trips, users = comparing(trips, collation, "status"), comparing(users, collation, "role", "banned")
    in_range = trips.where(F.col("request_at").between(F.lit(lo), F.lit(hi)))
    daily = eligible_trips(in_range, users).groupBy("request_at").agg(
        F.count("status").alias("n"),
        F.count_if(is_cancelled(F.col("status"))).alias("c"))
    return daily.select(F.col("request_at").alias("day"),
                        round_half_up_ratio(F.col("c"), F.col("n")).alias("cancellation_rate"))


def cancellation_rate_by_city_month(trips: DataFrame, users: DataFrame) -> DataFrame:
    monthly = eligible_trips(trips, users).groupBy(
        "city_id", month_start(F.col("request_at")).alias("month")).agg(
        F.count("status").alias("eligible"),
        F.count_if(is_cancelled(F.col("status"))).alias("cancelled"))
    return monthly.select("city_id", "month", "eligible", "cancelled",
                          safe_ratio(F.col("cancelled"), F.col("eligible")).alias("cancellation_rate"))


def cancellation_rate_by_weekday(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Eligible trips with a status, cancelled ones and their share per ISO
    weekday of the request (1 = Monday .. 7 = Sunday)."""
    weekday = ((F.dayofweek("request_at") + 5) % 7 + 1).alias("weekday")
    counts = eligible_trips(trips, users).groupBy(weekday).agg(
        F.count("status").alias("eligible"), F.count_if(is_cancelled(F.col("status"))).alias("cancelled"))
    return counts.select("weekday", "eligible", "cancelled",
                         safe_ratio(F.col("cancelled"), F.col("eligible")).alias("cancellation_rate"))


def status_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("request_at", "status").agg(F.count(F.lit(1)).alias("trips"))


def city_day_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("city_id", "request_at").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(is_cancelled(F.col("status"))).alias("cancelled"),
        F.countDistinct("client_id").alias("clients"))


def _not_cleared(flag: str) -> Column:
    """A ban flag that is anything but exactly 'No', NULL included."""
    return F.col(flag).isNull() | (F.col(flag) != "No")


def exclusion_reasons(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Per request day, trips by the first reason the cancellation report drops them."""
    parties = (trips.join(role_users(users, "client", "__cid", "__cban"),
                          trips["client_id"] == F.col("__cid"), "left")
                    .join(role_users(users, "driver", "__did", "__dban"),
                          trips["driver_id"] == F.col("__did"), "left"))
    reason = (F.when(F.col("__cid").isNull(), "client_unknown")
               .when(F.col("__did").isNull(), "driver_unknown")
               .when(_not_cleared("__cban"), "client_banned")
               .when(_not_cleared("__dban"), "driver_banned")
               .when(F.col("status").isNull(), "no_status")
               .otherwise("counted"))
    return parties.groupBy("request_at", reason.alias("reason")).agg(F.count(F.lit(1)).alias("trips"))


def arrival_lag_bands(trips: DataFrame) -> DataFrame:
    """Per request day, rows by how long after the request day they arrived."""
    day_us = 86_400 * 1_000_000
    # midnight (UTC) of the request day from the day number, whatever the session time zone
    lag = F.unix_micros(F.col("ingested_at")) - F.unix_date(F.col("request_at")).cast("long") * day_us
    banded = trips.select("request_at", lag.alias("lag"))
    return banded.groupBy("request_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") < day_us).alias("within_1d"),
        F.count_if((F.col("lag") >= day_us) & (F.col("lag") < 7 * day_us)).alias("within_7d"),
        F.count_if(F.col("lag") >= 7 * day_us).alias("later"),
        F.floor(F.max("lag") / F.lit(day_us)).cast("long").alias("max_lag_days"))


def top_clients(trips: DataFrame, k: int = 3) -> DataFrame:
    counts = trips.where(F.col("client_id").isNotNull()).groupBy("city_id", "client_id").agg(
        F.count(F.lit(1)).alias("trips"))
    return top_k_with_ties(counts, ["city_id"], "trips", k, "rank").select(
        "city_id", "client_id", "trips", "rank")


def distinct_clients_estimate(trips: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch estimate of distinct clients per city and month (see ``distinct_estimate``)."""
    return trips.groupBy("city_id", month_start(F.col("request_at")).alias("month")).agg(
        distinct_estimate("client_id", lg_k).alias("clients"))


def judge_trip_load(trips: DataFrame, users: DataFrame) -> DataFrame:
    """All trip rows, copies included, with a quarantine reason (NULL for a valid trip).

    Reasons, first that applies: bad_status, missing_party, unknown_party.
    The users of a task are hashed and its trips stream past them, so a client
    with a large share of all trips fills no task's memory. Users are joined
    as they are, which lets adaptive execution split that client's trips; a
    user listed twice only adds copies.
    """
    clients = users.select(F.col("user_id").alias("__cid")).hint("shuffle_hash")
    drivers = users.select(F.col("user_id").alias("__did")).hint("shuffle_hash")
    looked_up = (trips.select(*TRIP_COLUMNS)
                 .join(clients, F.col("client_id") == F.col("__cid"), "left")
                 .join(drivers, F.col("driver_id") == F.col("__did"), "left"))
    reason = (F.when(~F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False)), "bad_status")
               .when(F.col("client_id").isNull() | F.col("driver_id").isNull(), "missing_party")
               .when(F.col("__cid").isNull() | F.col("__did").isNull(), "unknown_party"))
    return looked_up.select(*TRIP_COLUMNS, reason.alias("reason"))


def classify_trip_load(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct trips with their quarantine reason (see ``judge_trip_load``).

    Rows sharing a trip_id are copies, so one row per trip_id is kept. They are
    brought together first: sorting each task's input to drop copies early
    would cost more memory than the few copies save.
    """
    return judge_trip_load(trips, users).repartition("trip_id").dropDuplicates(["trip_id"])


def load_clean_trips(trips: DataFrame, users: DataFrame, out_dir: str) -> str:
    """Write all distinct trips as a new version of the table ``trip_load``,
    valid ones apart from the quarantine, and return its path. One write
    classifies each trip once, and both parts change together."""
    judged = judge_trip_load(trips, users).withColumn("valid", F.col("reason").isNull())
    # Copies are equally valid; with ``valid`` as first key, one sort serves the dropping of copies and the write.
    distinct = judged.repartition("trip_id").dropDuplicates(["valid", "trip_id"])
    return store.replace_table(distinct, f"{out_dir}/trip_load", partition_by=["valid"])


def _trip_load(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema("trip_id long, client_id long, driver_id long, city_id long, status string, "
                             "request_at date, ingested_at timestamp, reason string, valid boolean").parquet(version)


def clean_trips(spark: SparkSession, version: str) -> DataFrame:
    """The valid trips of a version written by ``load_clean_trips``."""
    return _trip_load(spark, version).where("valid").select(*TRIP_COLUMNS)


def trip_quarantine(spark: SparkSession, version: str) -> DataFrame:
    """The trips that are not valid, with the reason."""
    return _trip_load(spark, version).where("NOT valid").drop("valid")


# Job entry points.

def daily_cancellation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return cancellation_rate_by_day(*read_tables(spark, base_dir, "trips", "app_users"))


def monthly_city_cancellation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return cancellation_rate_by_city_month(*read_tables(spark, base_dir, "trips", "app_users"))


def weekday_cancellation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return cancellation_rate_by_weekday(*read_tables(spark, base_dir, "trips", "app_users"))


def trips_with_party_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_party_status(*read_tables(spark, base_dir, "trips", "app_users"))


def daily_trip_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_counts(read_table(spark, base_dir, "trips"))


def city_daily_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_day_counts(read_table(spark, base_dir, "trips"))


def cancellation_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    return exclusion_reasons(*read_tables(spark, base_dir, "trips", "app_users"))


def trip_arrival_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_lag_bands(read_table(spark, base_dir, "trips"))


def top_clients_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_clients(read_table(spark, base_dir, "trips"))


def approx_distinct_clients_per_city_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_clients_estimate(read_table(spark, base_dir, "trips"))


def trips_clean_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw trips into the clean trip table (replaced atomically) and the
    quarantine; return the clean table as written."""
    out_dir = out_dir or dataset_dir(spark, base_dir, "tables")
    return clean_trips(spark, load_clean_trips(*read_tables(spark, base_dir, "trips", "app_users"), out_dir))


# Reference SQL (DuckDB dialect).

_ELIGIBLE_SQL = """
  SELECT t.* FROM trips t
  WHERE EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = t.client_id AND u.role = 'client' AND u.banned = 'No')
    AND EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = t.driver_id AND u.role = 'driver' AND u.banned = 'No')
"""

DAILY_CANCELLATION_RATE_SQL = f"""
WITH e AS ({_ELIGIBLE_SQL}), d AS (
  SELECT request_at, COUNT(status) AS n, COUNT(*) FILTER (WHERE contains(status, 'cancelled')) AS c
  FROM e WHERE request_at BETWEEN DATE '2019-01-01' AND DATE '2024-12-31' GROUP BY request_at
)
SELECT request_at AS day, ((200 * c + n) // NULLIF(2 * n, 0)) / 100.0 AS cancellation_rate FROM d
"""

MONTHLY_CITY_CANCELLATION_RATE_SQL = f"""
WITH e AS ({_ELIGIBLE_SQL})
SELECT city_id, date_trunc('month', request_at)::DATE AS month, COUNT(status) AS eligible,
       COUNT(*) FILTER (WHERE contains(status, 'cancelled')) AS cancelled,
       (COUNT(*) FILTER (WHERE contains(status, 'cancelled')))::DOUBLE / NULLIF(COUNT(status), 0) AS cancellation_rate
FROM e GROUP BY 1, 2
"""

WEEKDAY_CANCELLATION_RATE_SQL = f"""
WITH e AS ({_ELIGIBLE_SQL})
SELECT isodow(request_at)::INTEGER AS weekday, COUNT(status) AS eligible,
       COUNT(*) FILTER (WHERE contains(status, 'cancelled')) AS cancelled,
       (COUNT(*) FILTER (WHERE contains(status, 'cancelled')))::DOUBLE / NULLIF(COUNT(status), 0) AS cancellation_rate
FROM e GROUP BY 1
"""

TRIPS_WITH_PARTY_STATUS_SQL = """
SELECT t.trip_id, t.client_id, t.driver_id, t.city_id, t.status, t.request_at,
       c.banned AS client_banned, d.banned AS driver_banned
FROM trips t
LEFT JOIN (SELECT * FROM app_users WHERE role = 'client') c ON c.user_id = t.client_id
LEFT JOIN (SELECT * FROM app_users WHERE role = 'driver') d ON d.user_id = t.driver_id
"""

DAILY_TRIP_STATUS_COUNTS_SQL = """
SELECT request_at, status, COUNT(*) AS trips FROM trips GROUP BY request_at, status
"""

CITY_DAILY_TRIPS_SQL = """
SELECT city_id, request_at, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE contains(status, 'cancelled')) AS cancelled,
       COUNT(DISTINCT client_id) AS clients
FROM trips GROUP BY city_id, request_at
"""

CANCELLATION_EXCLUSIONS_SQL = """
WITH p AS (
  SELECT t.request_at, t.status, c.user_id AS cid, c.banned AS cban, d.user_id AS did, d.banned AS dban
  FROM trips t
  LEFT JOIN (SELECT * FROM app_users WHERE role = 'client') c ON c.user_id = t.client_id
  LEFT JOIN (SELECT * FROM app_users WHERE role = 'driver') d ON d.user_id = t.driver_id
)
SELECT request_at,
       CASE WHEN cid IS NULL THEN 'client_unknown'
            WHEN did IS NULL THEN 'driver_unknown'
            WHEN cban IS DISTINCT FROM 'No' THEN 'client_banned'
            WHEN dban IS DISTINCT FROM 'No' THEN 'driver_banned'
            WHEN status IS NULL THEN 'no_status'
            ELSE 'counted' END AS reason,
       COUNT(*) AS trips
FROM p GROUP BY 1, 2
"""

TRIP_ARRIVAL_LAG_REPORT_SQL = """
WITH l AS (
  SELECT request_at, epoch_us(ingested_at) - epoch_us(request_at::TIMESTAMP) AS lag FROM trips
)
SELECT request_at, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag < 86400000000) AS within_1d,
       COUNT(*) FILTER (WHERE lag >= 86400000000 AND lag < 7 * 86400000000) AS within_7d,
       COUNT(*) FILTER (WHERE lag >= 7 * 86400000000) AS later,
       floor(MAX(lag) / 86400000000)::BIGINT AS max_lag_days
FROM l GROUP BY request_at
"""

TOP_CLIENTS_PER_CITY_SQL = """
WITH c AS (
  SELECT city_id, client_id, COUNT(*) AS trips FROM trips WHERE client_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY city_id ORDER BY trips DESC)::BIGINT AS rank FROM c
)
SELECT city_id, client_id, trips, rank FROM r WHERE rank <= 3
"""

TRIPS_CLEAN_LOAD_SQL = """
WITH d AS (SELECT DISTINCT trip_id, client_id, driver_id, city_id, status, request_at, ingested_at FROM trips)
SELECT * FROM d
WHERE status IN ('completed', 'cancelled_by_driver', 'cancelled_by_client')
  AND client_id IN (SELECT user_id FROM app_users) AND driver_id IN (SELECT user_id FROM app_users)
"""
