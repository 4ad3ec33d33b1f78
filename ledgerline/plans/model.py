"""Chance that a trip is cancelled, learned from what is known at request time.

Features per trip: the city, client and driver (each target-encoded), the
request weekday, and the parties' user rows (role match and ban flag). The
high-cardinality keys are encoded as smoothed cancellation rates. Training
rows get out-of-fold encodings (rates computed without the row's own fold),
so a row's label never leaks into its own features; scored rows use the rates
of the whole training period. A logistic regression (Spark ML, trained with
distributed tree aggregation) combines the features; being fitted with an
intercept on the training rows it is calibrated in the large.

All encodings are keyed aggregations followed by joins on the key, so the
hot corporate client is pre-aggregated map-side and its join is split by
adaptive execution when the encoding table is too large to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.trips import VALID_STATUSES
from ledgerline.session import run_dir
from ledgerline.sources.tables import read_tables

TRAIN_BEFORE = dt.date(2024, 1, 1)
SCORE_YEAR = 2024
FOLDS = 5
SMOOTHING = 20.0
ENCODED_KEYS = ("city_id", "client_id", "driver_id", "dow")


def labelled_trips(trips: DataFrame) -> DataFrame:
    """Distinct trips with a known outcome, labelled 1 when cancelled.

    Rows that share a trip_id are copies, so only what the model reads is
    moved to tell them apart, and no trip without a known outcome."""
    known = trips.where(F.col("status").isin(*VALID_STATUSES)).select(
        "trip_id", "client_id", "driver_id", "city_id", "request_at", (F.col("status") != "completed").alias("label"))
    return known.dropDuplicates(["trip_id"]).withColumn("label", F.col("label").cast("double"))


def request_features(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Request-time columns: weekday, weekend flag, and per party whether a
    user of the right role exists and whether it is flagged as banned."""
    clients = users.where(F.col("role") == "client").select(
        F.col("user_id").alias("client_id"), F.col("banned").alias("c_banned"))
    drivers = users.where(F.col("role") == "driver").select(
        F.col("user_id").alias("driver_id"), F.col("banned").alias("d_banned"))
    dow = F.dayofweek("request_at")
    return (trips.join(clients, "client_id", "left").join(drivers, "driver_id", "left").select(
        "trip_id", "request_at", "city_id", F.coalesce("client_id", F.lit(-1)).alias("client_id"),
        F.coalesce("driver_id", F.lit(-1)).alias("driver_id"), dow.alias("dow"), "label",
        dow.isin(1, 7).cast("double").alias("weekend"),
        F.col("c_banned").isNotNull().cast("double").alias("client_known"),
        F.col("d_banned").isNotNull().cast("double").alias("driver_known"),
        (F.col("c_banned") == "Yes").cast("double").alias("client_banned"),
        (F.col("d_banned") == "Yes").cast("double").alias("driver_banned")).fillna(0.0, subset=[
            "client_banned", "driver_banned"]))


def _logit(p):
    clipped = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(clipped / (1 - clipped))


def key_counts(train: DataFrame) -> DataFrame:
    """Trips (n_fold) and cancelled ones (s_fold) per key column, its value and
    fold, for all key columns in one pass over the training rows."""
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.col(k).cast("long").alias("value"))
                               for k in ENCODED_KEYS])).alias("key")
    return train.select(keys, "fold", "label").groupBy("key.name", "key.value", "fold").agg(
        F.count(F.lit(1)).alias("n_fold"), F.sum("label").alias("s_fold"))


def key_encodings(counts: DataFrame, key: str, prior, m: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Smoothed cancellation rate of ``key`` as a logit: per (key, fold)
    computed without that fold, for training rows, and per key over all of
    training, for scored rows. ``counts`` are those of ``key_counts``."""
    per_fold = counts.where(F.col("name") == key).select(F.col("value").alias(key), "fold", "n_fold", "s_fold")
    totals = per_fold.groupBy(key).agg(F.sum("n_fold").alias("n_all"), F.sum("s_fold").alias("s_all"))
    col = f"enc_{key}"
    rest_rate = (F.col("s_all") - F.col("s_fold") + m * prior) / (F.col("n_all") - F.col("n_fold") + m)
    oof = per_fold.join(totals, key).select(key, "fold", _logit(rest_rate).alias(col))
    full = totals.select(key, _logit((F.col("s_all") + m * prior) / (F.col("n_all") + m)).alias(col))
    return oof, full


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cancellation_scores(trips: DataFrame, users: DataFrame, train_before: dt.date = TRAIN_BEFORE,
                        score_year: int = SCORE_YEAR) -> DataFrame:
    """Fit on trips requested before ``train_before``; return (trip_id,
    p_cancel) for labelled trips requested in ``score_year``.

    The labelled feature rows are written to the shared folder once, and so are the counts behind all encodings. Later
    steps read only the columns and rows they need, and outlive lost executors.
    """
    rows = (request_features(labelled_trips(trips), users)
            .where((F.col("request_at") < F.lit(train_before)) | (F.year("request_at") == score_year))
            .withColumn("fold", F.pmod(F.xxhash64("trip_id"), F.lit(FOLDS))))
    rows = _written(rows, "trip-features")
    train = rows.where(F.col("request_at") < F.lit(train_before))
    score = rows.where(F.year("request_at") == score_year)
    counts = _written(key_counts(train), "trip-key-counts")
    cancelled, known = counts.where(F.col("name") == ENCODED_KEYS[0]).agg(F.sum("s_fold"), F.sum("n_fold")).first()
    prior = float(cancelled / known)
    for key in ENCODED_KEYS:
        oof, full = key_encodings(counts, key, prior)
        train = train.join(oof, [key, "fold"], "left")
        score = score.join(full, key, "left").withColumn(
            f"enc_{key}", F.coalesce(F.col(f"enc_{key}"), _logit(F.lit(prior))))
    features = [f"enc_{k}" for k in ENCODED_KEYS] + ["weekend", "client_known", "driver_known",
                                                     "client_banned", "driver_banned"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    fit_input = assembler.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = LogisticRegression(maxIter=50, regParam=1e-4, labelCol="label").fit(fit_input)
    finally:
        fit_input.unpersist()
    scored = fitted.transform(assembler.transform(score))
    return scored.select("trip_id", vector_to_array("probability")[1].alias("p_cancel"))


def trip_cancellation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return cancellation_scores(*read_tables(spark, base_dir, "trips", "app_users"))
