"""Approximate reports stay inside their error bounds; the model beats chance
on held-out trips and is calibrated in the large."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline.plans import model, prices, sales, staff, trips
from ledgerline.sources.tables import read_table


def _within(estimate, exact, rel):
    return abs(estimate - exact) <= rel * exact


def test_distinct_products_per_day_within_bound(spark, sf001):
    log = read_table(spark, sf001, "activities")
    exact = dict(log.groupBy("sell_date").agg(F.countDistinct("product")).collect())
    got = dict(sales.distinct_products_estimate(log).collect())
    assert got.keys() == exact.keys()
    assert all(_within(got[d], exact[d], 0.08) for d in exact)


def test_distinct_clients_per_city_month_within_bound(spark, sf001):
    t = read_table(spark, sf001, "trips")
    key = ["city_id", F.trunc("request_at", "month").alias("month")]
    exact = {(r[0], r[1]): r[2] for r in t.groupBy(*key).agg(F.countDistinct("client_id")).collect()}
    got = {(r.city_id, r.month): r.clients for r in trips.distinct_clients_estimate(t).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k], 0.08) for k in exact)


def _rank_bounds(sorted_values, q):
    n = len(sorted_values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return sorted_values[lo - 1], sorted_values[hi - 1]


def test_salary_quantiles_within_rank_bounds(spark, odd):
    emps = read_table(spark, odd, "employees")
    by_dept: dict = {}
    for r in emps.where("salary IS NOT NULL").select("dept_id", "salary").collect():
        by_dept.setdefault(r.dept_id, []).append(r.salary)
    for r in staff.salary_quantiles(emps).collect():
        values = sorted(by_dept[r.dept_id])
        assert r.salaried == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = _rank_bounds(values, q)
            assert lo <= est <= hi


def test_return_quantiles_within_rank_bounds(spark, sf001):
    clean = prices.clean_prices(read_table(spark, sf001, "prices"))
    rets: dict = {}
    for r in prices.daily_returns(clean).collect():
        rets.setdefault(r.series, []).append(r.ret)
    for r in prices.return_quantiles(clean).collect():
        values = sorted(rets[r.series])
        assert r.n_returns == len(values)
        for q, est in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo, hi = _rank_bounds(values, q)
            assert lo <= est <= hi


def test_top_products_within_error_bounds(spark, odd):
    log = read_table(spark, odd, "activities").where("product IS NOT NULL")
    counts = dict(log.groupBy("product").count().collect())
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = dict(sales.top_products(log).collect())
    assert len(got) == 20
    assert all(p in got for p, c in counts.items() if c > c20 + 0.001 * n)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_cancellation_model_on_held_out_trips(spark, sf001):
    t, users = read_table(spark, sf001, "trips"), read_table(spark, sf001, "app_users")
    scores = model.cancellation_scores(t, users)
    labels = model.labelled_trips(t).where(F.year("request_at") == 2024).select("trip_id", "label")
    joined = scores.join(labels, "trip_id", "right")
    assert joined.where("p_cancel IS NULL").count() == 0
    assert scores.count() == labels.count()
    assert joined.where("p_cancel < 0 OR p_cancel > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(joined)
    mean_p, share = joined.agg(F.avg("p_cancel"), F.avg("label")).first()
    assert auc >= 0.6
    assert abs(mean_p - share) <= 0.02
