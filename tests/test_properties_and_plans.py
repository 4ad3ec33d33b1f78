"""Properties that must hold for any input, and the shape of the physical plans."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.absence import not_exists, not_in
from ledgerline.operators.ranking import dense_rank_desc
from ledgerline.plans import buyers, prices, sales, sheets, staff, trips
from ledgerline.plans.model import labelled_trips
from ledgerline.sources.tables import SCHEMAS

KEYS = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=KEYS, right=KEYS)
def test_not_exists_equals_not_in_on_non_null_keys(spark, left, right):
    l_df = spark.createDataFrame([(v,) for v in left], "k long")
    r_df = spark.createDataFrame([(v,) for v in right], "k long")
    a = sorted(r.k for r in not_exists(l_df, r_df, "k", "k").collect() if r.k is not None)
    b = sorted(r.k for r in not_in(l_df, r_df, "k", "k").collect() if r.k is not None)
    expected = sorted(v for v in left if v is not None and v not in {x for x in right if x is not None})
    assert a == b == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 5))),
                     max_size=20))
def test_dense_rank_matches_definition(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    got = sorted((r.g or "", -1 if r.v is None else r.v, r.rank) for r in dense_rank_desc(df, ["g"], "v").collect())
    expected = []
    for g, v in rows:
        values = {x for h, x in rows if h == g}
        non_null = sorted((x for x in values if x is not None), reverse=True)
        rank = len(non_null) + 1 if v is None else non_null.index(v) + 1
        expected.append((g or "", -1 if v is None else v, rank))
    assert got == sorted(expected)


def test_results_do_not_depend_on_partitioning(spark, odd):
    from ledgerline.sources.tables import read_table
    emps, depts = read_table(spark, odd, "employees"), read_table(spark, odd, "departments")
    log = read_table(spark, odd, "activities")
    one = sorted(map(tuple, staff.rank_top_earners(depts.repartition(1), emps.repartition(1)).collect()), key=str)
    many = sorted(map(tuple, staff.rank_top_earners(depts.repartition(7), emps.repartition(13)).collect()), key=str)
    assert one == many
    a = sorted(map(tuple, sales.daily_product_rollup(log.repartition(1)).collect()), key=str)
    b = sorted(map(tuple, sales.daily_product_rollup(log.repartition(11, "product")).collect()), key=str)
    assert a == b


RELATIONAL_JOBS = [
    staff.top_earners_per_department, staff.department_salary_ranks, staff.department_roster,
    staff.department_salary_summary, trips.daily_cancellation_rate, trips.cancellation_exclusions,
    trips.top_clients_per_city, trips.city_daily_trips, buyers.buyers_without_orders,
    buyers.buyers_without_orders_not_in, sales.daily_distinct_products, sales.weekly_distinct_products,
    prices.trading_day_returns, prices.rolling_returns, prices.max_drawdown, prices.benchmark_correlation,
    prices.price_data_quality, prices.monthly_stock_report, sheets.select_columns, sheets.trim_after_blank_row,
    sheets.lookup_with_fallback, sheets.sheet_quality_report, sheets.column_kind_profile,
]


@pytest.mark.parametrize("job", RELATIONAL_JOBS, ids=[j.__name__ for j in RELATIONAL_JOBS])
def test_relational_plans_stay_in_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only the final merge of a global aggregate: one partial row per task
            assert "HashAggregate(keys=[]" in lines[i + 1], line
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = trips.daily_cancellation_rate(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(request_at), GreaterThanOrEqual(request_at,2019-01-01)" in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_declared_schemas_cover_the_tables(spark, sf001):
    for name, schema in SCHEMAS.items():
        stored = spark.read.parquet(f"{sf001}/{name}.parquet").schema
        assert [f.name for f in stored] == [f.name for f in schema]


@pytest.mark.parametrize("job", [staff.top_earners_per_department, staff.department_salary_ranks])
def test_salary_ranks_read_the_employees_twice(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert executed.count("/employees.parquet") == 2


def test_trip_model_moves_only_what_it_reads(spark):
    day, at = dt.date(2023, 5, 1), dt.datetime(2023, 5, 2)
    rows = [(1, 7, 8, 3, "completed", day, at)] * 2 + [(2, None, 8, 3, "cancelled_by_client", day, at), (3, 7, 8, 3, "lost", day, at)]
    trips = spark.createDataFrame(rows, SCHEMAS["trips"])
    labelled = labelled_trips(trips)
    assert sorted((r.trip_id, r.label) for r in labelled.collect()) == [(1, 0.0), (2, 1.0)]
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    moved = plan[:plan.index("Scan")]
    assert "SortAggregate" not in moved and "ingested_at" not in moved


def test_trip_load_splits_the_trips_of_a_busy_client(spark):
    users = spark.range(10_000).selectExpr("id AS user_id").union(spark.createDataFrame([(1,)], "user_id long"))
    raw = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS trip_id", "if(id % 2 = 0, 1, id % 10000) AS client_id", "id % 9999 AS driver_id", "id % 7 AS city_id",
        "'completed' AS status", "DATE'2023-05-01' AS request_at", "TIMESTAMP'2023-05-01 08:00:00' AS ingested_at")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k"}
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        classified = trips.classify_trip_load(raw, users)
        rows = classified.collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(r.trip_id for r in rows) == list(range(40_000)) and {r.reason for r in rows} == {None}
    plan = classified._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ShuffledHashJoin(skew=true)" in plan and "SortMergeJoin" not in plan
