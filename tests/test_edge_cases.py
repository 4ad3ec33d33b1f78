"""Exact semantics on small hand-built tables, including NULLs and ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.headers import clean_name, unique_names
from ledgerline.operators.absence import not_exists, not_in
from ledgerline.operators.fieldmaps import apply_field_edits
from ledgerline.operators.lookup import lookup_codes
from ledgerline.operators.sheets import blank_cells, data_rows, trim_after_blank
from ledgerline.plans import prices, sales, sheets, staff, trips
from ledgerline.sources.tables import SCHEMAS


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _order(row):
    return tuple("" if v is None else str(v) for v in row)


def sorted_rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_order)


# --- ranking, empty groups, missing departments

def test_top_three_distinct_salaries_keep_ties(spark):
    depts = frame(spark, "departments", [(1, "ops")])
    emps = frame(spark, "employees", [(i, f"e{i}", s, 1) for i, s in enumerate([9, 9, 7, 5, 3])])
    got = sorted(r.salary for r in staff.rank_top_earners(depts, emps).collect())
    assert got == [5, 7, 9, 9]


def test_null_salary_survives_short_group(spark):
    depts = frame(spark, "departments", [(1, "ops")])
    emps = frame(spark, "employees", [(1, "a", 4, 1), (2, "b", None, 1)])
    got = sorted_rows(staff.rank_top_earners(depts, emps), "employee", "salary")
    assert got == [("a", 4), ("b", None)]


def test_departments_sharing_a_name_rank_together(spark):
    depts = frame(spark, "departments", [(1, "ops"), (2, "ops"), (3, "ops ")])
    emps = frame(spark, "employees", [(1, "a", 8, 1), (2, "b", 6, 1), (3, "c", 7, 2), (4, "d", 5, 2),
                                      (5, "e", 1, 3)])
    got = sorted_rows(staff.rank_top_earners(depts, emps), "department", "salary")
    assert got == [("ops", 6), ("ops", 7), ("ops", 8), ("ops ", 1)]


def test_missing_department_and_empty_department(spark):
    depts = frame(spark, "departments", [(1, "ops"), (2, "empty"), (3, None)])
    emps = frame(spark, "employees", [(1, "a", 8, 1), (2, "lost", 9, 99), (3, "none", 7, None)])
    got = sorted_rows(staff.rank_top_earners(depts, emps), "department", "employee", "salary")
    assert got == [("Missing Department", None, None), ("Missing Department", "lost", 9),
                   ("Missing Department", "none", 7), ("empty", None, None), ("ops", "a", 8)]
    ranks = {(r.dept_id, r.emp_id): r.salary_rank for r in staff.rank_salaries(depts, emps).collect()}
    assert ranks[(None, 2)] == 1 and ranks[(None, 3)] == 2 and ranks[(3, None)] == 3
    assert ranks[(2, None)] == 1


def test_salary_summary_groups_orphans(spark):
    depts = frame(spark, "departments", [(1, "ops"), (2, "empty")])
    emps = frame(spark, "employees", [(1, "a", 10, 1), (2, "b", None, 1), (3, "c", 4, 99), (4, "d", 6, None)])
    got = {r.dept_id: r for r in staff.salary_summary(depts, emps).collect()}
    assert (got[1].headcount, got[1].salaried, got[1].avg_salary) == (2, 1, 10.0)
    assert (got[2].headcount, got[2].salaried, got[2].min_salary) == (0, 0, None)
    assert (got[None].headcount, got[None].total_salary, got[None].avg_salary) == (2, 10, 5.0)


# --- cancellation rate

def _users(spark):
    return frame(spark, "app_users", [(1, "No", "client"), (2, "Yes", "client"), (3, "No", "driver"),
                                      (4, "no", "driver"), (5, "No", "Driver"), (6, None, "client")])


def _trip(i, client, driver, status, day="2020-01-01"):
    return (i, client, driver, 1, status, dt.date.fromisoformat(day), dt.datetime(2020, 1, 2))


def test_rate_counts_non_null_statuses(spark):
    t = frame(spark, "trips", [_trip(1, 1, 3, "cancelled_by_driver"), _trip(2, 1, 3, "completed"),
                               _trip(3, 1, 3, None), _trip(4, 1, 3, None, "2020-01-02")])
    got = dict(sorted_rows(trips.cancellation_rate_by_day(t, _users(spark))))
    assert got == {dt.date(2020, 1, 1): 0.5, dt.date(2020, 1, 2): None}


@pytest.mark.parametrize("k,n,expected", [(1, 8, 0.13), (29, 200, 0.15), (1, 3, 0.33), (0, 5, 0.0)])
def test_rate_rounds_half_up(spark, k, n, expected):
    rows = [_trip(i, 1, 3, "cancelled_by_client" if i < k else "completed") for i in range(n)]
    got = trips.cancellation_rate_by_day(frame(spark, "trips", rows), _users(spark)).collect()
    assert got[0].cancellation_rate == expected


def test_rate_excludes_banned_unknown_and_wrong_role(spark):
    rows = [_trip(1, 2, 3, "completed"), _trip(2, 1, 4, "completed"), _trip(3, 1, 5, "completed"),
            _trip(4, 6, 3, "completed"), _trip(5, 77, 3, "completed"), _trip(6, None, 3, "completed"),
            _trip(7, 3, 1, "completed"), _trip(8, 1, 3, "Cancelled_By_Client")]
    got = trips.cancellation_rate_by_day(frame(spark, "trips", rows), _users(spark)).collect()
    assert [(r.day, r.cancellation_rate) for r in got] == [(dt.date(2020, 1, 1), 0.0)]
    reasons = dict(sorted_rows(trips.exclusion_reasons(frame(spark, "trips", rows), _users(spark)),
                               "reason", "trips"))
    assert reasons == {"client_banned": 2, "client_unknown": 3, "driver_banned": 1, "driver_unknown": 1,
                       "counted": 1}


# --- anti joins

def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k long")


def test_not_exists_and_not_in_with_nulls(spark):
    left, right = _keys(spark, [1, 2, None]), _keys(spark, [1, None])
    assert sorted_rows(not_exists(left, right, "k", "k"), "k") == [(None,), (2,)]
    assert sorted_rows(not_in(left, right, "k", "k"), "k") == [(2,)]


def test_not_in_keeps_null_when_right_has_no_key(spark):
    left, right = _keys(spark, [1, None]), _keys(spark, [None])
    assert sorted_rows(not_in(left, right, "k", "k"), "k") == [(None,), (1,)]
    assert sorted_rows(not_exists(left, right, "k", "k"), "k") == [(None,), (1,)]


def test_anti_join_keeps_duplicate_left_rows(spark):
    left, right = _keys(spark, [5, 5, 1]), _keys(spark, [1])
    assert sorted_rows(not_exists(left, right, "k", "k"), "k") == [(5,), (5,)]


# --- distinct roll-up

def test_distinct_rollup_counts_null_once(spark):
    d1, d2 = dt.date(2020, 5, 30), dt.date(2020, 6, 1)
    df = frame(spark, "activities", [(d1, "b"), (d1, "a"), (d1, "b"), (d1, None), (d2, None), (d2, None)])
    got = {r.sell_date: (r.num_distinct_products_sold, r.distinct_products_sold)
           for r in sales.daily_product_rollup(df).collect()}
    assert got == {d1: (3, "a, b"), d2: (1, None)}


def test_rollup_sorts_by_code_point(spark):
    d = dt.date(2020, 1, 1)
    df = frame(spark, "activities", [(d, "b"), (d, "Z"), (d, "a"), (d, "a ")])
    assert sales.daily_product_rollup(df).first().distinct_products_sold == "Z, a, a , b"


def test_rollup_with_case_insensitive_collation(spark):
    d = dt.date(2020, 1, 1)
    df = frame(spark, "activities", [(d, "b"), (d, "Z"), (d, "a")])
    assert sales.daily_product_rollup(df).first().distinct_products_sold == "Z, a, b"
    folded = sales.daily_product_rollup(df, collation="UTF8_LCASE").first()
    assert folded.distinct_products_sold == "a, b, Z"
    same = frame(spark, "activities", [(d, "Mask"), (d, "mask"), (d, "MASK")])
    assert sales.daily_product_rollup(same, collation="UTF8_LCASE").first().num_distinct_products_sold == 1


# --- sheets

def _sheet(spark, file, rows, sheet="Sheet1"):
    return frame(spark, "sheet_rows", [(file, sheet, i, cells, [None if c is None else "text" for c in cells])
                                       for i, cells in rows])


def test_trim_keeps_blank_row_and_one_more(spark):
    rows = [(0, ["t"]), (1, [None]), (2, ["h"])] + [(3 + i, [None] if i == 2 else [f"v{i}"]) for i in range(6)]
    df = _sheet(spark, "f", rows)
    kept = [r.row_idx for r in trim_after_blank(data_rows(df), blank_cells()).orderBy("row_idx").collect()]
    assert kept == [3, 4, 5, 6]
    no_blank = _sheet(spark, "g", [(0, ["t"]), (1, [None]), (2, ["h"]), (3, ["x"]), (4, [" "])])
    assert trim_after_blank(data_rows(no_blank), blank_cells()).count() == 2


@pytest.mark.parametrize("raw,clean", [("Qty#", "Qty "), ("a # b", "a b"), ("a#####b", "a  b"),
                                       ("x\ny", "x y"), ("  lead", " lead"), (None, None)])
def test_clean_header_name(spark, raw, clean):
    got = spark.createDataFrame([(raw,)], "h string").select(clean_name(F.col("h")).alias("c")).first().c
    assert got == clean


def test_clean_header_patterns_are_regular_expressions(spark):
    df = spark.createDataFrame([("a.b",)], "h string")
    assert df.select(clean_name(F.col("h"), patterns=(".",)).alias("c")).first().c == " "
    assert df.select(clean_name(F.col("h"), patterns=()).alias("c")).first().c == "a.b"


def test_unique_header_names(spark):
    df = spark.createDataFrame([(["a", None, "a", "b", "a", None],)], "h array<string>")
    got = df.select(unique_names(F.col("h")).alias("u")).first().u
    assert got == ["a", "Unnamed: 1", "a.1", "b", "a.2", "Unnamed: 5"]


def test_projection_resolves_by_first_header_position(spark):
    df = _sheet(spark, "f", [(2, ["c", "a", "x", "a"]), (3, ["1", "2", "3", "4"])])
    got = sheets.project_sheet(data_rows(df), sheets.header_rows(df), ["a", "b", "c"]).first()
    assert (got.a, got.b, got.c) == ("2", None, "1")


def test_column_count_status(spark):
    df = frame(spark, "sheet_rows", [(f"f{n}", "Sheet1", 2, ["h"] * n, ["text"] * n) for n in (29, 30, 31)])
    got = dict(sorted_rows(sheets.column_counts(df), "file", "status"))
    assert got == {"f29": "missing", "f30": "ok", "f31": "too_many"}


def test_sheet_slice_limits_rows(spark):
    rows = [(0, ["title", None]), (1, [None, None]), (2, ["h", None]), (3, ["1", "x"]), (4, ["2", "y"]),
            (5, ["3", "z"])]
    got = sheets.sheet_slice(_sheet(spark, "f", rows), skiprows=2, nrows=2).orderBy("row_idx").collect()
    assert [r.row_idx for r in got] == [3, 4]
    assert got[0].headers == ["h", "Unnamed: 1"]
    assert sheets.first_values(_sheet(spark, "f", rows)).first().value == "title"


# --- lookup

def test_lookup_first_row_wins_and_fallbacks(spark):
    mapping = frame(spark, "code_map", [(0, "7", "number", "x", "text"), (1, "7", "number", "y", "text"),
                                        (2, "k", "text", "FALSE", "boolean"), (3, "z", "text", "0", "number"),
                                        (4, "n", "text", None, None), (5, "007", "text", "padded", "text"),
                                        (6, "8.0", "number", "eight", "text"), (7, "-0", "number", "zero", "text")])
    codes = spark.createDataFrame([(c,) for c in ["007", " 7 ", "k", "z", "n", "q", None, "7.0", "8", "1_000",
                                                  "0"]], "key string")
    got = {r.key: (r.mapped, r.status) for r in lookup_codes(codes, mapping).collect()}
    assert got["007"] == ("x", "matched") and got[" 7 "] == ("x", "matched")
    assert got["k"] == ("k", "fallback") and got["z"] == ("z", "fallback")
    assert got["n"] == (None, "matched") and got["q"] == (None, "no_match")
    assert got[None] == (None, "no_match") and got["7.0"] == (None, "no_match")
    assert got["8"] == ("eight", "matched") and got["1_000"] == (None, "no_match")
    assert got["0"] == ("zero", "matched")


# --- metadata edits

def test_latest_edit_wins_and_other_fields_stay(spark):
    catalog = frame(spark, "file_catalog", [("i1", "p", "n", dt.datetime(2024, 1, 1), 1, {"a": "1", "b": "2"}),
                                            ("i2", "p2", "n2", dt.datetime(2024, 1, 1), 1, None),
                                            ("i3", "p3", "n3", dt.datetime(2024, 1, 1), 1, None)])
    edits = frame(spark, "metadata_updates", [("i1", "a", "8", 1), ("i1", "a", "9", 2), ("i1", "a", "9", 2),
                                              ("i2", "s", None, 3), ("zz", "a", "x", 4)])
    got = {r.item: (r.fields, r.edits) for r in apply_field_edits(catalog, edits).collect()}
    assert got["i1"] == ({"a": "9", "b": "2"}, 2)
    assert got["i2"] == ({"s": None}, 1)
    assert got["i3"] == (None, 0)


# --- returns

def _prices(spark, points, series="S"):
    return frame(spark, "prices", [(series, d, p, 1, dt.datetime(2020, 1, 1)) for d, p in points])


def test_trading_day_return_needs_21_earlier_days(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(22)]
    clean = prices.clean_prices(_prices(spark, [(d, 100.0 + i) for i, d in enumerate(days)]))
    got = [r.trading_day_return for r in prices.trading_day_return(clean).orderBy("day").collect()]
    assert got[:21] == [None] * 21 and got[21] == pytest.approx(0.21)


def test_calendar_month_returns(spark):
    pts = [(dt.date(2020, 1, 2), 100.0), (dt.date(2020, 1, 31), 110.0), (dt.date(2020, 2, 3), 120.0),
           (dt.date(2020, 2, 28), 132.0)]
    got = prices.month_returns(prices.clean_prices(_prices(spark, pts))).orderBy("month").collect()
    assert [r.month_return for r in got] == pytest.approx([0.1, 0.1])
    assert got[0].prior_end_return is None and got[1].prior_end_return == pytest.approx(0.2)


def test_spread_and_rolling_gaps(spark):
    pts = [(dt.date(2020, 1, 2), 100.0), (dt.date(2020, 1, 31), 110.0)]
    bench = [(dt.date(2020, 1, 2), 100.0), (dt.date(2020, 1, 31), 104.0)]
    clean = prices.clean_prices(_prices(spark, pts).unionByName(_prices(spark, bench, "IDX-BROAD")))
    got = prices.spreads(clean).first()
    assert got.spread == pytest.approx(0.06)
    ends = [(dt.date(2020, 1, 31), 100.0), (dt.date(2020, 3, 31), 125.0)]
    rolling = prices.trailing_month_returns(prices.clean_prices(_prices(spark, ends)), months=(1, 2))
    got = {(r.month, r.months): r.rolling_return for r in rolling.collect()}
    assert got[(dt.date(2020, 3, 1), 2)] == pytest.approx(0.25)
    assert got[(dt.date(2020, 3, 1), 1)] is None


def test_clean_prices_apply_corrections_and_skip_invalid(spark):
    d = dt.date(2020, 1, 2)
    rows = [("S", d, 10.0, 1, dt.datetime(2020, 1, 2)), ("S", d, 11.0, 2, dt.datetime(2020, 1, 5)),
            ("S", d, None, 3, dt.datetime(2020, 1, 9)), ("S", d, -1.0, 4, dt.datetime(2020, 1, 9)),
            ("S", dt.date(2020, 1, 3), 0.0, 5, dt.datetime(2020, 1, 3))]
    clean = prices.clean_prices(frame(spark, "prices", rows)).collect()
    assert [(r.day, r.price, r.volume) for r in clean] == [(d, 11.0, 2)]
    assert prices.quarantined_prices(frame(spark, "prices", rows)).count() == 3


def test_drawdown_reports_earliest_trough(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    clean = prices.clean_prices(_prices(spark, list(zip(days, [10.0, 8.0, 10.0, 8.0, 12.0]))))
    got = prices.drawdowns(clean).first()
    assert got.max_drawdown == pytest.approx(0.2) and got.trough_day == days[1]
    flat = prices.drawdowns(prices.clean_prices(_prices(spark, list(zip(days, [1.0, 2.0, 3.0, 4.0, 5.0])))))
    assert flat.first().max_drawdown == 0.0 and flat.first().trough_day == days[0]


def test_typed_frame_header_cleaning_and_selection(spark):
    from ledgerline.operators.frames import clean_column_names, select_existing
    df = spark.createDataFrame([(1, 2, 3, 4)], ["Qty#", "a # b", "a#####b", "Qty "])
    cleaned = clean_column_names(df)
    assert cleaned.columns == ["Qty ", "a b", "a  b"]
    assert tuple(cleaned.first()) == (1, 2, 3)
    typed = spark.createDataFrame([(1, 2, 3)], ["c", "a", "x"])
    assert select_existing(typed, ["a", "b", "c"]).columns == ["a", "c"]


def test_strict_lookup_raises_on_unmapped_code(spark):
    from ledgerline.operators.lookup import UnmappedCodeError
    mapping = frame(spark, "code_map", [(0, "7", "number", "x", "text")])
    codes = spark.createDataFrame([("7",), ("q",)], "key string")
    with pytest.raises(UnmappedCodeError):
        lookup_codes(codes, mapping, strict=True)
    assert lookup_codes(codes.where("key = '7'"), mapping, strict=True).first().mapped == "x"


def test_correlation_lists_a_series_with_one_day(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    rows = [("IDX-BROAD", d, 100.0 + i * i) for i, d in enumerate(days)] + [("ONEDY", days[1], 5.0)]
    clean = spark.createDataFrame(rows, "series string, day date, price double")
    assert [tuple(r) for r in prices.correlation_with_benchmark(clean).collect()] == [("ONEDY", 0, None)]


def test_trip_load_quarantines_each_trip_with_its_first_reason(spark, scratch):
    day, at = dt.date(2023, 5, 1), dt.datetime(2023, 5, 1, 8)
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    rows = [(10, 1, 2, "completed"), (10, 1, 2, "completed"), (11, 1, 2, None), (12, None, 2, "Completed"),
            (13, None, 99, "completed"), (14, 1, None, "cancelled_by_client"), (15, 1, 99, "cancelled_by_driver")]
    raw = spark.createDataFrame([(t, c, d, 5, s, day, at) for t, c, d, s in rows],
                                "trip_id long, client_id long, driver_id long, city_id long, status string, "
                                "request_at date, ingested_at timestamp")
    version = trips.load_clean_trips(raw, users, scratch)
    assert [r.trip_id for r in trips.clean_trips(spark, version).collect()] == [10]
    assert {r.trip_id: r.reason for r in trips.trip_quarantine(spark, version).collect()} == {
        11: "bad_status", 12: "bad_status", 13: "missing_party", 14: "missing_party", 15: "unknown_party"}
    empty = trips.load_clean_trips(raw.limit(0), users, scratch)
    assert trips.clean_trips(spark, empty).count() == trips.trip_quarantine(spark, empty).count() == 0


def test_price_load_writes_the_quarantined_rows(spark, odd, scratch):
    from ledgerline.sources import store
    from ledgerline.sources.tables import read_table
    prices.clean_daily_prices(spark, odd, out_dir=scratch).count()
    stored = store.read_current(spark, f"{scratch}/price_quarantine")
    invalid = read_table(spark, odd, "prices").where("price IS NULL OR price <= 0")
    assert stored.count() > 0
    assert stored.exceptAll(invalid).count() == invalid.exceptAll(stored).count() == 0


def test_names_rank_together_by_collation_only_on_request(spark):
    departments = spark.createDataFrame([(1, "Sales"), (2, "sales"), (3, None)], "dept_id long, name string")
    employees = spark.createDataFrame([(1, "a", 30, 1), (2, "b", 20, 2), (3, "c", 10, 1)],
                                      "emp_id long, name string, salary long, dept_id long")

    def ranks(**options):
        return {(r.emp_id, r.department, r.salary_rank) for r in staff.rank_salaries(departments, employees, **options).collect() if r.emp_id}

    assert ranks() == {(1, "Sales", 1), (2, "sales", 1), (3, "Sales", 2)}
    assert ranks(collation="UTF8_LCASE") == {(1, "Sales", 1), (2, "sales", 2), (3, "Sales", 3)}
    top = staff.rank_top_earners(departments, employees, 1, "UTF8_LCASE").collect()
    assert {(r.department, r.employee) for r in top} == {("Sales", "a"), ("Missing Department", None)}
