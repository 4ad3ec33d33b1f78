"""Helpers to compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["departments", "employees", "app_users", "trips", "buyers", "buyer_orders", "activities",
          "sheet_rows", "file_catalog", "metadata_updates", "code_map", "prices", "campaigns", "campaign_daily", "file_contents",
          "documents", "embeddings", "pages", "benchmark", "labels", "conversations", "delivered_documents"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) or isinstance(value, np.floating):
        if math.isnan(value):
            return None
        return round(float(value), 9)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        if len(value) and isinstance(value[0], tuple) and len(value[0]) == 2 and not isinstance(value, np.ndarray):
            return tuple(sorted((k, _norm(v)) for k, v in value))
        return tuple(_norm(v) for v in value)
    if value is pd.NaT:
        return None
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{base_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm(v) for v in row) for row in out]


def assert_same_bag(actual: list[tuple], expected: list[tuple], float_tol: float = 1e-9):
    if Counter(actual) == Counter(expected):
        return
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    key = lambda row: tuple("" if v is None else str(v) for v in row)
    for a, e in zip(sorted(actual, key=key), sorted(expected, key=key)):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, e)
            else:
                assert x == y, (a, e)
