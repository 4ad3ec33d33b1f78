"""Declared schemas of the input tables and a reader that uses them.

Reading with a declared schema skips inference, fails fast on a changed feed and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS, _DBL = T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("dept_id", _L), ("name", _S)),
    "employees": _schema(("emp_id", _L), ("name", _S), ("salary", _L), ("dept_id", _L)),
    "app_users": _schema(("user_id", _L), ("banned", _S), ("role", _S)),
    "trips": _schema(("trip_id", _L), ("client_id", _L), ("driver_id", _L), ("city_id", _L),
                     ("status", _S), ("request_at", _D), ("ingested_at", _TS)),
    "buyers": _schema(("buyer_id", _L), ("name", _S)),
    "buyer_orders": _schema(("order_id", _L), ("buyer_id", _L), ("ordered_at", _TS)),
    "activities": _schema(("sell_date", _D), ("product", _S)),
    "sheet_rows": _schema(("file", _S), ("sheet", _S), ("row_idx", _L),
                          ("cells", T.ArrayType(_S)), ("kinds", T.ArrayType(_S))),
    "file_catalog": _schema(("item", _S), ("path", _S), ("name", _S), ("modified_at", _TS),
                            ("size_bytes", _L), ("fields", T.MapType(_S, _S))),
    "file_contents": _schema(("path", _S), ("content", T.BinaryType())),
    "metadata_updates": _schema(("item", _S), ("field", _S), ("value", _S), ("seq", _L)),
    "code_map": _schema(("row_idx", _L), ("key", _S), ("key_kind", _S), ("value", _S),
                        ("value_kind", _S)),
    "prices": _schema(("series", _S), ("day", _D), ("price", _DBL), ("volume", _L),
                      ("loaded_at", _TS)),
    "campaigns": _schema(("campaign_id", _L), ("name", _S), ("starts_on", _D)),
    "campaign_daily": _schema(("result_id", _L), ("campaign_id", _L), ("channel", _S), ("day", _D),
                              ("spend_cents", _L), ("clicks", _L), ("conversions", _L)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]
