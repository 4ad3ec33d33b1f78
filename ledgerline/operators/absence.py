"""Rows of one table with no match in another.

``not_exists`` is a plain left anti join: a NULL key matches nothing, so the
row is kept, and duplicate left rows all survive. ``not_in`` follows SQL
``NOT IN`` over the non-NULL right keys: a NULL left key is dropped unless the
right side has no key at all. Spark plans a literal ``NOT IN`` subquery as a
null-aware anti join that must broadcast the right side whatever its size;
here the non-NULL keys go through an ordinary (shuffle or broadcast, as sizes
allow) anti join and the emptiness test is a one-row scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_exists(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    keys = right.select(F.col(right_key).alias("__key")).where(F.col("__key").isNotNull())
    return (left.join(keys, left[left_key] == keys["__key"], "left_anti"))


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    keys = right.select(F.col(right_key).alias("__key")).where(F.col("__key").isNotNull())
    right_is_empty = ~keys.limit(1).exists()
    unmatched = left.join(keys, left[left_key] == keys["__key"], "left_anti")
    return unmatched.where(F.col(left_key).isNotNull() | right_is_empty)
