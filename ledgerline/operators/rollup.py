"""Distinct-value roll-ups: a count of distinct values and their sorted list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_list(value_col: str, sep: str = ", ", collation: str | None = None) -> F.Column:
    """Non-NULL values joined in ascending order (binary code point, or the
    given collation's); NULL when none."""
    escaped = sep.replace("'", "''")
    delimiter = f"collate('{escaped}', '{collation}')" if collation else f"'{escaped}'"
    return F.expr(f"listagg(`{value_col}`, {delimiter}) WITHIN GROUP (ORDER BY `{value_col}`)")


def distinct_rollup(df: DataFrame, group_cols: list[str], value_col: str, count_name: str,
                    list_name: str, sep: str = ", ", collation: str | None = None) -> DataFrame:
    """Per group, the number of distinct values (NULL counting as one value)
    and the sorted list of the distinct non-NULL ones.

    Values compare by binary code point unless ``collation`` names a Spark
    collation (e.g. ``UTF8_LCASE``), which then governs both equality and
    order. Deduplicating first is a partial aggregation on the map side, so
    repeated rows never cross the shuffle; the list then holds each value once.
    """
    if collation:
        df = df.withColumn(value_col, F.collate(F.col(value_col), collation))
    pairs = df.select(*group_cols, value_col).distinct()
    return pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(count_name),
        sorted_list(value_col, sep, collation).alias(list_name),
    )
