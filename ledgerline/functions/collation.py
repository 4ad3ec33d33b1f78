"""Comparing text by a collation instead of character by character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are equal if their lower-case forms are.
CASELESS = "UTF8_LCASE"


def comparing(df: DataFrame, collation: str | None, *columns: str) -> DataFrame:
    """``df`` with the text ``columns`` compared by ``collation`` from here on:
    in filters, joins, groups, ranks and searches. Values keep their spelling.
    Without a collation, ``df`` is returned as it is."""
    if collation is None:
        return df
    return df.withColumns({c: F.collate(F.col(c), collation) for c in columns})
