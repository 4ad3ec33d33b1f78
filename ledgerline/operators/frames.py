"""Column-name operations on typed DataFrames (one schema, named columns).

These work on the schema only, on the driver, and add a projection to the
plan; no data moves. The row-level equivalents for sheets whose columns
differ per file live in ``ledgerline.operators.sheets``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.headers import DEFAULT_HEADER_PATTERNS


def clean_name_text(name: str, patterns=DEFAULT_HEADER_PATTERNS) -> str:
    """The cleaning of ``ledgerline.functions.headers.clean_name`` for one name."""
    out = name
    if patterns:
        out = re.sub("|".join(f"(?:{p})" for p in patterns), " ", out)
    for _ in range(2):
        out = out.replace("  ", " ")
    return out


def clean_column_names(df: DataFrame, patterns=DEFAULT_HEADER_PATTERNS) -> DataFrame:
    """Rename columns by the header cleaning rule; when cleaning makes two
    names equal, the column at the first position keeps the name and the
    later ones are dropped."""
    seen, picks = set(), []
    for name in df.columns:
        clean = clean_name_text(name, patterns)
        if clean in seen:
            continue
        seen.add(clean)
        picks.append(F.col(f"`{name}`").alias(clean))
    return df.select(*picks)


def select_existing(df: DataFrame, wanted: list[str]) -> DataFrame:
    """The wanted columns that exist, in wanted order; absent names are
    skipped. Names match exactly (case-sensitive)."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{n}`") for n in wanted if n in present])
