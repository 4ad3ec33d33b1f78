"""Header-name expressions over the ``cells`` arrays of decoded sheet rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the inbound report headers are cleaned of, each a regular expression.
DEFAULT_HEADER_PATTERNS = ("#", "\n")


def wanted_columns(n: int = 30, prefix: str = "Column") -> list[str]:
    """The expected header names: Column1 .. Column<n>."""
    return [f"{prefix}{k}" for k in range(1, n + 1)]


def clean_name(name: Column, patterns=DEFAULT_HEADER_PATTERNS) -> Column:
    """Replace each pattern match with a space, then halve runs of spaces twice.

    Each pass turns every two consecutive spaces into one, scanning left to
    right, so five spaces become two. Nothing is trimmed; NULL stays NULL.
    An empty pattern list skips the replacement step.
    """
    out = name
    if patterns:
        union = "|".join(f"(?:{p})" for p in patterns)
        out = F.regexp_replace(out, F.lit(union), F.lit(" "))
    for _ in range(2):
        out = F.replace(out, F.lit("  "), F.lit(" "))
    return out


def clean_names(headers: Column, patterns=DEFAULT_HEADER_PATTERNS) -> Column:
    """``clean_name`` applied to every element, same length and order."""
    return F.transform(headers, lambda h: clean_name(h, patterns))


def first_position(headers: Column, name: str) -> Column:
    """1-based position of the first element equal to ``name``; 0 when absent."""
    return F.array_position(headers, F.lit(name))


def cell_at(cells: Column, position: Column) -> Column:
    """Cell at a 1-based position; NULL for position 0 or beyond the row."""
    return F.when(position > 0, F.get(cells, position - 1))


def unique_names(headers: Column) -> Column:
    """Name NULL cells 'Unnamed: i' and suffix repeats '.1', '.2', ... by occurrence."""
    named = F.transform(headers, lambda h, i: F.coalesce(h, F.concat(F.lit("Unnamed: "), i.cast("string"))))

    def suffixed(h, i):
        earlier = F.size(F.filter(F.slice(named, 1, i), lambda e: e == h))
        return F.when((i == 0) | (earlier == 0), h).otherwise(F.concat(h, F.lit("."), earlier.cast("string")))

    return F.transform(named, suffixed)


def all_null(values: Column) -> Column:
    """True when every element is NULL."""
    return F.forall(values, lambda v: v.isNull())
