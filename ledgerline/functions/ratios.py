"""Ratios that never divide by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Works on integer counts so the result does not depend on binary floating
    point: for k of n at two places, ``(200k + n) div 2n / 100``. NULL when the
    denominator is zero or NULL.
    """
    scale = 10 ** places
    num = numerator.cast("long") * (2 * scale) + denominator.cast("long")
    den = F.nullif(denominator.cast("long") * 2, F.lit(0))
    whole = (num - F.pmod(num, den)) / den
    return (whole / F.lit(float(scale))).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded double ratio, NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))
