"""First-match lookup of codes in a mapping sheet, with a fallback to the code.

The mapping sheet is reduced to its first row per typed key (smallest
row_idx) with one keyed aggregation, then joined to the codes: one hash join
instead of a scan per code. A matched value of boolean FALSE or numeric zero
means "no label": the code itself is returned with status 'fallback'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.codes import code_tag, mapping_key_tag


def first_mapping(mapping: DataFrame) -> DataFrame:
    """One row per typed key: value and value_kind of its first row."""
    tagged = mapping.select(mapping_key_tag(F.col("key"), F.col("key_kind")).alias("tag"),
                            "row_idx", "value", "value_kind")
    first = tagged.where(F.col("tag").isNotNull()).groupBy("tag").agg(
        F.min_by("value", "row_idx").alias("m_value"), F.min_by("value_kind", "row_idx").alias("m_kind"))
    return first.withColumn("m_found", F.lit(True))


class UnmappedCodeError(LookupError):
    """Raised by a strict lookup when a code has no mapping row."""


def lookup_codes(codes: DataFrame, mapping: DataFrame, code_col: str = "key",
                 mapped_col: str = "mapped", status_col: str = "status", strict: bool = False,
                 label_kind_col: str | None = None) -> DataFrame:
    """Add the mapped label and a status (matched, fallback, no_match) per code.

    ``label_kind_col`` names a column to add with the cell kind of a matched
    label; it is NULL where the label is the code itself or missing.

    With ``strict`` the lookup is checked at once (one job that stops at the
    first unmatched code) and raises ``UnmappedCodeError`` naming it.
    """
    firsts = first_mapping(mapping)
    joined = codes.withColumn("tag", code_tag(F.col(code_col))).join(firsts, "tag", "left")
    is_false = (F.col("m_kind") == "boolean") & (F.col("m_value") == "FALSE")
    is_zero = (F.col("m_kind") == "number") & (F.col("m_value").try_cast("double") == 0)
    fallback = F.coalesce(is_false | is_zero, F.lit(False))
    found = F.col("m_found").isNotNull()
    mapped = F.when(~found, F.lit(None).cast("string")).when(fallback, F.col(code_col)).otherwise(F.col("m_value"))
    status = F.when(~found, "no_match").when(fallback, "fallback").otherwise("matched")
    if label_kind_col:
        joined = joined.withColumn(label_kind_col, F.when(found & ~fallback, F.col("m_kind")))
    out = (joined.withColumn(mapped_col, mapped).withColumn(status_col, status)
           .drop("tag", "m_value", "m_kind", "m_found"))
    if strict:
        missing = out.where(F.col(status_col) == "no_match").select(code_col).limit(1).collect()
        if missing:
            raise UnmappedCodeError(f"no mapping for code {missing[0][0]!r}")
    return out


def mapping_conflicts(mapping: DataFrame) -> DataFrame:
    """Typed keys occurring on two or more mapping rows."""
    tag = F.coalesce(mapping_key_tag(F.col("key"), F.col("key_kind")),
                     F.concat(F.lit("x:"), F.col("key_kind"), F.lit(":"), F.col("key")))
    grouped = mapping.withColumn("tag", tag).groupBy("tag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("key_kind", "row_idx").alias("key_kind"), F.min_by("key", "row_idx").alias("key"),
        F.min("row_idx").alias("first_row"), F.min_by("value", "row_idx").alias("first_value"),
        F.countDistinct("value").alias("non_null_values"),
        F.max(F.col("value").isNull().cast("int")).alias("has_null"))
    return grouped.where(F.col("rows") >= 2).select(
        "key_kind", "key", "first_row", "rows", "first_value",
        (F.col("non_null_values") + F.col("has_null")).cast("long").alias("distinct_values"))
