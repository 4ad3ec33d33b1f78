"""Typed lookup keys for mapping-sheet codes.

A code whose text is an integer (optional sign, digits with single
underscores between them, optional surrounding white space, e.g. '007',
' 42 ', '1_000') is looked up by integer value among numeric mapping keys and
never as text. Any other code is looked up as exact text among text keys.
Both become one tagged string, ``n:<canonical integer>`` or ``t:<text>``, so
the lookup is a single equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$"


def canonical_integer(text: Column) -> Column:
    """Canonical decimal text of an integer-looking string: no spaces,
    underscores, '+' or leading zeros; '-0' is '0'."""
    bare = F.regexp_replace(text, r"[\s_+]", "")
    negative = bare.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(bare, "^-", ""), "^0+", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    return F.when(negative & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT)


def code_tag(code: Column) -> Column:
    """Tag of a code read from a sheet cell; NULL for a NULL code."""
    return (F.when(code.isNull(), F.lit(None).cast("string"))
             .when(is_integer_text(code), F.concat(F.lit("n:"), canonical_integer(code)))
             .otherwise(F.concat(F.lit("t:"), code)))


def mapping_key_tag(key: Column, key_kind: Column) -> Column:
    """Tag of a mapping-sheet key by its kind.

    Numeric keys compare by integer value: integer text is canonicalised and
    an integral decimal such as '7.0' counts as 7; a numeric key with a
    fraction has no integer value and matches no code. Text keys compare
    exactly.
    """
    decimal_value = key.try_cast("decimal(38,10)")
    integral_text = F.when(decimal_value == F.floor(decimal_value),
                           F.floor(decimal_value).cast("decimal(38,0)").cast("string"))
    number_tag = (F.when(is_integer_text(key), canonical_integer(key))
                   .otherwise(canonical_integer(integral_text)))
    return (F.when(key_kind == "number", F.concat(F.lit("n:"), number_tag))
             .when(key_kind == "text", F.concat(F.lit("t:"), key)))
