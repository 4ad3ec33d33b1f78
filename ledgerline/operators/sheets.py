"""Operators over decoded worksheet rows.

Input rows have the shape ``(file, sheet, row_idx, cells, kinds)``: one row
per sheet row, its 0-based position, cell text and cell kinds. Files disagree
about their columns, so cells stay in arrays and names are resolved by
position in each file's header.

Per-file facts (the header, the first blank row) are small aggregates keyed by
file; they are joined back to the rows, which Spark broadcasts while the
per-file table is small and sort-merge joins otherwise. The rows themselves
are never gathered per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.headers import all_null, cell_at, first_position

SHEET = "Sheet1"
SKIPROWS = 2


def sheet_rows_of(rows: DataFrame, sheet: str = SHEET) -> DataFrame:
    return rows.where(F.col("sheet") == sheet)


def header_rows(rows: DataFrame, sheet: str = SHEET, skiprows: int = SKIPROWS) -> DataFrame:
    """One row per file with that sheet's header: (file, header)."""
    return (sheet_rows_of(rows, sheet).where(F.col("row_idx") == skiprows)
            .select("file", F.col("cells").alias("header")))


def data_rows(rows: DataFrame, sheet: str = SHEET, skiprows: int = SKIPROWS) -> DataFrame:
    """The sheet's rows below the header row."""
    return sheet_rows_of(rows, sheet).where(F.col("row_idx") > skiprows)


def project_sheet(data: DataFrame, headers: DataFrame, names: list[str], kinds: str | None = None) -> DataFrame:
    """One column per wanted name: the cell at the first header position with
    exactly that name, NULL when the header lacks it or the cell is empty.

    Positions are looked up once per file. ``kinds`` names an array column to
    add, with the kind of each wanted cell.
    """
    places = headers.select("file", F.array(*[first_position(F.col("header"), n) for n in names]).alias("places"))
    picks = [cell_at(F.col("cells"), F.get("places", F.lit(i))).alias(n) for i, n in enumerate(names)]
    if kinds:
        picks.append(F.transform("places", lambda p: cell_at(F.col("kinds"), p)).alias(kinds))
    return data.join(places, "file", "left").select("file", "row_idx", *picks)


def first_blank_rows(data: DataFrame, blank: Column, keys: tuple[str, ...] = ("file",)) -> DataFrame:
    """Per file, the smallest row_idx of a blank data row (NULL when none)."""
    return data.groupBy(*keys).agg(F.min(F.when(blank, F.col("row_idx"))).alias("first_blank_row"))


def trim_after_blank(data: DataFrame, blank: Column, keep_after: int = 1,
                     keys: tuple[str, ...] = ("file",)) -> DataFrame:
    """Keep data rows up to the first blank row plus ``keep_after`` rows; all
    rows when there is no blank row."""
    cuts = first_blank_rows(data, blank, keys)
    joined = data.join(cuts, list(keys), "left")
    keep = F.col("first_blank_row").isNull() | (F.col("row_idx") <= F.col("first_blank_row") + keep_after)
    return joined.where(keep).drop("first_blank_row")


def blank_cells() -> Column:
    """A data row is blank when all of its cells are NULL."""
    return all_null(F.col("cells"))


def column_count_status(n_columns: Column, expected: int = 30) -> Column:
    return (F.when(n_columns < expected, "missing")
             .when(n_columns > expected, "too_many")
             .otherwise("ok"))
