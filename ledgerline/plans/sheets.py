"""Reports over decoded workbook rows (``sheet_rows``) and the mapping sheet.

Layout of an inbound sheet: a title row, a blank row, the header at row 2,
data below it, usually closed by a blank row, a total and footnotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.headers import (
    clean_names, first_position, unique_names, wanted_columns)
from ledgerline.operators.lookup import lookup_codes, mapping_conflicts
from ledgerline.operators.sheets import (
    SHEET, SKIPROWS, blank_cells, column_count_status, data_rows, first_blank_rows,
    header_rows, project_sheet, sheet_rows_of, trim_after_blank)
from ledgerline.sources.tables import read_table, read_tables

EXPECTED_COLUMNS = 30
WANTED = wanted_columns(EXPECTED_COLUMNS)
KEY_COLUMN = "Column5"


def column_counts(rows: DataFrame, expected: int = EXPECTED_COLUMNS) -> DataFrame:
    """Per file: header length and its status against ``expected``."""
    return header_rows(rows).select(
        "file", F.size("header").cast("int").alias("n_columns"),
        column_count_status(F.size("header"), expected).alias("status"))


def cleaned_headers(rows: DataFrame, patterns=None) -> DataFrame:
    kwargs = {} if patterns is None else {"patterns": patterns}
    return header_rows(rows).select("file", F.col("header").alias("raw"),
                                    clean_names(F.col("header"), **kwargs).alias("clean"))


def header_cells(rows: DataFrame) -> DataFrame:
    """Long form: one row per header cell with raw and cleaned name and whether
    it is the first position carrying a wanted name."""
    cleaned = cleaned_headers(rows)
    cells = cleaned.select("file", "clean", F.posexplode("raw").alias("position", "raw"))
    clean = F.get(F.col("clean"), F.col("position"))
    first_here = F.array_position(F.col("clean"), clean) == F.col("position") + 1
    wanted = F.coalesce(clean.isin(*WANTED) & first_here, F.lit(False))
    return cells.select("file", F.col("position").cast("int"), "raw", clean.alias("clean"),
                        wanted.alias("wanted"))


def project_wanted(rows: DataFrame, names=WANTED) -> DataFrame:
    """Data rows projected onto the wanted names by raw header position."""
    return project_sheet(data_rows(rows), header_rows(rows), list(names))


def trimmed_rows(rows: DataFrame, keep_after: int = 1) -> DataFrame:
    """Data rows up to the first all-NULL row plus ``keep_after`` more."""
    return trim_after_blank(data_rows(rows), blank_cells(), keep_after).select("file", "row_idx", "cells")


def first_values(rows: DataFrame, sheet: str = SHEET, skiprows: int = 0) -> DataFrame:
    """Per file with the sheet: first cell of the row after ``skiprows`` rows."""
    files = sheet_rows_of(rows, sheet).select("file").distinct()
    target = sheet_rows_of(rows, sheet).where(F.col("row_idx") == skiprows).select(
        "file", F.coalesce(F.get(F.col("cells"), 0), F.lit("Unnamed: 0")).alias("value"))
    return files.join(target, "file", "left")


def sheet_slice(rows: DataFrame, sheet: str = SHEET, skiprows: int = SKIPROWS,
                nrows: int | None = None) -> DataFrame:
    """Data rows after the header at ``skiprows``, at most ``nrows`` of them,
    with the header's names made unique."""
    headers = header_rows(rows, sheet, skiprows).select("file", unique_names(F.col("header")).alias("headers"))
    data = sheet_rows_of(rows, sheet).where(F.col("row_idx") > skiprows)
    if nrows is not None:
        data = data.where(F.col("row_idx") <= skiprows + nrows)
    return data.join(headers, "file", "left").select("file", "row_idx", "headers", "cells")


def quality(rows: DataFrame, expected: int = EXPECTED_COLUMNS) -> DataFrame:
    """Per file: width, status, unnamed and missing wanted columns, blank row, kept rows."""
    headers = header_rows(rows)
    clean = clean_names(F.col("header"))
    missing = F.size(F.filter(F.array(*[F.lit(n) for n in WANTED]),
                              lambda w: F.array_position(clean, w) == 0))
    per_file = headers.select(
        "file", F.size("header").cast("int").alias("n_columns"),
        column_count_status(F.size("header"), expected).alias("status"),
        F.size(F.filter("header", lambda h: h.isNull())).cast("int").alias("null_headers"),
        missing.cast("int").alias("missing_wanted"))
    data = data_rows(rows)
    cuts = first_blank_rows(data, blank_cells())
    kept = data.join(cuts, "file").groupBy("file").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.min("first_blank_row").alias("first_blank_row"),
        F.count_if(F.col("first_blank_row").isNull()
                   | (F.col("row_idx") <= F.col("first_blank_row") + 1)).alias("kept_rows"))
    return per_file.join(kept, "file", "left").select(
        "file", "n_columns", "status", "null_headers", "missing_wanted",
        F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"), "first_blank_row",
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"))


def kind_profile(rows: DataFrame) -> DataFrame:
    """Per file and wanted column (first raw position): data cells by kind.

    Cells are counted per (file, position) first, a partial aggregation that
    leaves each task with at most one row per file and position; only then
    are positions named through the header.
    """
    data = data_rows(rows).select("file", F.posexplode(F.arrays_zip("cells", "kinds")).alias("pos", "c"))
    counts = data.groupBy("file", "pos").agg(
        *[F.count_if(F.col("c.kinds") == k).alias(k) for k in ("number", "text", "boolean", "date")],
        F.count_if(F.col("c.cells").isNull()).alias("empty"))
    positions = header_rows(rows).select(
        "file", F.explode(F.array(*[F.struct(F.lit(n).alias("column"),
                                             (first_position(F.col("header"), n) - 1).alias("pos"))
                                    for n in WANTED])).alias("h")).select(
        "file", "h.column", "h.pos").where(F.col("pos") >= 0)
    out = positions.join(counts, ["file", "pos"], "left")
    return out.select("file", "column", *[F.coalesce(k, F.lit(0)).cast("long").alias(k)
                                         for k in ("number", "text", "boolean", "date", "empty")])


def column_codes(rows: DataFrame, key_column: str = KEY_COLUMN) -> DataFrame:
    """Per data row: the cell under the first raw header named ``key_column``."""
    return project_sheet(data_rows(rows), header_rows(rows), [key_column]).withColumnRenamed(key_column, "key")


def enriched_codes(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    return lookup_codes(column_codes(rows), mapping).select("file", "row_idx", "key", "mapped", "status")


def unmapped_codes(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    looked_up = enriched_codes(rows, mapping).where(F.col("key").isNotNull())
    return looked_up.groupBy("file").agg(
        F.count_if(F.col("status") == "matched").alias("matched"),
        F.count_if(F.col("status") == "fallback").alias("fallback"),
        F.count_if(F.col("status") == "no_match").alias("no_match"),
        F.array_sort(F.collect_set(F.when(F.col("status") == "no_match", F.col("key")))).alias("unmatched"))


# Job entry points.

def check_column_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_counts(read_table(spark, base_dir, "sheet_rows"))


def clean_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned_headers(read_table(spark, base_dir, "sheet_rows"))


def header_audit_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return header_cells(read_table(spark, base_dir, "sheet_rows"))


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return project_wanted(read_table(spark, base_dir, "sheet_rows"))


def trim_after_blank_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return trimmed_rows(read_table(spark, base_dir, "sheet_rows"))


def first_header_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_values(read_table(spark, base_dir, "sheet_rows"))


def read_sheet_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheet_slice(read_table(spark, base_dir, "sheet_rows"))


def sheet_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality(read_table(spark, base_dir, "sheet_rows"))


def column_kind_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return kind_profile(read_table(spark, base_dir, "sheet_rows"))


def lookup_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched_codes(*read_tables(spark, base_dir, "sheet_rows", "code_map"))


def unmapped_codes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmapped_codes(*read_tables(spark, base_dir, "sheet_rows", "code_map"))


def code_map_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return mapping_conflicts(read_table(spark, base_dir, "code_map"))


# Reference SQL (DuckDB dialect). Arrays are 1-based in DuckDB.

_HEADER_SQL = "SELECT file, cells AS header FROM sheet_rows WHERE sheet = 'Sheet1' AND row_idx = 2"

CHECK_COLUMN_COUNT_SQL = f"""
SELECT file, len(header)::INTEGER AS n_columns,
       CASE WHEN len(header) < 30 THEN 'missing' WHEN len(header) > 30 THEN 'too_many' ELSE 'ok' END AS status
FROM ({_HEADER_SQL})
"""

_CLEAN_SQL = ("list_transform(header, lambda h: replace(replace(regexp_replace(h, '(?:#)|(?:\n)', ' ', 'g'), "
              "'  ', ' '), '  ', ' '))")

CLEAN_HEADERS_SQL = f"""
SELECT file, header AS raw, {_CLEAN_SQL} AS clean FROM ({_HEADER_SQL})
"""

SELECT_COLUMNS_SQL = f"""
WITH h AS ({_HEADER_SQL}),
d AS (SELECT file, row_idx, cells FROM sheet_rows WHERE sheet = 'Sheet1' AND row_idx > 2)
SELECT d.file, d.row_idx,
       {", ".join(f"CASE WHEN list_position(h.header, '{n}') > 0 THEN d.cells[list_position(h.header, '{n}')] END AS {n}" for n in WANTED)}
FROM d LEFT JOIN h USING (file)
"""

TRIM_AFTER_BLANK_ROW_SQL = """
WITH d AS (
  SELECT file, row_idx, cells, list_bool_and(list_transform(cells, lambda c: c IS NULL)) AS blank
  FROM sheet_rows WHERE sheet = 'Sheet1' AND row_idx > 2
), b AS (SELECT file, MIN(row_idx) FILTER (WHERE blank) AS fb FROM d GROUP BY file)
SELECT d.file, d.row_idx, d.cells FROM d JOIN b USING (file)
WHERE b.fb IS NULL OR d.row_idx <= b.fb + 1
"""

FIRST_HEADER_VALUE_SQL = """
WITH f AS (SELECT DISTINCT file FROM sheet_rows WHERE sheet = 'Sheet1'),
v AS (SELECT file, COALESCE(cells[1], 'Unnamed: 0') AS value FROM sheet_rows WHERE sheet = 'Sheet1' AND row_idx = 0)
SELECT f.file, v.value FROM f LEFT JOIN v USING (file)
"""

CODE_MAP_CONFLICTS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN key_kind = 'number' THEN
              CASE WHEN regexp_matches(key, '^\\s*[+-]?[0-9]+(_[0-9]+)*\\s*$')
                   THEN 'n:' || CAST(CAST(replace(trim(key), '_', '') AS HUGEINT) AS VARCHAR)
                   ELSE 'x:number:' || key END
            ELSE 't:' || key END AS tag
  FROM code_map
), g AS (
  SELECT tag, COUNT(*) AS rows, MIN(row_idx) AS first_row,
         COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
  FROM t GROUP BY tag HAVING COUNT(*) >= 2
)
SELECT t.key_kind, t.key, g.first_row, g.rows, t.value AS first_value, g.distinct_values::BIGINT AS distinct_values
FROM g JOIN t ON t.tag = g.tag AND t.row_idx = g.first_row
"""

_WANTED_LIST_SQL = "[" + ", ".join(f"'{n}'" for n in WANTED) + "]"

HEADER_AUDIT_LONG_SQL = f"""
WITH h AS ({_HEADER_SQL}),
c AS (SELECT file, header, {_CLEAN_SQL} AS clean FROM h),
e AS (SELECT file, header, clean, generate_subscripts(header, 1) AS i FROM c)
SELECT file, (i - 1)::INTEGER AS position, header[i] AS raw, clean[i] AS clean,
       COALESCE(list_contains({_WANTED_LIST_SQL}, clean[i]) AND list_position(clean, clean[i]) = i, false) AS wanted
FROM e
"""

SHEET_QUALITY_REPORT_SQL = f"""
WITH h AS ({_HEADER_SQL}),
d AS (
  SELECT file, row_idx, list_bool_and(list_transform(cells, lambda c: c IS NULL)) AS blank
  FROM sheet_rows WHERE sheet = 'Sheet1' AND row_idx > 2
),
b AS (SELECT file, COUNT(*) AS data_rows, MIN(row_idx) FILTER (WHERE blank) AS fb FROM d GROUP BY file),
k AS (
  SELECT d.file, COUNT(*) AS kept FROM d JOIN b USING (file)
  WHERE b.fb IS NULL OR d.row_idx <= b.fb + 1 GROUP BY d.file
)
SELECT h.file, len(h.header)::INTEGER AS n_columns,
       CASE WHEN len(h.header) < 30 THEN 'missing' WHEN len(h.header) > 30 THEN 'too_many' ELSE 'ok' END AS status,
       len(list_filter(h.header, lambda x: x IS NULL))::INTEGER AS null_headers,
       len(list_filter({_WANTED_LIST_SQL}, lambda w: NOT list_contains({_CLEAN_SQL}, w)))::INTEGER AS missing_wanted,
       COALESCE(b.data_rows, 0) AS data_rows, b.fb AS first_blank_row, COALESCE(k.kept, 0) AS kept_rows
FROM h LEFT JOIN b USING (file) LEFT JOIN k USING (file)
"""

COLUMN_KIND_PROFILE_SQL = f"""
WITH h AS ({_HEADER_SQL}),
p AS (
  SELECT file, w AS "column", list_position(header, w) AS pos
  FROM h, unnest({_WANTED_LIST_SQL}) AS t(w) WHERE list_position(header, w) > 0
),
d AS (SELECT file, row_idx, cells, kinds FROM sheet_rows WHERE sheet = 'Sheet1' AND row_idx > 2)
SELECT p.file, p."column",
       COUNT(d.row_idx) FILTER (WHERE d.kinds[p.pos] = 'number') AS number,
       COUNT(d.row_idx) FILTER (WHERE d.kinds[p.pos] = 'text') AS text,
       COUNT(d.row_idx) FILTER (WHERE d.kinds[p.pos] = 'boolean') AS boolean,
       COUNT(d.row_idx) FILTER (WHERE d.kinds[p.pos] = 'date') AS date,
       COUNT(d.row_idx) FILTER (WHERE d.cells[p.pos] IS NULL) AS empty
FROM p LEFT JOIN d USING (file) GROUP BY p.file, p."column"
"""

_INT_TEXT_SQL = r"'^\s*[+-]?[0-9]+(_[0-9]+)*\s*$'"
_CANON_SQL = r"CAST(CAST(regexp_replace({k}, '[\s_+]', '', 'g') AS HUGEINT) AS VARCHAR)"

LOOKUP_WITH_FALLBACK_SQL = f"""
WITH h AS ({_HEADER_SQL}),
d AS (
  SELECT s.file, s.row_idx,
         CASE WHEN list_position(h.header, 'Column5') > 0 THEN s.cells[list_position(h.header, 'Column5')] END AS key
  FROM sheet_rows s LEFT JOIN h USING (file) WHERE s.sheet = 'Sheet1' AND s.row_idx > 2
),
t AS (
  SELECT *, CASE WHEN key IS NULL THEN NULL
                 WHEN regexp_matches(key, {_INT_TEXT_SQL}) THEN 'n:' || {_CANON_SQL.format(k="key")}
                 ELSE 't:' || key END AS tag
  FROM d
),
m AS (
  SELECT row_idx, value, value_kind,
         CASE WHEN key_kind = 'number' THEN
                CASE WHEN regexp_matches(key, {_INT_TEXT_SQL}) THEN 'n:' || {_CANON_SQL.format(k="key")}
                     WHEN TRY_CAST(key AS DOUBLE) = floor(TRY_CAST(key AS DOUBLE))
                       THEN 'n:' || CAST(CAST(TRY_CAST(key AS DOUBLE) AS HUGEINT) AS VARCHAR) END
              WHEN key_kind = 'text' THEN 't:' || key END AS tag
  FROM code_map
),
f AS (
  SELECT tag, value, value_kind FROM (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY row_idx) AS rn FROM m WHERE tag IS NOT NULL)
  WHERE rn = 1
),
j AS (
  SELECT t.file, t.row_idx, t.key, f.tag AS found, f.value, f.value_kind,
         COALESCE((f.value_kind = 'boolean' AND f.value = 'FALSE')
                  OR (f.value_kind = 'number' AND TRY_CAST(f.value AS DOUBLE) = 0), false) AS fallback
  FROM t LEFT JOIN f USING (tag)
)
SELECT file, row_idx, key,
       CASE WHEN found IS NULL THEN NULL WHEN fallback THEN key ELSE value END AS mapped,
       CASE WHEN found IS NULL THEN 'no_match' WHEN fallback THEN 'fallback' ELSE 'matched' END AS status
FROM j
"""

UNMAPPED_CODES_REPORT_SQL = f"""
WITH l AS ({LOOKUP_WITH_FALLBACK_SQL})
SELECT file, COUNT(*) FILTER (WHERE status = 'matched') AS matched,
       COUNT(*) FILTER (WHERE status = 'fallback') AS fallback,
       COUNT(*) FILTER (WHERE status = 'no_match') AS no_match,
       COALESCE(list_sort(list_distinct(list(key) FILTER (WHERE status = 'no_match'))), []) AS unmatched
FROM l WHERE key IS NOT NULL GROUP BY file
"""

READ_SHEET_SLICE_SQL = """
WITH h AS (
  SELECT file, list_transform(cells, lambda x, i: COALESCE(x, 'Unnamed: ' || (i - 1))) AS named
  FROM sheet_rows WHERE sheet = 'Sheet1' AND row_idx = 2
), u AS (
  SELECT file, list_transform(named, lambda x, i:
           CASE WHEN len(list_filter(named[1:i - 1], lambda y: y = x)) = 0 THEN x
                ELSE x || '.' || len(list_filter(named[1:i - 1], lambda y: y = x)) END) AS headers
  FROM h
)
SELECT s.file, s.row_idx, u.headers, s.cells
FROM sheet_rows s LEFT JOIN u USING (file) WHERE s.sheet = 'Sheet1' AND s.row_idx > 2
"""
