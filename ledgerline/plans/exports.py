"""Report workbooks and files written from tables.

Each export writes into a stable folder and overwrites same-named files, so a
rerun (or a retried task) replaces its own output. The returned manifest is
stored as a table next to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.fieldmaps import apply_field_edits
from ledgerline.operators.lookup import lookup_codes
from ledgerline.operators.sheets import SKIPROWS, data_rows, header_rows
from ledgerline.plans.prices import (
    BENCHMARK, RETURN_SPREADS_SQL, ROLLING_MONTHS, ROLLING_RETURNS_SQL, clean_prices, monthly_report)
from ledgerline.plans.sheets import KEY_COLUMN, WANTED, kind_profile
from ledgerline.plans.workbooks import selected_files, stage_ingest
from ledgerline.session import dataset_dir
from ledgerline.sources import store
from ledgerline.sources.files import spread_files
from ledgerline.sources.files import write_files as store_files
from ledgerline.sources.tables import read_table, read_tables
from ledgerline.sources.workbooks import decode_paths, export_blocks, sheet_block

PROFILE_HEADER = ["column", "number", "text", "boolean", "date", "empty"]


def header_and_data_blocks(rows: DataFrame, start_row: int = 0, skiprows: int = SKIPROWS) -> DataFrame:
    """Per file, one Sheet1 block: the header names at ``start_row`` and the
    data rows below it in their original order and spacing. A sheet without
    data rows gives its header alone."""
    headers = header_rows(rows, skiprows=skiprows)
    data = headers.join(data_rows(rows, skiprows=skiprows), "file", "left").withColumn("sheet", F.lit("Sheet1"))
    return sheet_block(data.withColumn("row_idx", F.col("row_idx") - (skiprows + 1)),
                       start_row=start_row, header=F.col("header"))


def whole_sheet_blocks(rows: DataFrame) -> DataFrame:
    """Every sheet of every file as one block at row 0, rows at their own index."""
    return sheet_block(rows)


def profile_blocks(rows: DataFrame, start_row: int = 1) -> DataFrame:
    """Per file, a 'Profile' sheet with a header row and one row per wanted
    column giving its cell counts by kind."""
    profile = kind_profile(rows)
    counts = ["number", "text", "boolean", "date", "empty"]
    as_rows = profile.select(
        "file",
        (F.regexp_extract("column", r"(\d+)$", 1).cast("long") - 1).alias("row_idx"),
        F.array(F.col("column"), *[F.col(c).cast("string") for c in counts]).alias("cells"),
        F.array(F.lit("text"), *[F.lit("number") for _ in counts]).alias("kinds"))
    return sheet_block(as_rows.withColumn("sheet", F.lit("Profile")), block_idx=1, start_row=start_row,
                       header=F.array(*[F.lit(h) for h in PROFILE_HEADER]))


SPREAD_COLUMNS = ["month_return", "benchmark_return", "spread"]
ROLLING_COLUMNS = [f"return_{n}m" for n in ROLLING_MONTHS]


def returns_blocks(clean: DataFrame) -> DataFrame:
    """Per month, the sheets 'Spreads' and 'Rolling' of its returns workbook:
    one row per series, returns as unrounded numbers."""
    report = monthly_report(clean).where(F.col("series") != BENCHMARK).select(
        "*", F.format_string("Returns %s.xlsx", F.date_format("month", "yyyy-MM")).alias("file"),
        F.row_number().over(Window.partitionBy("month").orderBy("series")).cast("long").alias("place"))

    def sheet(name: str, idx: int, columns: list[str]):
        return F.struct(F.lit(name).alias("sheet"), F.lit(idx).alias("idx"),
                        F.array(*[F.lit(c) for c in ["series", *columns]]).alias("header"),
                        F.array("series", *[F.col(c).cast("string") for c in columns]).alias("cells"),
                        F.array(F.lit("text"), *[F.lit("number")] * len(columns)).alias("kinds"))

    sheets = report.select("file", (F.col("place") - 1).alias("row_idx"), F.explode(F.array(
        sheet("Spreads", 0, SPREAD_COLUMNS), sheet("Rolling", 1, ROLLING_COLUMNS))).alias("s"))
    return sheet_block(sheets.select("file", "row_idx", "s.*"), block_idx=F.col("idx"), header=F.col("header"))


def returns_in_workbooks(rows: DataFrame) -> DataFrame:
    """What returns workbooks hold, from their decoded rows: per file and series
    the values of both sheets and how many of them are stored as numbers."""
    def value(sheet: str, at: int, name: str):
        return F.max(F.when(F.col("sheet") == sheet, F.get("cells", F.lit(at)).cast("double"))).alias(name)

    numbers = F.size(F.filter("kinds", lambda k: k == "number"))
    return rows.where("row_idx > 0").groupBy("file", F.get("cells", F.lit(0)).alias("series")).agg(
        *[value("Spreads", i, c) for i, c in enumerate(SPREAD_COLUMNS, 1)],
        *[value("Rolling", i, c) for i, c in enumerate(ROLLING_COLUMNS, 1)], F.sum(numbers).alias("number_cells"))


# Job entry points.

def publish_returns_workbooks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one returns workbook per month, replacing those of the same name,
    and return what they hold, read back from the stored files."""
    out_dir = out_dir or dataset_dir(spark, base_dir, "exports", "returns")
    manifest = export_blocks(returns_blocks(clean_prices(read_table(spark, base_dir, "prices"))),
                             f"{out_dir}/files", f"{out_dir}/manifest")
    return returns_in_workbooks(decode_paths(manifest, f"{out_dir}/files", path_col="name"))


def export_sheet(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 start_row: int = 0) -> DataFrame:
    """Write each workbook's header and data rows as a one-sheet workbook with
    the header at ``start_row``; return the manifest of written files."""
    out_dir = out_dir or dataset_dir(spark, base_dir, "exports", "sheets")
    blocks = header_and_data_blocks(read_table(spark, base_dir, "sheet_rows"), start_row)
    return export_blocks(blocks, f"{out_dir}/files", f"{out_dir}/manifest")


def export_workbook(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each source workbook again with all its sheets plus a 'Profile'
    sheet (header at row 1); return the manifest of written files."""
    out_dir = out_dir or dataset_dir(spark, base_dir, "exports", "workbooks")
    rows = read_table(spark, base_dir, "sheet_rows")
    blocks = whole_sheet_blocks(rows).unionByName(profile_blocks(rows))
    return export_blocks(blocks, f"{out_dir}/files", f"{out_dir}/manifest")


def catalog_sidecars(catalog: DataFrame) -> DataFrame:
    """Per catalog item, a JSON sidecar (name + '.json') with its metadata."""
    body = F.to_json(F.struct("item", "path", "name", "modified_at", "size_bytes", "fields"))
    return catalog.select(F.concat(F.col("path"), F.lit(".json")).alias("name"),
                          F.encode(body, "UTF-8").alias("content"))


def write_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every catalog item's metadata sidecar as a file; return the manifest."""
    out_dir = out_dir or dataset_dir(spark, base_dir, "exports", "sidecars")
    sidecars = spread_files(catalog_sidecars(read_table(spark, base_dir, "file_catalog")), "name", 10_000)
    return store_files(sidecars, f"{out_dir}/files", f"{out_dir}/manifest")


def publish_edits(manifest: DataFrame, catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Metadata edits tagging each published workbook's catalog item: Status
    'Published' and PublishedAs the written path, sequenced after every
    existing edit so they win."""
    base_seq = F.coalesce(edits.agg(F.max("seq")).scalar(), F.lit(0))
    items = manifest.join(catalog.select(F.col("path").alias("name"), "item"), "name")
    return items.select(
        "item", F.explode(F.array(
            F.struct(F.lit("Status").alias("field"), F.lit("Published").alias("value"), F.lit(1).alias("k")),
            F.struct(F.lit("PublishedAs").alias("field"), F.col("path").alias("value"), F.lit(2).alias("k")),
        )).alias("e")).select("item", "e.field", "e.value", (base_seq + F.col("e.k")).cast("long").alias("seq"))


def enriched_blocks(staged: DataFrame, mapping: DataFrame) -> DataFrame:
    """Staged rows with the Column5 code mapped, laid out as one Sheet1 block
    per file: header at row 0, data rows keeping their spacing. Cells keep
    their kinds, so numbers stay numbers; a label has its kind in the mapping."""
    looked_up = lookup_codes(staged.withColumn("key", F.col(KEY_COLUMN)), mapping, label_kind_col="label_kind")
    names = [*WANTED, f"{KEY_COLUMN} mapped", f"{KEY_COLUMN} status"]
    cells = F.array(*[F.col(n) for n in WANTED], F.col("mapped"), F.col("status"))
    own_kind = F.get("kinds", F.lit(WANTED.index(KEY_COLUMN)))
    mapped_kind = F.when(F.col("mapped").isNotNull(), F.coalesce("label_kind", own_kind, F.lit("text")))
    kinds = F.concat("kinds", F.array(mapped_kind, F.lit("text")))
    data = looked_up.select("file", (F.col("row_idx") - (SKIPROWS + 1)).alias("row_idx"),
                            cells.alias("cells"), kinds.alias("kinds"))
    return sheet_block(data.withColumn("sheet", F.lit("Sheet1")), start_row=0,
                       header=F.array(*[F.lit(n) for n in names]))


def workbook_enrich_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the inbound workbooks, enrich Column5 from the mapping sheet,
    write one report workbook per file, tag the catalog items as published
    (on top of the pending metadata edits) and clear the staging table.

    Returns the published files: item, name, path, bytes and the item's new
    Status.
    """
    out_dir = out_dir or dataset_dir(spark, base_dir, "publish")
    catalog, rows, mapping, edits = read_tables(spark, base_dir, "file_catalog", "sheet_rows", "code_map",
                                                "metadata_updates")
    staged = spark.read.parquet(stage_ingest(rows, selected_files(catalog), f"{out_dir}/tables"))
    manifest = export_blocks(enriched_blocks(staged, mapping), f"{out_dir}/files", f"{out_dir}/manifest")
    all_edits = edits.unionByName(publish_edits(manifest, catalog, edits))
    tagged = spark.read.parquet(store.replace_table(apply_field_edits(catalog, all_edits),
                                                    f"{out_dir}/tables/file_catalog"))
    store.replace_table(spark.createDataFrame([], staged.schema), f"{out_dir}/tables/staging")
    store.prune_own_versions(f"{out_dir}/tables/staging", keep=1)  # the rows staged above go with their version
    items = catalog.select(F.col("path").alias("name"), "item")
    return manifest.join(items, "name").join(tagged, "item").select(
        "item", "name", "path", "bytes", F.try_element_at("fields", F.lit("Status")).alias("status"))


#: What ``publish_returns_workbooks`` returns, in DuckDB's dialect.
PUBLISH_RETURNS_WORKBOOKS_SQL = f"""
WITH s AS ({RETURN_SPREADS_SQL}), r AS (
  SELECT series, month, max(rolling_return) FILTER (months = 3) AS return_3m,
         max(rolling_return) FILTER (months = 6) AS return_6m, max(rolling_return) FILTER (months = 12) AS return_12m
  FROM ({ROLLING_RETURNS_SQL}) GROUP BY ALL)
SELECT 'Returns ' || strftime(s.month, '%Y-%m') || '.xlsx' AS file, s.series, month_return, benchmark_return, spread,
       return_3m, return_6m, return_12m,
       (month_return IS NOT NULL)::BIGINT + (benchmark_return IS NOT NULL)::BIGINT + (spread IS NOT NULL)::BIGINT
       + (return_3m IS NOT NULL)::BIGINT + (return_6m IS NOT NULL)::BIGINT + (return_12m IS NOT NULL)::BIGINT AS number_cells
FROM s LEFT JOIN r USING (series, month)
"""
