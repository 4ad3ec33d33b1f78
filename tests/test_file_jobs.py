"""Jobs over the library's files: mirroring, ingest from bytes, returns workbooks."""

import contextlib
import datetime as dt
import io
import re
from ledgerline.sources.by_file import FileTables
from ledgerline.sources.tables import SCHEMAS


def library(spark, folder: str, contents: dict) -> str:
    """Catalog and contents of made-up files under ``folder``; returns it."""
    listed = [(f"i{k}", path, path.rsplit("/", 1)[1], dt.datetime(2024, 1, 1), 1, None) for k, path in enumerate(contents)]
    spark.createDataFrame(listed, SCHEMAS["file_catalog"]).write.parquet(f"{folder}/file_catalog.parquet")
    spark.createDataFrame(list(contents.items()), SCHEMAS["file_contents"]).write.parquet(f"{folder}/file_contents.parquet")
    return folder


def shuffles_of(df, column: str) -> int:
    """Shuffles in the plan of ``df`` that move ``column``."""
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain("formatted")
    steps = re.findall(r"\(\d+\) Exchange\n(?:Input|Output) \[\d+\]: \[(.*?)\]", plan.getvalue())
    return sum(f"{column}#" in step for step in steps)


def test_only_loads_in_use_are_read(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "file string, v int")
    for _ in range(3):
        FileTables(spark, scratch).replace({"rows": rows})
    found = FileTables(spark, scratch).read("rows", "file string, v int")
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1), ("b", 2)]
    assert len(found.inputFiles()) and "PartitionFilters: [isnotnull(load" in found._jdf.queryExecution().executedPlan().toString()
