"""Field edits applied to metadata maps.

Per item and field the edit with the largest sequence number wins. The
winning edits of an item form one small map (bounded by the number of field
names) that replaces or adds those keys in the item's map; other keys stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_edits(edits: DataFrame) -> DataFrame:
    """One row per item: the map of its latest value per field and the number
    of distinct edits (sequence numbers) it received."""
    per_field = edits.groupBy("item", "field").agg(
        F.max_by("value", "seq").alias("value"), F.countDistinct("seq").alias("n"))
    return per_field.groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("edit_map"),
        F.sum("n").cast("long").alias("edits"))


def apply_edit_map(fields, edit_map):
    """``fields`` with the keys of ``edit_map`` replaced or added. A NULL
    ``fields`` counts as empty when there are edits and stays NULL otherwise."""
    base = F.coalesce(fields, F.create_map().cast("map<string,string>"))
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(edit_map), k))
    return F.when(edit_map.isNull(), fields).otherwise(F.map_concat(kept, edit_map))


def apply_field_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Catalog rows (item, fields, edits) after the edits; edits to unknown
    items are ignored."""
    latest = latest_edits(edits)
    joined = catalog.join(latest, "item", "left")
    return joined.select("item", apply_edit_map(F.col("fields"), F.col("edit_map")).alias("fields"),
                         F.coalesce("edits", F.lit(0)).cast("long").alias("edits"))


def unknown_item_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Distinct edit rows naming no catalog item."""
    items = catalog.select("item")
    return edits.select("item", "field", "value", "seq").distinct().join(items, "item", "left_anti")
