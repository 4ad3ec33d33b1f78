"""Render logged conversations, each once and in its longest form.

Chat services log a conversation anew after every turn, so most logged ones are
the beginning of a longer one. A rolling hash over the turns names every
beginning; an anti-join drops the conversations that equal the beginning of a
longer one, and of equal ones the first stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import materialize, read


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation, numbered from 1 and with the hash of the
    conversation up to there. Turns sent twice count once."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
              .withColumn("place", F.row_number().over(order)))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conv_id", "place", "role", "text", *[
        F.bit_xor(F.xxhash64(F.lit(seed), "place", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))).over(so_far)
        .alias(name) for seed, name in ((1, "key"), (2, "check"))])


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """The conversations that are no beginning of a longer one: conv_id, n_turns
    and copies, the number of equal ones that it stands for.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    ties by role and text, NULLs first; NULL roles and texts equal empty ones.
    Turns without a conv_id belong to no conversation and are left out.
    """
    prefixes = materialize(numbered_turns(turns).select("conv_id", "place", "key", "check"), "turn-prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    ends = prefixes.join(lengths, "conv_id")
    whole = (ends.where("place = n_turns").groupBy("key", "check", "n_turns")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    begun = ends.where("place < n_turns").select("key", "check", F.col("place").alias("n_turns")).distinct()
    return whole.join(begun, ["key", "check", "n_turns"], "left_anti").select("conv_id", "n_turns", "copies")


def plain(text):
    """The text with a space in whatever looks like a control marker, so that
    no turn can end early or pass for several; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(?=\w+\|>)", "< |")


def render(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """One text per conversation of ``kept``: each turn between markers, the
    role on the first line. Markers inside roles and texts are made plain."""
    role = F.regexp_replace(plain(F.col("role")), r"\s+", " ")
    line = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), plain(F.col("text")), F.lit("<|im_end|>"))
    texts = (numbered_turns(turns).join(kept.select("conv_id"), "conv_id", "left_semi")
             .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines")))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "copies", F.array_join("lines.line", "\n").alias("text"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logged conversations in their longest form, ready for training."""
    turns = read(spark, base_dir, "conversations")
    return render(turns, materialize(collapse_snapshots(turns), "maximal-conversations"))
