"""Find benchmark items in a corpus with spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions, so a
substituted word there leaves its hash unchanged. All masked windows of the
benchmark and of the documents are hashed and joined. A bitmap of fixed size,
made from the benchmark's hashes, lets a document send only windows that may
match; it never loses one. Around each hit the item and the document are then
compared word by word, tolerating further substitutions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_rows, materialize, read, row_key
from ledgerline.llm.words import WordHasher, mix, windows
from ledgerline.session import ship_package

#: Word positions that each seed compares.
MASKS = ((0, 1, 3, 6, 7, 9), (0, 1, 2, 5, 7, 8), (0, 2, 3, 4, 8, 9))
#: Items of this many words up to the shortest mask are looked for as a whole;
#: shorter ones can't be told from ordinary phrases.
SHORT_ITEM = 4
SHORTEST_MASK = 1 + min(max(mask) for mask in MASKS)
#: Bits of the bitmap, two for each benchmark window.
BITS = 1 << 24
#: A match has this many equal words, or the whole item if it has fewer.
LEAST_WORDS = 12
#: Hits of a document that are compared in one go, with their items' texts.
HITS = 1000
#: What an unequal word takes from a match; equal ones add 1.
PENALTY = 2.0


def _seeds(words: np.ndarray, sizes: tuple[int, ...] | None) -> list[np.ndarray]:
    """The masked windows, and those of as many words as short items have:
    ``sizes``, or for an item itself (None) its own size if it is short."""
    if sizes is None:
        sizes = (words.size,) if SHORT_ITEM <= words.size < SHORTEST_MASK else ()
    return [mix(windows(words, max(mask) + 1, mask) + np.uint64(k)) for k, mask in enumerate(MASKS)] + [
        mix(windows(words, size) + np.uint64(1000 + size)) for size in sizes]


def _probes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes % np.uint64(BITS), (hashes >> np.uint64(32)) % np.uint64(BITS)


def _windows(key: str, bitmap=None, sizes: tuple[int, ...] | None = None):
    """Rows (hash, key, position) of all masked windows, or of those that the
    bitmap lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHasher(marks="space")
        bits = np.unpackbits(bitmap.value, bitorder="little") if bitmap is not None else None
        for batch in batches:
            for row, text in zip(batch[key], batch["text"]):
                for hashes in _seeds(hashed(text.as_py()), sizes):
                    at = np.arange(hashes.size)
                    if bits is not None:
                        at = at[bits[hashes % np.uint64(BITS)] == 1]
                        at = at[bits[_probes(hashes[at])[1]] == 1]
                    if at.size:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(hashes[at].view(np.int64)), pa.array(np.full(at.size, row.as_py())), pa.array(at)],
                            names=["hash", key, "position"])

    return run


def best_match(item: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best run of equal words, few unequal ones among them, where word i
    of the item faces word i + ``shift`` of the document: start and end in the
    document, and the number of equal words."""
    low, high = max(0, -shift), min(item.size, words.size - shift)
    equal = item[low:high] == words[low + shift:high + shift]
    total = np.concatenate([[0.0], np.cumsum(np.where(equal, 1.0, -PENALTY))])
    gain = total - np.minimum.accumulate(total)
    end = int(np.argmax(gain))
    start = end - int(np.argmin(total[:end + 1][::-1]))
    return low + shift + start, low + shift + end, int(equal[start:end].sum())


def _verify(rows: Iterator[dict]) -> Iterator[tuple]:
    hashed = WordHasher(marks="space")
    for row in rows:
        words, found = hashed(row["text"]), {}
        for hit in row["hits"]:
            item = hashed(hit["item"])
            start, end, equal = best_match(item, words, hit["shift"])
            if equal >= min(LEAST_WORDS, item.size) and equal > found.get(hit["text_key"], (0,))[0]:
                found[hit["text_key"]] = equal, start, end, item.size, hit["item_id"]
        for equal, start, end, size, item_id in found.values():
            yield row["doc_id"], item_id, start, end, equal, equal / size


def _short_sizes(rows: Iterator[dict]) -> Iterator[tuple]:
    hashed = WordHasher(marks="space")
    for row in rows:
        size = hashed(row["text"]).size
        if SHORT_ITEM <= size < SHORTEST_MASK:
            yield (size,)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold passages of ``benchmark`` (item_id, text).

    Returns a row per document and item: first_word and end_word in the
    document, equal_words, and share of the item. Case of A-Z and punctuation
    don't count. Every distinct text of the benchmark is an item, also where its
    item_id is missing or repeated; of equal texts, the smallest item_id is
    reported. Items too short for a mask must occur as a whole, and those of
    fewer than SHORT_ITEM words are not searched. Documents without an id or a text
    have no matches.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = materialize(items.withColumn("text_key", F.xxhash64("text")), "benchmark-items")
    seeds = materialize(items.mapInArrow(_windows("text_key"), "hash long, text_key long, position long"), "benchmark-seeds")
    unsigned = F.col("hash").bitwiseAND(F.lit(BITS - 1)), F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(BITS - 1))
    bit = F.explode(F.array(*unsigned)).alias("bit")
    parts = seeds.select(bit).groupBy(F.expr("bit DIV 64").cast("int").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS int))")).alias("bits")).toPandas()  # BITS / 64 rows at most
    bits = np.zeros(BITS // 64, np.int64)
    bits[parts["part"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64)
    bitmap = spark.sparkContext.broadcast(bits.view(np.uint8))
    short = map_rows(items.select("text"), _short_sizes, "size int").distinct().collect()  # a row for each size below the masks'
    sizes = tuple(sorted(row.size for row in short))
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    hits = (texts.mapInArrow(_windows("doc_id", bitmap, sizes), "hash long, doc_id long, position long")
            .join(seeds.withColumnRenamed("position", "item_position"), "hash")
            .select("doc_id", "text_key", (F.col("position") - F.col("item_position")).alias("shift")).distinct())
    hits = materialize(hits, "seed-hits")
    # A document with a phrase that many items share is compared with some of them at a time.
    many = hits.groupBy("doc_id").agg(F.ceil(F.count(F.lit(1)) / HITS).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("text_key", "shift"), F.coalesce("parts", F.lit(1)))
    grouped = (hits.join(many, "doc_id", "left").select("doc_id", "text_key", "shift", part.alias("part"))
               .join(items.withColumnRenamed("text", "item"), "text_key")
               .groupBy("doc_id", "part").agg(F.collect_list(F.struct("text_key", "item_id", "shift", "item")).alias("hits")))
    return map_rows(texts.join(grouped, "doc_id"), _verify,
                    "doc_id long, item_id long, first_word long, end_word long, equal_words long, share double").distinct()


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Rows are
    judged by their own text, also where a doc_id is repeated or missing."""
    rows = docs.select(row_key(docs).alias("doc_id"), "text")
    found = find_leaks(rows, benchmark).select(F.col("doc_id").alias("key")).distinct()
    return docs.join(found, row_key(docs) == found["key"], "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
