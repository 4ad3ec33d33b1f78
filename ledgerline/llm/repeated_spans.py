"""Remove passages that occur in more than one place of a corpus.

From every sentence on, and up to every sentence, the shortest run of several
sentences with enough words is hashed; together these cover a repeated passage from its
first sentence to its last. Runs with equal hashes are brought together over the
whole corpus; the first place of each stays, and elsewhere the sentences of the
run are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_rows, materialize, read

#: Words that a run of sentences has at least.
LEAST_WORDS = 25
SENTENCE = re.compile(r"[^\n]*?(?:[.!?]+(?=\s)\s*|\n\s*|$)")


#: What a sentence that alone has enough words for a run is cut into.
PART = re.compile(rf"\s*(?:\S+\s*){{1,{LEAST_WORDS - 1}}}")


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence with the white space after it. Sentences
    end at ``.``, ``!`` or ``?`` before white space, and at line ends; those of
    LEAST_WORDS words or more count as several, cut after every so many words."""
    found = []
    for start, end in (m.span() for m in SENTENCE.finditer(text) if m.end() > m.start()):
        # A word and the space after it take two characters at least.
        long = end - start >= 2 * LEAST_WORDS - 1 and len(text[start:end].split()) >= LEAST_WORDS
        found += [m.span() for m in PART.finditer(text, start, end)] if long else [(start, end)]
    return found


def shortest_runs(sizes: list[int], least_words: int) -> set[tuple[int, int]]:
    """First sentence and end (exclusive) of the shortest runs with enough words
    that begin or end at each sentence; ``sizes`` are the sentences' words."""
    total = [0, *accumulate(sizes)]
    begun = {(i, bisect_left(total, total[i] + least_words)) for i, n in enumerate(sizes) if n}
    ended = {(bisect_right(total, total[i + 1] - least_words) - 1, i + 1) for i, n in enumerate(sizes) if n}
    return {(first, end) for first, end in begun | ended if first >= 0 and end < len(total)}


def _runs(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        text = row["text"] or ""
        words = [text[a:b].lower().split() for a, b in sentences(text)]
        digests = [xxhash.xxh3_128_digest(" ".join(w)) for w in words]
        tag = row["tag"] << 32
        for first, end in shortest_runs([len(w) for w in words], LEAST_WORDS):
            yield xxhash.xxh3_128_digest(b"".join(digests[first:end])), row["doc_id"], tag | first, end


def _without(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        text, gone = row["text"] or "", set()
        spans = sentences(text)
        for r in row["runs"] or ():
            gone.update(range(r["first"], r["end"]))
        kept = "".join(text[a:b] for i, (a, b) in enumerate(spans) if i not in gone) if gone else row["text"]
        yield row["doc_id"], kept, len(spans), len(gone)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the sentences of repeated passages.

    Returns a row per row of ``docs``: doc_id, text, n_sentences and n_removed.
    Case and white space don't count. The first place is the one with the
    smallest doc_id, then the earliest in its text. Texts without repeats are
    returned unchanged, NULL included. Rows are judged by their own text, also
    where a doc_id is repeated; those that repeat both have the same places and
    keep or lose them together. Rows without a doc_id have no place in the order:
    they keep their text and cost no other row its own.
    """
    # 31 bits tell the texts of rows with one doc_id apart.
    tag = F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    texts = docs.select("doc_id", "text", tag.alias("tag"))
    runs = materialize(map_rows(texts.where("doc_id IS NOT NULL"), _runs, "digest binary, doc_id long, at long, end int", 20_000), "sentence-runs")
    # Written before the join, which can then split the rows of a hot run.
    place = F.struct("doc_id", "at")
    repeated = materialize(runs.groupBy("digest").agg(F.min(place).alias("place"), F.max(place).alias("last_place"))
                           .where("place <> last_place").select("digest", "place"), "repeated-runs")
    later = (runs.join(repeated, "digest").where("struct(doc_id, at) <> place")
             .groupBy(F.col("doc_id").alias("of_doc"), F.shiftright("at", 32).cast("int").alias("of_tag"))
             .agg(F.collect_set(F.struct(F.col("at").bitwiseAND(F.lit((1 << 31) - 1)).alias("first"), "end")).alias("runs")))
    found = texts.join(later, (F.col("doc_id") == F.col("of_doc")) & (F.col("tag") == F.col("of_tag")), "left")
    return map_rows(found.select("doc_id", "text", "runs"), _without, "doc_id long, text string, n_sentences int, n_removed int", 200)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, passages that an earlier one has removed."""
    return remove_repeated_spans(read(spark, base_dir, "documents"))
