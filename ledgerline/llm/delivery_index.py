"""Compare daily deliveries of documents with a kept index of all earlier ones.

The index holds every distinct set of word shingles once, with the document that
brought it first. Under a fixed order of the shingles, rare ones first, two sets
at the threshold have one of their first few in common: as many as the other set
may lack, and one more. Only those are posted, in a table bucketed by shingle, so
a delivery looks up its own few and the index itself is not moved. Wording that
many documents share comes last in the order and is hardly ever posted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.near_dedup import Similarity
from ledgerline.llm.tables import materialize, read, release_memory
from ledgerline.llm.words import WordHasher, mix, shingle_set
from ledgerline.session import run_dir, ship_package
from ledgerline.sources import fs

#: Hash cells in which shingles are counted to order them by how common they are.
CELLS = 1 << 18
#: Shingles of the first documents for each bucket of a new index, and buckets at least.
BUCKET_SHINGLES, LEAST_BUCKETS = 50_000_000, 16

POSTINGS = "shingle BIGINT, content BIGINT, n_shingles INT, delivered_on DATE"
SETS = "content BIGINT, doc_id BIGINT, delivered_on DATE, shingles ARRAY<BIGINT>"


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(CELLS)).astype(np.int64)


def posted(size: int, percent: int) -> int:
    """How many of a set's first shingles are posted and looked up."""
    return size - -(-percent * size // 100) + 1


def _count_cells(words: int):
    """Per task, in how many texts each cell's shingles occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, counts = WordHasher(), np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _cells(shingle_set(hashed(text.as_py()), words)), 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])
        release_memory()

    return run


def _sets(order, rule: Similarity):
    """Each text's set, in order, with a hash of its content; none for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [shingle_set(hashed(text.as_py()), rule.words) for text in part["text"]]
                keep = np.array([s.size > 0 for s in found])
                found = [s[np.lexsort((s, order.value[_cells(s)]))] for s in found if s.size]
                if not found:
                    continue
                ends = np.cumsum([0, *(s.size for s in found)])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].filter(pa.array(keep)), part["delivered_on"].filter(pa.array(keep)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in found]).view(np.int64)),
                    pa.array([posted(s.size, rule.percent) for s in found], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64))),
                ], names=["doc_id", "delivered_on", "content", "n_posted", "shingles"])
        release_memory()

    return run


class DeliveryIndex:
    """The distinct texts of all deliveries so far.

    ``path`` is a folder on storage that all executors reach; an index found
    there is continued, with the ``rule`` it was made with. Its shingle order and
    number of buckets follow from the first documents added. Any order finds the
    same matches; make a new index when the wording of most texts has changed, or
    lookups get slower.

    Deliveries have doc_id, delivered_on and text. Words are separated by white
    space and compared in lower case. Rows without a doc_id, a delivery date or
    words are neither compared nor kept.
    """

    def __init__(self, spark: SparkSession, path: str, rule: Similarity = Similarity()):
        self.spark, self.path, self.rule, self.order = spark, path.rstrip("/"), rule, None
        name = uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex
        self.postings, self.sets = f"delivery_postings_{name}", f"delivery_sets_{name}"
        ship_package(spark)
        if fs.is_file(f"{self.path}/order.bin"):
            self._open()

    def _open(self) -> None:
        stored = self.spark.read.format("binaryFile").load(f"{self.path}/order.bin").first()["content"]
        numbers = np.frombuffer(stored, "<i8")  # the buckets, then how common each cell is
        self.buckets, self.order = int(numbers[0]), self.spark.sparkContext.broadcast(numbers[1:])
        for table, columns, key in ((self.postings, POSTINGS, "shingle"), (self.sets, SETS, "content")):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{self.path}/{table.split('_')[1]}'")

    def _texts(self, docs: DataFrame) -> DataFrame:
        return docs.where("doc_id IS NOT NULL AND delivered_on IS NOT NULL AND text IS NOT NULL").select(
            F.col("doc_id").cast("long"), "delivered_on", F.lower("text").alias("text"))

    def _sets_of(self, docs: DataFrame) -> DataFrame:
        """The sets of ``docs``, written; the first ones also give the order."""
        texts = self._texts(docs)
        if self.order is None:
            counts = np.zeros(CELLS, "<i8")
            cells = (texts.select("text").mapInArrow(_count_cells(self.rule.words), "cell long, n long")
                     .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())  # CELLS rows at most
            counts[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.int64)
            buckets = max(LEAST_BUCKETS, -(-int(counts.sum()) // BUCKET_SHINGLES))
            fs.write_bytes(f"{self.path}/order.bin", np.concatenate([[buckets], counts]).astype("<i8").tobytes())
            self._open()
        return materialize(texts.mapInArrow(
            _sets(self.order, self.rule), "doc_id long, delivered_on date, content long, n_posted int, shingles array<long>"), "delivery-sets")

    def _append(self, rows: DataFrame, table: str, key: str) -> None:
        (rows.repartition(self.buckets, key).write.bucketBy(self.buckets, key).sortBy(key).format("parquet")
         .mode("append").saveAsTable(table, path=f"{self.path}/{table.split('_')[1]}"))

    def _add(self, sets: DataFrame) -> None:
        """Keep the sets that no delivery up to theirs has brought. A stop between
        the two tables leaves postings without a set, which match nothing."""
        first = sets.groupBy("content").agg(F.min(F.struct("delivered_on", "doc_id")).alias("first"),
                                            F.first("n_posted").alias("n_posted"), F.first("shingles").alias("shingles"))
        known = self.spark.table(self.sets).select("content", F.col("delivered_on").alias("known_on"))
        fresh = first.join(known, (first["content"] == known["content"]) & (F.col("known_on") <= F.col("first.delivered_on")), "left_anti")
        fresh = materialize(fresh.select("content", "first.doc_id", "first.delivered_on", "n_posted", "shingles"), "fresh-sets")
        self._append(fresh.select(F.explode(F.slice("shingles", F.lit(1), F.col("n_posted"))).alias("shingle"), "content",
                                  F.size("shingles").alias("n_shingles"), "delivered_on"), self.postings, "shingle")
        self._append(fresh.select("content", "doc_id", "delivered_on", "shingles"), self.sets, "content")

    def add(self, docs: DataFrame) -> None:
        """Keep ``docs`` for later comparisons. Repeating a call adds nothing."""
        self._add(self._sets_of(docs))

    def _compare(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The most similar earlier set of each set in ``pairs`` (content, other,
        delivered_on) that has one at the threshold: content, match_id, similarity."""
        known = self.spark.table(self.sets).select(F.col("content").alias("other"), F.col("doc_id").alias("match_id"),
                                                   F.col("delivered_on").alias("known_on"), F.col("shingles").alias("others"))
        shared = F.size(F.array_intersect("shingles", "others"))
        rows = (pairs.join(known, "other").where("known_on < delivered_on").join(sets.select("content", "shingles"), "content")
                .select("content", "match_id", shared.alias("shared"), (F.size("shingles") + F.size("others") - shared).alias("either"))
                .where(F.col("shared") * 100 >= F.col("either") * self.rule.percent))
        best = F.max(F.struct((F.col("shared") / F.col("either")).alias("similarity"), (-F.col("match_id")).alias("id"))).alias("best")
        return rows.groupBy("content").agg(best).select("content", (-F.col("best.id")).alias("match_id"), "best.similarity")

    def _matches(self, delivered: DataFrame) -> DataFrame:
        """The sets in ``delivered`` that an earlier delivery has something similar to.

        Sets first meet the earliest holder of each shingle they look up. That
        settles the copies of a text with any number of versions; what is left
        meets all holders of a size that allows a match.
        """
        sets = materialize(delivered.groupBy("content", "delivered_on").agg(
            F.first("n_posted").alias("n_posted"), F.first("shingles").alias("shingles")), "delivered-sets")
        looked_up = sets.select("content", "delivered_on", F.size("shingles").alias("size"),
                                F.explode(F.slice("shingles", F.lit(1), F.col("n_posted"))).alias("shingle"))
        postings = self.spark.table(self.postings).withColumnRenamed("content", "other").withColumnRenamed("delivered_on", "known_on")
        earliest = postings.join(looked_up.select("shingle"), "shingle", "left_semi").groupBy("shingle").agg(F.min(F.struct("known_on", "other")).alias("first"))
        near = (looked_up.join(earliest, "shingle").where("first.known_on < delivered_on")
                .select("content", "delivered_on", F.col("first.other").alias("other")).distinct())
        settled = materialize(self._compare(near, sets), "settled-sets")
        fits = (F.col("n_shingles") * 100 >= F.col("size") * self.rule.percent) & (F.col("size") * 100 >= F.col("n_shingles") * self.rule.percent)
        rest = (looked_up.join(settled, "content", "left_anti").join(postings, "shingle").where(fits & (F.col("known_on") < F.col("delivered_on")))
                .select("content", "delivered_on", "other").distinct())
        return settled.unionByName(self._compare(rest, sets))

    def compare(self, docs: DataFrame) -> DataFrame:
        """Compare a delivery with all earlier ones, then add it to the index.

        Returns a row for each doc_id that has a similar document of an earlier
        date: doc_id, match_id (the first document with the most similar text)
        and similarity. Documents of one delivery aren't compared with each
        other, so a delivery can be repeated. Of a repeated doc_id, the most
        similar row counts.
        """
        delivered = self._sets_of(docs)
        matches = delivered.select("doc_id", "content").join(self._matches(delivered), "content")
        best = F.max(F.struct("similarity", (-F.col("match_id")).alias("id"))).alias("best")
        found = materialize(matches.groupBy("doc_id").agg(best).select("doc_id", (-F.col("best.id")).alias("match_id"), "best.similarity"),
                            "delivery-matches")
        self._add(delivered)
        return found


def document_near_copies_against_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the latest delivery that resemble one delivered earlier."""
    docs = read(spark, base_dir, "delivered_documents")
    latest = docs.agg(F.max("delivered_on")).first()[0]
    index = DeliveryIndex(spark, run_dir(spark, "delivery-index"))
    index.add(docs.where(F.col("delivered_on") < F.lit(latest)))
    return index.compare(docs.where(F.col("delivered_on") == F.lit(latest)))
