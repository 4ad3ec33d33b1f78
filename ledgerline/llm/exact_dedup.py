"""Exact deduplication against a persistent index of text digests.

The index is a table of the digests of every distinct text seen so far, with
the document that stays for each, bucketed by digest and sorted within buckets.
New documents are reduced to one row per distinct digest, compared with the
index by a sort-merge anti-join that does not move the index, and appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import materialize, read
from ledgerline.session import run_dir
from ledgerline.sources import fs

#: Distinct texts for each bucket of a new index, about 250 MB, and buckets at least.
BUCKET_ROWS, LEAST_BUCKETS = 5_000_000, 64


def digest(text):
    """SHA-256 of the text with each run of white space made one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The table of known digests: ``digest`` (binary) and ``keep_id``.

    ``path`` is a folder on storage that all executors reach; an index found
    there is continued. The number of ``buckets`` stays the same over the index's
    life and is noted beside it. By default it follows from the first texts
    added, one for BUCKET_ROWS of them; give it where many more will come.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        if fs.is_file(f"{path}-buckets"):
            self.buckets = int(spark.read.text(f"{path}-buckets").first()[0])
            self._open()

    def _open(self) -> None:
        path, buckets = self.path, self.buckets
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def _create(self, texts: int) -> None:
        """Make the table before the first ``texts`` distinct texts are added."""
        if not fs.is_file(f"{self.path}-buckets"):
            self.buckets = self.buckets or max(LEAST_BUCKETS, -(-texts // BUCKET_ROWS))
            fs.write_bytes(f"{self.path}-buckets", str(self.buckets).encode())
            self._open()

    def known(self) -> DataFrame:
        """All digests so far; the index must hold some."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Register ``docs`` (doc_id, text) and say which of them stay.

        Returns one row per row of ``docs``: doc_id, digest, keep_id, the number
        of rows of ``docs`` with that text as group_size, and kept. A text that
        the index already holds keeps its earlier document; otherwise the
        smallest doc_id stays. NULL texts count as empty ones, and rows that
        repeat a doc_id share its fate. Where all ids of a text are NULL, so is
        keep_id, and the rows are kept.
        """
        rows = materialize(docs.select("doc_id", digest(docs["text"]).alias("digest")), "digests")
        groups = materialize(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                                        F.count(F.lit(1)).alias("group_size")), "digest-groups")
        self._create(groups.count())
        fresh = groups.hint("merge").join(self.known(), "digest", "left_anti")
        (fresh.select("digest", F.col("first_id").alias("keep_id")).repartition(self.buckets, "digest")
         .write.bucketBy(self.buckets, "digest").sortBy("digest").format("parquet").mode("append")
         .saveAsTable(self.table, path=self.path))
        # Read back, so that the join below can split the rows of a hot digest.
        decided = materialize(groups.hint("merge").join(self.known(), "digest"), "digest-decisions")
        return rows.join(decided, "digest").select(
            "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` with one row for each text that no earlier document has.

    Rows are judged by doc_id and text together, so a repeated or missing doc_id
    costs no other text its row. Of rows that repeat both, any one stays.
    """
    fates = materialize(index.add(docs).groupBy("doc_id", "digest").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                        .where("NOT kept OR n > 1"), "digest-fates")

    def same(found: DataFrame):
        return docs["doc_id"].eqNullSafe(found["doc_id"]) & (digest(docs["text"]) == found["digest"])

    repeated = fates.where("kept")
    once = docs.join(repeated, same(repeated), "left_semi")
    once = once.withColumn("text digest", digest(F.col("text"))).dropDuplicates(["text digest"]).drop("text digest")
    return docs.join(fates, same(fates), "left_anti").unionByName(once)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    return index.add(read(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: What ``exact_duplicates`` returns, in DuckDB's dialect.
EXACT_DUPLICATES_SQL = r"""
WITH rows AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM rows WINDOW same AS (PARTITION BY text_sha256)
"""
