"""Ranked word search over all documents, with blocked posting lists.

The documents' words are weighted once: a document becomes a vector of whole
numbers, one for each query term that it holds, and its score for a query is a
plain weighted sum. Documents are indexed in shards of bounded size. In a shard,
each term's posting list is split into blocks of similar documents, and a block
is summarised by the largest weight of each term in it. The summary bounds the
score of every document in the block, so a block is only opened if one of its
documents may still be among the best. Nothing is skipped on an estimate: the
result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import materialize, read
from ledgerline.llm.words import WordHasher, spans
from ledgerline.session import ship_package

#: Documents returned for each query.
BEST = 20
#: Distinct query terms that are searched at a time: what each task knows of the queries.
QUERY_TERMS = 200_000
#: Postings of a shard, about: bounds a task's memory.
SHARD_POSTINGS = 600_000
#: Documents of a block, about.
BLOCK_SIZE = 32
#: Length of the sketches by which similar documents are found.
SKETCH = 16
#: Documents with the same average length have this weight factor, less for shorter ones.
FULL_LENGTH, LENGTH_PERCENT = 100, 25


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _vectors(known: np.ndarray):
    """Rows (doc_id, size, terms, counts): a document's number of terms, and
    which of the ``known`` ones it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHasher(marks="all")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, terms, counts = [], [], []
                for text in part["text"]:
                    words = hashed(text.as_py())
                    place = np.minimum(np.searchsorted(known, words), known.size - 1)
                    held, often = np.unique(place[known[place] == words], return_counts=True)
                    sizes.append(words.size)
                    terms.append(held)
                    counts.append(often)
                ends = np.concatenate([[0], np.cumsum([t.size for t in terms])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts).astype(np.int32))),
                ], names=["doc_id", "size", "terms", "counts"])

    return run


class Shard:
    """The blocked index of some documents.

    ``docs`` are their ids; document i has the weights ``weights[at[i]:at[i + 1]]``
    (positive whole numbers, as doubles) for ``terms[...]``. Each document has a
    term. Sums stay exact: doubles hold whole numbers up to 2^53. ``partners``
    gives the terms that occur in a query together with a given one.
    """

    def __init__(self, docs: np.ndarray, at: np.ndarray, terms: np.ndarray, weights: np.ndarray, partners):
        self.docs, self.at, self.terms, self.weights, self._partners = docs, at, terms, weights, partners
        order = np.argsort(terms, kind="stable")
        self._holders = np.repeat(np.arange(docs.size), np.diff(at))[order]
        self.held, starts = np.unique(terms[order], return_index=True)
        self._lists = np.append(starts, terms.size)
        self.largest = np.maximum.reduceat(weights[order], starts)
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (self.held.size, SKETCH))
        place = np.searchsorted(self.held, terms)
        sketch = np.stack([np.add.reduceat(weights * signs[place, k], at[:-1]) for k in range(SKETCH)], axis=1)
        self._sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self._blocks: dict[int, tuple] = {}
        self._wanted = np.zeros(int(self.held[-1]) + 1, bool)

    def blocks(self, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The posting list of the i-th held term in blocks: documents, where
        each block starts, and the blocks' summaries (terms, largest weights,
        where each summary starts). Summaries leave out terms that no query has
        together with this one."""
        if i not in self._blocks:
            members = self._holders[self._lists[i]:self._lists[i + 1]]
            # Evenly drawn documents of the list are the centres; each one joins the most similar.
            centres = members[::BLOCK_SIZE]
            nearest = np.argmax(self._sketch[members] @ self._sketch[centres].T, axis=1) if centres.size > 1 else np.zeros(members.size, int)
            order = np.argsort(nearest, kind="stable")
            members, nearest = members[order], nearest[order]
            starts = np.flatnonzero(np.diff(nearest, prepend=-1))
            entries, _ = spans(self.at[members], self.at[members + 1])
            block = np.repeat(np.repeat(np.arange(starts.size), np.diff(np.append(starts, members.size))),
                              self.at[members + 1] - self.at[members])
            partners = self._partners(int(self.held[i]))
            partners = partners[partners < self._wanted.size]
            self._wanted[partners] = True
            wanted = self._wanted[self.terms[entries]]
            self._wanted[partners] = False
            entries, block = entries[wanted], block[wanted]
            key = block * self._wanted.size + self.terms[entries]
            order = np.argsort(key)
            key = key[order]
            firsts = np.flatnonzero(np.diff(key, prepend=-1))
            self._blocks[i] = (members, starts, key[firsts] % self._wanted.size,
                               np.maximum.reduceat(self.weights[entries[order]], firsts),
                               np.flatnonzero(np.diff(key[firsts] // self._wanted.size, prepend=-1)))
        return self._blocks[i]

    def score(self, members: np.ndarray, factors: np.ndarray) -> np.ndarray:
        entries, begins = spans(self.at[members], self.at[members + 1])
        return np.add.reduceat(self.weights[entries] * factors[self.terms[entries]], begins)

    def search(self, query: dict[int, float], factors: np.ndarray, best: list[tuple[float, int]], size: int) -> list[tuple[float, int]]:
        """The ``size`` best (-score, doc_id) of ``best`` and this shard's
        documents. ``query`` has a factor for each term; ``factors`` are two
        arrays of zeros for all terms, and are left so.

        Lists are opened by falling bound on what their term adds. A document is
        judged in the first opened list that holds it, so the summaries of later
        ones only count terms not opened yet.
        """
        place = np.searchsorted(self.held, list(query))
        gains = sorted(((f * self.largest[i], int(i), t, f) for (t, f), i in zip(query.items(), place)
                        if i < self.held.size and self.held[i] == t and f), reverse=True)
        rest = float(sum(g for g, *_ in gains))
        left, whole = factors
        for _, _, t, f in gains:
            left[t] = whole[t] = f
        seen = np.zeros(self.docs.size, bool)
        for gain, i, t, _ in gains:
            least = -best[-1][0] if len(best) == size else 0.0
            if rest < least:
                break
            members, starts, terms, largest, begins = self.blocks(i)
            bounds = np.add.reduceat(largest * left[terms], begins)
            opened = np.repeat(bounds >= max(least, 1.0), np.diff(np.append(starts, members.size)))
            new = members[opened & ~seen[members]]
            seen[members] = True
            rest -= gain
            left[t] = 0
            if new.size:
                scores = self.score(new, whole)
                good = scores >= max(least, 1.0)
                best = sorted(best + list(zip((-scores[good]).tolist(), self.docs[new[good]].tolist())))[:size]
        for _, _, t, _ in gains:
            left[t] = whole[t] = 0
        return best


def _shards(batches: Iterator[pa.RecordBatch], weigh, partners) -> Iterator[Shard]:
    """The partition's documents in shards of about SHARD_POSTINGS postings."""
    held: list[tuple] = []

    def build() -> Shard:
        docs, sizes, lengths, terms, counts = (np.concatenate(c) for c in zip(*held))
        weights = weigh(np.repeat(sizes, lengths), counts)
        return Shard(docs, np.concatenate([[0], np.cumsum(lengths)]), terms, weights.astype(float), partners)

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            lists = part["terms"]
            held.append((part["doc_id"].to_numpy(), part["size"].to_numpy(), lists.value_lengths().to_numpy().astype(np.int64),
                         lists.flatten().to_numpy().astype(np.int64), part["counts"].flatten().to_numpy().astype(np.int64)))
            if sum(h[3].size for h in held) >= SHARD_POSTINGS:
                yield build()
                held.clear()
    if held:
        yield build()


def _search(queries: list[tuple[int, dict[int, int]]], term_weights: np.ndarray, documents: int, total: int, size: int):
    def weigh(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        spread = FULL_LENGTH - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // total
        return 1_000_000_000 * counts // (1000 * counts + 12 * spread)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.zeros((2, term_weights.size))
        weighted = [(q, {t: float(n * term_weights[t]) for t, n in terms.items()}) for q, terms in queries]
        best: dict[int, list] = {q: [] for q, _ in queries}
        asked: dict[int, list] = {}
        for _, terms in queries:
            together = np.array(list(terms), np.int64)
            for t in terms:
                asked.setdefault(t, []).append(together)

        def partners(term: int) -> np.ndarray:
            return np.concatenate(asked[term])

        for shard in _shards(batches, weigh, partners):
            for q, terms in weighted:
                best[q] = shard.search(terms, factors, best[q], size)
        rows = [(q, d, int(-s)) for q, found in best.items() for s, d in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["query", "doc_id", "score"])

    return run


def _best_of(found: DataFrame, size: int, *groups: str) -> DataFrame:
    order = Window.partitionBy("query", *groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def search(docs: DataFrame, queries: DataFrame, size: int = BEST) -> DataFrame:
    """The ``size`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z are compared without case. Returns item_id, rank (from 1),
    doc_id and score: the sum over the query's terms, repeats included, of the
    term's rarity times its saturated count in the document, in whole numbers.
    Equal scores rank by doc_id; documents with score 0 are left out.

    NULL and empty texts hold no terms and are never found. Repeated rows of
    ``docs`` are documents of their own; rows without a doc_id can't be named
    and are left out altogether. Repeated rows of ``queries`` count once, and an
    item_id with several texts gets a ranking for each of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    hashed = WordHasher(marks="all")
    found, block, terms = None, [], 0
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    for row in queries.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        words = Counter(hashed(row.text).tolist())
        if block and terms + len(words) > QUERY_TERMS:
            part = _search_block(texts, block, size)
            found, block, terms = part if found is None else found.unionByName(part), [], 0
        block.append((row.item_id, words))
        terms += len(words)
    part = _search_block(texts, block, size)
    return part if found is None else found.unionByName(part)


def _search_block(texts: DataFrame, queries: list[tuple[int, Counter]], size: int) -> DataFrame:
    """``search`` for some queries, given by the hashes of their terms."""
    spark = texts.sparkSession
    known = np.array(sorted({w for _, words in queries for w in words}) or [0], np.uint64)
    code = {w: i for i, w in enumerate(known.tolist())}
    vectors = materialize(texts.mapInArrow(_vectors(known), "doc_id long, size long, terms array<int>, counts array<int>"), "term-vectors")
    documents, total = vectors.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.full(known.size, term_weight(documents, 0), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each query term
        weights[row.term] = term_weight(documents, row["count"])
    coded = [(i, {code[w]: n for w, n in words.items()}) for i, (_, words) in enumerate(queries)]
    found = vectors.where(F.size("terms") > 0).mapInArrow(_search(coded, weights, documents, max(total, 1), size),
                                                          "query long, doc_id long, score long")
    # Tasks' results meet in a few hundred groups first, so that many tasks make no large last one.
    found = _best_of(found.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(256))), size, "share").drop("rank", "share")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query long, item_id long")
    return _best_of(found, size).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each benchmark item, the twenty documents that match its words best."""
    return search(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
