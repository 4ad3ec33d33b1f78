"""Score the quality of texts with random-indexing word vectors.

A word's vector is the sum of fixed random codes of the words around it, over
the whole corpus: words used alike get similar vectors, also those that no
labelled text has. Vectors are kept in a table of fixed size that words are
hashed into, so counting needs one pass, a small shuffle and no vocabulary. A
document is the pooled vectors of its words; a two-layer network trained on
labelled documents gives a probability, calibrated by temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import fold_of, labelled_sample, read, release_memory
from ledgerline.llm.words import WordHasher
from ledgerline.session import ship_package

SLOTS = 1 << 14
HALF = 16  # dimensions for the words before, and as many for those after
REACH = 2
#: Labelled documents that the network is trained on, at most.
TRAINING_ROWS = 20_000
_PIECE = 1 << 16


def _hasher() -> WordHasher:
    return WordHasher(fold=False, marks="own")


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the codes of each word's neighbours over a partition."""
    release_memory()
    hashed, table = _hasher(), np.zeros(SLOTS * 2 * HALF, np.int64)
    for batch in batches:
        for text in batch["text"]:
            words = hashed(text.as_py())
            row = (words % np.uint64(SLOTS)).astype(np.int64) * (2 * HALF)
            for shift in (20, 30):  # a code has two non-zero places
                place = (words >> np.uint64(shift)).astype(np.int64) & (HALF - 1)
                sign = ((words >> np.uint64(shift + 8)).astype(np.int64) & 1) * 2 - 1
                for reach in range(1, REACH + 1):
                    np.add.at(table, row[reach:] + place[:-reach], sign[:-reach])
                    np.add.at(table, row[:-reach] + place[reach:] + HALF, sign[reach:])
    table = table.reshape(SLOTS, -1)
    used = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in table[used].T]],
                                     names=["slot", *[f"v{i}" for i in range(2 * HALF)]])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word slots, from every text of ``docs``."""
    ship_package(docs.sparkSession)
    names = [f"v{i}" for i in range(2 * HALF)]
    counted = docs.select("text").mapInArrow(_count_contexts, ", ".join(f"{c} long" for c in ["slot", *names]))
    total = counted.groupBy("slot").agg(*[F.sum(c).alias(c) for c in names]).toPandas()  # SLOTS rows at most
    vectors = np.zeros((SLOTS, 2 * HALF), np.float32)
    vectors[total["slot"].to_numpy(np.int64)] = total[names].to_numpy(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features: mean and spread of its words' vectors, how much
    neighbouring words agree in each dimension, and its length."""
    n = words.size
    if not n:
        return np.zeros(3 * vectors.shape[1] + 2, np.float32)
    slots = (words % np.uint64(SLOTS)).astype(np.int64)
    total = np.zeros((3, vectors.shape[1]))
    for at in range(0, n, _PIECE):
        own = vectors[slots[at:at + _PIECE + 1]]
        first = own[:_PIECE]
        total += [first.sum(axis=0), (first * first).sum(axis=0), (own[1:] * own[:-1]).sum(axis=0)]
    mean = total[0] / n
    repeats = (words[1:] == words[:-1]).mean() if n > 1 else 0
    return np.concatenate([mean, np.sqrt(np.maximum(total[1] / n - mean ** 2, 0)), total[2] / max(1, n - 1),
                           [np.log1p(n), repeats]]).astype(np.float32)


@dataclass
class Network:
    """Standardised inputs, one hidden layer, one output divided by a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 7) -> Network:
    """Fit the network by Adam on four fifths of the rows and its temperature,
    by likelihood, on the rest."""
    rng = np.random.default_rng(seed)
    held = np.arange(y.size) % 5 == 4
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3, [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)])
    z, t = (x[~held] - net.mean) / net.scale, y[~held]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(t.size)
        for at in range(0, t.size, 128):
            pick = order[at:at + 128]
            w1, b1, w2, b2 = net.weights
            layer = np.maximum(z[pick] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(layer @ w2 + b2, -30, 30))) - t[pick]) / pick.size
            back = np.outer(error, w2) * (layer > 0)
            slopes = [z[pick].T @ back + 1e-4 * w1, back.sum(axis=0), layer.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            rate = 3e-3 * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for w, g, (m, v) in zip(net.weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * m / (np.sqrt(v) + 1e-8)
    if held.any():
        scores, sign = net.logits(x[held]), 2 * y[held] - 1
        grid = np.exp(np.linspace(-2, 3, 51))
        net.temperature = float(grid[np.argmin([np.logaddexp(0, -sign * scores / g).mean() for g in grid])])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network | None

    def chances(self, texts: pa.Array) -> np.ndarray:
        """The chance of good quality of each text. Empty and NULL texts are
        scored by their length alone."""
        if self.network is None or not len(texts):
            return np.full(len(texts), 0.5)
        hashed = _hasher()
        return self.network.probability(np.stack([pool(hashed(t.as_py()), self.vectors) for t in texts])).astype(np.float64)

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) for every row of ``docs``."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release_memory()
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.chances(batch["text"]))],
                                                 names=["doc_id", "score"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")

    def keep(self, docs: DataFrame, least: float) -> DataFrame:
        """The rows of ``docs``, with all columns, that score ``least`` or more."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release_memory()
            for batch in batches:
                yield batch.filter(pa.array(shared.value.chances(batch["text"]) >= least))

        return docs.mapInArrow(run, docs.schema)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Word vectors come from all texts, the network from at most ``limit``
    labelled documents outside the held-out fold. Without labels of both kinds
    the model knows nothing and scores everything 0.5.
    """
    vectors = word_vectors(docs)
    sample = labelled_sample(labels, "quality", fold_of(F.col("doc_id"), 4) != 2, limit)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        hashed = _hasher()
        for batch in batches:
            rows = [pool(hashed(t.as_py()), shared.value).tolist() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.list_(pa.float32()))],
                                             names=["doc_id", "label", "x"])

    known = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .mapInArrow(features, "doc_id long, label int, x array<float>").toPandas().sort_values("doc_id"))
    if known["label"].nunique() < 2:
        return QualityModel(vectors, None)
    return QualityModel(vectors, train(np.stack(known["x"].to_numpy()).astype(np.float64), known["label"].to_numpy(np.float64)))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score below ``least``. Each row is judged
    by its own text, also where a doc_id is repeated or missing."""
    return fit_quality(docs, labels).keep(docs, least)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = read(spark, base_dir, "documents")
    scores = fit_quality(docs, read(spark, base_dir, "labels")).score(docs)
    return scores.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
