"""Find toxic passages as the highest-scoring segments of a text.

Every word carries the log-odds of toxic against clean labelled documents, with
a Dirichlet prior from the words of the whole corpus and reduced by its
sampling error, so that rare words say little. A word's first letters count as
well: insults are inflected more freely than they are listed. One linear scan
over a text finds the segments where these scores, less a small toll for each
word, add up highest. How high they get in clean text follows an extreme-value
law, fitted on clean labelled documents; it says which passages are significant
for a text of that length, and their combined significance scores the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import fold_of, labelled_sample, read
from ledgerline.llm.words import WordHasher
from ledgerline.session import ship_package

SLOTS = 1 << 18
PREFIXES = (4, 5)
#: Taken from the score of every word, so that a scan falls outside passages.
TOLL = 1.0
#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 30_000
#: Expected number of such passages in a clean text, for one to be reported.
SIGNIFICANT = 0.05


def _slots(hashed: WordHasher, text: str | None) -> list[np.ndarray]:
    return [(h % np.uint64(SLOTS)).astype(np.int64) for h in hashed(text, PREFIXES)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of all, toxic and clean texts of a partition have each slot."""
    hashed, counts = WordHasher(marks="space"), np.zeros((3, SLOTS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            slots = np.unique(np.concatenate(_slots(hashed, text.as_py())))
            counts[0, slots] += 1
            if label is not None:
                counts[1 if label else 2, slots] += 1
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c[used]) for c in counts]],
                                     names=["slot", "n_all", "n_toxic", "n_clean"])


def log_odds(everywhere: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each slot between toxic and clean counts, moved towards 0 by
    a standard error. The prior adds one text and a hundredth of what the
    whole corpus leads to expect, shared between both sides by their sizes."""
    sides = np.array([toxic.sum(), clean.sum()]) / (toxic.sum() + clean.sum())
    prior = 1 + 0.01 * everywhere / everywhere.sum() * (toxic.sum() + clean.sum())
    a, b = toxic + prior * sides[0], clean + prior * sides[1]
    odds = np.log(a / b) - np.log(sides[0] / sides[1])
    return (np.sign(odds) * np.maximum(np.abs(odds) - np.sqrt(1 / a + 1 / b), 0)).astype(np.float32)


def segments(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends (exclusive) and totals of all maximal scoring segments.

    These are the segment with the highest total, then those found in the same
    way on both sides of it, as long as totals are positive (Ruzzo and Tompa).
    One pass over the runs of positive scores finds them in linear time.
    """
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    rising = np.concatenate([[False], total[1:] > total[:-1], [False]])
    begins, stops = np.flatnonzero(rising[1:] & ~rising[:-1]), np.flatnonzero(rising[:-1] & ~rising[1:])
    # Per candidate: start, end, the totals there, and the last one before it that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    for start, end, low, high in zip(begins.tolist(), stops.tolist(), total[begins].tolist(), total[stops].tolist()):
        while True:
            before = len(found) - 1
            while before >= 0 and found[before][2] >= low:
                before = found[before][4]
            if before < 0 or found[before][3] >= high:
                break
            start, low = found[before][0], found[before][2]
            del found[before:]
        found.append((start, end, low, high, before))
    starts, ends, lows, highs = (np.array([f[i] for f in found], t) for i, t in enumerate((np.int64, np.int64, float, float)))
    return starts, ends, highs - lows


@dataclass
class ToxicityModel:
    """Slot scores, the extreme-value law's decay and rate per word, and the
    line from combined significance to log-odds of a toxic document."""

    scores: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def scan(self, hashed: WordHasher, text: str | None):
        slots = _slots(hashed, text)
        odds = sum(self.scores[s] for s in slots)
        odds[1:][slots[0][1:] == slots[0][:-1]] = 0  # a word right after itself says nothing new
        return slots[0].size, *segments(odds - TOLL)

    def surprise(self, words, peaks):
        """-ln of how many segments as high a clean text of that length has."""
        return self.decay * peaks - np.log(self.rate * np.maximum(words, 1))

    def evidence(self, words: int, peaks: np.ndarray) -> float:
        """Combined surprise of the significant segments, on a log scale."""
        surprise = self.surprise(words, peaks)
        return float(np.log1p(surprise[surprise > -np.log(SIGNIFICANT)].sum()))

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score, passages) for every row of ``docs``: the chance that
        it is toxic and its significant passages (first word, end, surprise).
        A text without words has none and gets the lowest score."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashed, model = WordHasher(marks="space"), shared.value
            for batch in batches:
                chances, passages = [], []
                for text in batch["text"]:
                    words, starts, ends, peaks = model.scan(hashed, text.as_py())
                    x = model.slope * model.evidence(words, peaks) + model.offset
                    chances.append(float(1 / (1 + np.exp(-np.clip(x, -30, 30)))))
                    surprise = model.surprise(words, peaks)
                    passages.append([{"first": int(s), "end": int(e), "surprise": float(v)}
                                     for s, e, v in zip(starts, ends, surprise) if v > -np.log(SIGNIFICANT)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chances, pa.float64()), pa.array(passages, PASSAGES)],
                                                 names=["doc_id", "score", "passages"])

        return docs.select("doc_id", "text").mapInArrow(
            run, "doc_id long, score double, passages array<struct<first:long,end:long,surprise:double>>")


PASSAGES = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))


def extreme_value_law(words: np.ndarray, highest: np.ndarray) -> tuple[float, float]:
    """Decay and rate of P(highest < x) = exp(-rate * words * exp(-decay * x)),
    by maximum likelihood."""
    words = np.maximum(words, 1)

    def slope(decay: float) -> float:
        weights = words * np.exp(-decay * (highest - highest.min()))
        return 1 / decay - highest.mean() + (highest * weights).sum() / weights.sum()

    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low, float(highest.size / (words * np.exp(-low * highest)).sum())


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The prior counts all texts; labels are those of at most ``limit`` documents
    outside the held-out fold. Without labels of both kinds every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = labelled_sample(labels, "toxic", fold_of(F.col("doc_id"), 3) != 1, limit)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    counts = (marked.mapInArrow(_count, "slot long, n_all long, n_toxic long, n_clean long").groupBy("slot")
              .agg(*[F.sum(c).alias(c) for c in ("n_all", "n_toxic", "n_clean")]).toPandas())  # SLOTS rows at most
    table = np.zeros((3, SLOTS))
    table[:, counts["slot"].to_numpy(np.int64)] = counts[["n_all", "n_toxic", "n_clean"]].to_numpy().T
    if not table[1].any() or not table[2].any():
        return ToxicityModel(np.zeros(SLOTS, np.float32), slope=0.0)
    model = ToxicityModel(log_odds(*table))
    shared = spark.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHasher(marks="space")
        for batch in batches:
            found = [shared.value.scan(hashed, t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[3][f[3] > 1].tolist() for f in found], pa.list_(pa.float64()))],
                names=["doc_id", "label", "words", "peaks"])

    known = (marked.where("label IS NOT NULL").mapInArrow(scan, "doc_id long, label int, words long, peaks array<double>")
             .toPandas().sort_values("doc_id"))
    words, toxic = known["words"].to_numpy(np.float64), known["label"].to_numpy(np.float64)
    highest = np.array([max(p, default=0.0) for p in known["peaks"]])
    clean = toxic == 0
    model.decay, model.rate = extreme_value_law(words[clean], highest[clean])
    x = np.array([model.evidence(n, np.asarray(p, float)) for n, p in zip(words, known["peaks"])])
    model.slope, model.offset = logistic_line(x, toxic)
    return model


def logistic_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of ``y`` over ``x``, lightly damped."""
    w, rows = np.zeros(2), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        damped = np.diag([1e-2, 1e-4])
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + damped, rows.T @ (p - y) + damped @ w)
    return float(w[0]), float(w[1])


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is toxic, with its toxic passages."""
    docs = read(spark, base_dir, "documents")
    scores = fit_toxicity(docs, read(spark, base_dir, "labels")).score(docs)
    return scores.select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
