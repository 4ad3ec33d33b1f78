"""Whitening of embeddings by an incremental eigendecomposition.

Each partition keeps the eigenvalues and eigenvectors of the scatter of the
vectors it has read. A new vector changes the scatter by a centred rank-one
term, whose effect on the eigenvalues is the roots of a secular equation; where
the term doesn't touch an eigenvector, or eigenvalues coincide, the problem is
deflated first. Spectra of partitions are combined in a tree, again by rank-one
updates. Last, a Rayleigh-Ritz step over all vectors takes the rounding errors
of the many updates out of the result.

The entries are scaled to whole numbers first, so that sums are exact and
nothing depends on how the vectors lie in partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import materialize, read, to_arrow
from ledgerline.session import ship_package

#: An entry c is held as floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Components that are returned.
COMPONENTS = 8
#: Spectra that one task combines.
FAN_IN = 16
#: Entries beyond this can't be held exactly once they are scaled.
LARGEST = float(1 << 40)
_SPECTRUM = "part long, n long, total array<long>, eigenvalues array<double>, eigenvectors array<double>"


def secular_roots(poles: np.ndarray, z: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + weight * sum(z**2 / (poles - root))``.

    ``poles`` ascend strictly, ``z`` has length one and no zeros. One root lies
    above each pole. Also returns poles - root (a row for each root), computed
    from the nearest pole, so that small distances keep their digits.
    """
    m, squares = poles.size, weight * z * z
    above = np.append(poles[1:], poles[-1] + weight)
    half = (above - poles) / 2
    left = 1 + (squares / (poles - (poles + half)[:, None])).sum(axis=1) >= 0
    left[-1] = True  # there is no pole above the last root
    origin = np.where(left, poles, above)
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    high[-1] = weight
    side = 1 - 2 * np.tri(m)  # -1 for poles up to the root's own, whose terms are negative
    own, after = np.arange(m), np.minimum(np.arange(m) + 1, m - 1)
    gaps, shift = poles - origin[:, None], (low + high) / 2
    found = np.zeros(m, bool)
    for _ in range(60):
        distance = gaps - shift[:, None]
        terms = squares / distance
        value = 1 + terms.sum(axis=1)
        found |= np.abs(value) <= 1e-15 * m * (1 + np.einsum("ij,ij->i", terms, side))
        if found.all():
            break
        low, high = np.where(value < 0, shift, low), np.where(value > 0, shift, high)
        # Poles up to the root and those above it are each replaced by one pole with the same value and slope.
        terms /= distance
        slope, balance = terms.sum(axis=1), np.einsum("ij,ij->i", terms, side)
        p, q = distance[own, own], distance[own, after]
        s, t = (slope - balance) / 2 * p * p, (slope + balance) / 2 * q * q
        t[-1] = 0
        rest = value - s / p - t / q
        b, c = rest * (p + q) + s + t, p * q * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(b * b - 4 * rest * c, 0))
            step = np.where(b > 0, 2 * c / (b + root), (b - root) / (2 * rest))
            step[-1] = p[-1] + s[-1] / rest[-1]
        found |= np.abs(step) <= 1e-15 * np.abs(shift)
        moved = np.where((shift + step > low) & (shift + step < high), shift + step, (low + high) / 2)
        shift = np.where(found, shift, moved)
    return origin + shift, gaps - shift[:, None]


@dataclass
class Spectrum:
    """Number and sum of vectors, and the eigenvalues (ascending) and
    eigenvectors (columns) of their scatter around their mean."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _add_term(self, v: np.ndarray, weight: float) -> None:
        """Add ``weight * v v^T`` to the scatter."""
        z = v @ self.vectors
        length = float(np.sqrt(z @ z))
        weight *= length * length
        if not weight:
            return
        z /= length
        least = 8 * np.finfo(float).eps * max(self.values[-1], weight)
        live = np.flatnonzero(weight * np.abs(z) > least)
        if (np.diff(self.values[live]) <= 64 * least).any():
            self._merge_equal(z, live, least)
            live = np.flatnonzero(weight * np.abs(z) > least)
        if not live.size:
            return
        poles = self.values[live]
        roots, distance = secular_roots(poles, z[live] / np.sqrt(z[live] @ z[live]), weight)
        # The z for which these roots are exact makes the eigenvectors orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        exact = np.copysign(np.sqrt(np.abs(np.prod(distance / between, axis=0))), z[live])
        turn = (exact / distance).T
        self.vectors[:, live] = self.vectors[:, live] @ (turn / np.sqrt((turn * turn).sum(axis=0)))
        self.values[live] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _merge_equal(self, z: np.ndarray, live: np.ndarray, least: float) -> None:
        """Turn eigenvectors with equal eigenvalues so that z touches one of them."""
        i = live[0]
        for j in live[1:]:
            r = float(np.hypot(z[i], z[j]))
            c, s = z[j] / r, z[i] / r
            a, b = self.values[i], self.values[j]
            if abs((b - a) * c * s) <= least or b <= a:
                z[i], z[j] = 0, r
                first, second = self.vectors[:, i].copy(), self.vectors[:, j]
                self.vectors[:, i], self.vectors[:, j] = c * first - s * second, s * first + c * second
                self.values[i], self.values[j] = min(a, b), max(a, b)
            i = j

    def add(self, x: np.ndarray) -> None:
        """Add a vector of whole numbers."""
        if self.n:
            self._add_term(x - self.total / self.n, self.n / (self.n + 1))
        self.n += 1
        self.total += x

    def combine(self, other: Spectrum) -> None:
        """Add all vectors of another spectrum."""
        if self.n and other.n:
            self._add_term(other.total / other.n - self.total / self.n, self.n * other.n / (self.n + other.n))
        for value, vector in zip(other.values, other.vectors.T):
            self._add_term(vector, max(value, 0.0))
        self.n += other.n
        self.total = self.total + other.total

    def row(self, part: int) -> tuple:
        return part, self.n, self.total.tolist(), self.values.tolist(), self.vectors.ravel().tolist()

    @classmethod
    def of(cls, row) -> Spectrum:
        size = len(row.total)
        return cls(int(row.n), np.array(row.total, np.int64), np.array(row.eigenvalues, float),
                   np.array(row.eigenvectors, float).reshape(size, size))


def _whole(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The batch's vectors, scaled to whole numbers."""
    entries = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * entries).astype(np.int64).reshape(-1, size) + SHIFT


def _local_spectrum(size: int):
    schema = to_arrow(_SPECTRUM)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, part = Spectrum.empty(size), 0
        for batch in batches:
            for x in _whole(batch, size):
                spectrum.add(x)
            part = batch["part"][0].as_py() if batch.num_rows else part
        if spectrum.n:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(spectrum.row(part), schema.types)], schema=schema)

    return run


def _combined(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    first, *others = [Spectrum.of(r) for r in rows.sort_values("part").itertuples()]
    for other in others:
        first.combine(other)
    return pd.DataFrame([first.row(int(key[0]))], columns=["part", "n", "total", "eigenvalues", "eigenvectors"])


def fit_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``vectors`` (embedding) of ``size`` entries."""
    found = materialize(vectors.select("embedding", F.spark_partition_id().cast("long").alias("part"))
                        .mapInArrow(_local_spectrum(size), _SPECTRUM), "spectra")
    while found.agg(F.count(F.lit(1))).first()[0] > 1:
        found = materialize(found.groupBy(F.expr(f"part DIV {FAN_IN}").alias("part")).applyInPandas(_combined, _SPECTRUM), "spectra")
    last = found.first()
    return Spectrum.of(last) if last else Spectrum.empty(size)


def _products(vectors: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of y y^T over all vectors, y being the ``width`` values that
    ``project`` makes of one; summed up by Spark, entry by entry."""
    i, j = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = project(_whole(batch, size))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                         names=["i", "j", "value"])

    found = np.zeros((width, width))
    for row in vectors.select("embedding").mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("v")).collect():
        found[row.i, row.j] = found[row.j, row.i] = row.v
    return found


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int]:
    """For each row of ``x``, the sum of ``(n * x - total) ** 2``, exactly."""
    mean = total / max(n, 1)
    largest = n * (np.abs(x - mean).max(initial=0) + 1)
    if max(largest * largest * x.shape[1], n * float(np.abs(x).max(initial=0))) < 1 << 62:
        off = n * x - total
        return (off * off).sum(axis=1).tolist()
    return [sum((n * a - b) ** 2 for a, b in zip(row, total.tolist())) for row in x.tolist()]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``embeddings`` (vec_id, embedding), entries as whole numbers (see SCALE).

    Returns a row per vector and component, components numbered from 1 by
    falling variance: n (vectors used), deviation (sum over the entries of
    (n * x - sum of x)^2, decimal), whitened, explained (the component's share of
    the variance) and identity_error (largest entry of the whitened values'
    covariance minus the identity, the same in all rows).

    Left out are vectors that are NULL or empty, hold an entry that is NULL, not
    finite or beyond LARGEST, or have another length than most. Repeated rows
    count as often as they occur. Components without variance can't be scaled:
    their whitened value is NULL.
    """
    ship_package(embeddings.sparkSession)
    usable = embeddings.select("vec_id", "embedding").where(F.size("embedding") > 0).where(
        F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST)))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 1
    usable = usable.where(F.size("embedding") == size)
    spectrum = fit_spectrum(usable, size)
    n, total, basis = spectrum.n, spectrum.total, np.linalg.qr(spectrum.vectors)[0]
    mean = total / max(n, 1)

    covariance = _products(usable, size, lambda x: (x - mean) @ basis, size) / max(n, 1)
    values, turn = np.linalg.eigh(covariance)
    variance = float(np.trace(covariance))
    kept = np.argsort(-values, kind="stable")[:components]
    # Rounding leaves less than this where there is no variance.
    spread = values[kept] > 1e-12 * max(variance, 1.0)
    scaled = (basis @ turn[:, kept]) / np.sqrt(np.where(spread, values[kept], np.inf))
    explained = (np.maximum(values[kept], 0) / variance if variance else np.zeros(kept.size)).tolist()
    identity = np.diag(spread.astype(float))
    error = float(np.abs(_products(usable, size, lambda x: (x - mean) @ scaled, kept.size) / max(n, 1) - identity).max())

    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    types = to_arrow(schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch, size)
            y = ((x - mean) @ scaled).tolist()
            y = y if spread.all() else [[v if s else None for v, s in zip(row, spread)] for row in y]
            yield pa.RecordBatch.from_arrays([batch["vec_id"].cast(pa.int64()), pa.array(deviations(x, n, total), types.types[1]),
                                              pa.array(y, types.types[2])], schema=types)

    rows = usable.mapInArrow(project, schema).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return rows.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(F.array(*map(F.lit, explained)), F.col("k") + 1).alias("explained"),
                       F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their first eight whitened components. A deviation that
    no long can hold is NULL."""
    return whiten(read(spark, base_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
