"""Whitened embeddings against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from ledgerline.llm import whitening
from ledgerline.llm.whitening import SCALE, SHIFT, Spectrum, deviations, secular_roots, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def scatter_of(x):
    centred = x - x.mean(axis=0)
    return centred.T @ centred


def test_secular_roots_are_eigenvalues():
    rng = np.random.default_rng(2)
    for m in (1, 2, 7, 40):
        poles = np.sort(rng.uniform(0, 10, m)) + np.arange(m) * 1e-3
        z = rng.normal(size=m) * rng.choice([1, 1e-4], m)
        z /= np.linalg.norm(z)
        roots, distance = secular_roots(poles, z, 3.0)
        assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + 3 * np.outer(z, z)), atol=1e-12)
        assert np.allclose(distance, poles - roots[:, None], atol=1e-12)


@pytest.mark.parametrize("size,n", [(1, 5), (6, 4), (6, 200), (20, 300)])
def test_updates_and_combinations_keep_the_scatter(size, n):
    rng = np.random.default_rng(size + n)
    x = rng.integers(-900, 900, (n, size)) + SHIFT
    x[n // 2:] = x[:n - n // 2]  # repeated vectors
    x[:, -1] = 7  # an entry without variance
    parts = [Spectrum.empty(size) for _ in range(3)]
    for i, row in enumerate(x):
        parts[i * i % 3].add(row)
    whole = parts[0]
    for part in parts[1:]:
        whole.combine(part)
    expected = scatter_of(x)
    assert whole.n == n and whole.total.tolist() == x.sum(axis=0).tolist()
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(size)).max() < 1e-12
    assert np.abs(whole.vectors * whole.values @ whole.vectors.T - expected).max() <= 1e-11 * max(1, np.abs(expected).max())


def test_deviations_are_exact_beyond_64_bits():
    x = np.array([[1, 2], [1 << 40, -5]], np.int64)
    n, total = 10**7, np.array([12345678, -9], np.int64)
    assert deviations(x, n, total) == [sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, total)) for row in x]
    assert deviations(x[:1], 3, total[:2]) == [(3 - 12345678) ** 2 + (6 + 9) ** 2]


def test_whitened_values_match_a_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(8)
    c = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 20).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(c)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components=5).collect()
    x = np.floor(SCALE * c.astype(float)) + SHIFT
    values, vectors = np.linalg.eigh(scatter_of(x) / len(x))
    assert len(found) == 5 * len(rows) and len({r.identity_error for r in found}) == 1
    table = np.zeros((len(rows), 5))
    for r in found:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(x) and r.identity_error < 1e-12
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-10)
        assert int(r.deviation) == sum(int(v) ** 2 for v in len(x) * x[r.vec_id] - x.sum(axis=0))
    expected = (x - x.mean(axis=0)) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-9)


def test_odd_rows(spark):
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1e30, 0.0]]
    good = [[0.5, 1.0], [0.25, 1.0], [0.25, 1.0], [0.0, 1.0]]
    rows = [(i, v, None) for i, v in enumerate(bad + good)] + [(None, [0.0, 1.0], None), (10, [0.0, 1.0], None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or -1, r.component) for r in found) == sorted((i, k) for i in (-1, 7, 8, 9, 10, 10) for k in (1, 2))
    assert all((r.whitened is None) == (r.component == 2) for r in found)  # the second entry has no variance
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(3)], SCHEMA)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in same)
