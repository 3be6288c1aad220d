from __future__ import annotations

import math

import numpy as np
import pytest

from candela.llm.whitening import eigenvalues_above, leading_eigenvectors, whiten

ROWS = "vec_id long, embedding array<float>, grid string, n int"


def symmetric(values, seed):
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    matrix = basis @ np.diag(values) @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("seed", range(5))
def test_counts_of_eigenvalues(seed):
    values = np.random.default_rng(seed).uniform(-5, 5, 30)
    matrix = symmetric(values, seed)
    for shift in [-6, *np.linspace(-4.9, 4.9, 15), 6]:
        assert eigenvalues_above(matrix, shift) == (values > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0) == 1  # no diagonal entry can be eliminated
    assert eigenvalues_above(np.zeros((3, 3)), 0) == 0


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 1], [9, 9 - 1e-9, 9 - 2e-9, 1, 0], [4, 4, 4, 4, 4], [1e6, 1, 1e-3, 0, 0], [0, 0, 0, 0, 0], list(range(40)),
])
def test_components_equal_those_of_a_full_decomposition(values):
    matrix = symmetric(np.array(values, float), 1)
    found, vectors = leading_eigenvectors(matrix, 4)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True)[:4], rtol=1e-12, atol=1e-13 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * scale)


def test_whitening_equals_a_plain_computation(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32)
    rows = [(i, vectors[i % 250].tolist(), "x", 1) for i in range(300)] + [(300 + i, vectors[0].tolist(), "x", 1) for i in range(100)]
    odd = [(900, None, "x", 1), (901, [], "x", 1), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x", 1), (903, [math.nan] * 6, "x", 1),
           (904, [math.inf] * 6, "x", 1), (905, [1.0, 2.0], "x", 1)]
    got = whiten(spark.createDataFrame(rows + odd, ROWS).repartition(4)).collect()
    assert len(got) == 4 * len(rows) and {r.vec_id for r in got} == {r[0] for r in rows}

    grid = np.floor(256 * vectors.astype(float))
    fitted = np.unique(grid[:250], axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fitted.T, bias=True))
    whitened = {}
    for r in got:
        x = grid[r.vec_id % 250 if r.vec_id < 300 else 0]
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert 0 <= r.identity_error < 1e-9
        expected = (x - sums / n) @ basis[:, -r.component] / math.sqrt(values[-r.component])
        whitened.setdefault(r.component, []).append((r.whitened, expected))
    for pairs in map(np.array, whitened.values()):
        assert np.allclose(pairs[:, 0], pairs[:, 1] * np.sign(pairs[0].prod()), atol=1e-9)


def test_vectors_without_variance(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, -0.001], "x", 1)] * 3, ROWS)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in sorted(same)] == [(1, 1, 0, None, 0.0)] * 3 + [(2, 1, 0, None, 0.0)] * 3
    line = whiten(spark.createDataFrame([(i, [float(i), 1.0], "x", 1) for i in (1, 2, 3)], ROWS)).collect()
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True)}
    huge = whiten(spark.createDataFrame([(1, [3e15], "x", 1), (2, [0.0], "x", 1)], ROWS)).collect()
    assert [r.deviation for r in huge] == [None, None]
    assert whiten(spark.createDataFrame([(1, None, "x", 1)], ROWS)).collect() == []
