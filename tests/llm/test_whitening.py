"""Whitening against NumPy's eigenvectors, and its exact parts against plain integer arithmetic."""

import numpy as np
import pytest

from partflow.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, x string, component string"


def frame(spark, vectors, extra=()):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", "clash") for i, v in enumerate([*vectors, *extra])]
    return spark.createDataFrame(rows, COLUMNS)


def test_whitened_vectors_match_numpy(spark):
    vectors = np.random.default_rng(2).standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0]
    vectors[200:] = vectors[7]  # copies count once in the fit
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0, 2.0, 3.0, float("inf"), 0.0, 0.0]]
    got = whitening.whitened_vectors(frame(spark, vectors, odd)).orderBy("vec_id", "component").collect()
    x = np.floor(256 * vectors.astype(np.float32).astype(float))
    fit = np.unique(x, axis=0)
    values, units = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((x - fit.mean(axis=0)) @ units / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :4]
    assert [(r.vec_id, r.component) for r in got] == [(i, k) for i in range(300) for k in range(1, 5)]
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    signs = np.sign((found * want).sum(axis=0))
    assert np.abs(found - want * signs).max() < 1e-9
    assert max(r.identity_error for r in got) < 1e-9 and {r.n for r in got} == {len(fit)}
    assert np.allclose([r.explained for r in got[:4]], values[::-1][:4] / values.sum())
    whole, sums = x.astype(int).tolist(), fit.astype(int).sum(axis=0).tolist()
    assert [int(r.deviation) for r in got[::4]] == [sum((len(fit) * a - b) ** 2 for a, b in zip(v, sums)) for v in whole]


def test_dimensions_are_fitted_apart_and_equal_vectors_have_no_component(spark):
    vectors = [[0, 0], [1, 0], [0, 1], [1, 1]] + [[i, 2 * i, 0] for i in range(5)] + [[7, 7, 7, 7]] * 3
    got = whitening.whitened_vectors(frame(spark, vectors)).collect()
    of = {}
    for r in got:
        of.setdefault(r.vec_id, []).append((r.component, round(r.explained, 9)))
    # two equal variances, one line of points, no variance at all
    assert {i: sorted(v) for i, v in of.items()} == {i: [(1, 0.5), (2, 0.5)] if i < 4 else [(1, 1.0)] for i in range(9)}
    assert max(r.identity_error for r in got) < 1e-12
    assert whitening.whitened_vectors(frame(spark, []).limit(0)).count() == 0


@pytest.mark.parametrize("largest", [100, 2**24, 2**50])
def test_product_sums_are_exact(largest):
    x = np.random.default_rng(1).integers(-largest, largest, (5000, 3))
    want = [[sum(a * b for a, b in zip(x[:, i].tolist(), x[:, j].tolist())) for j in range(3)] for i in range(3)]
    assert whitening.product_sums(x).tolist() == want


def test_characteristic_polynomial_is_exact(spark):
    # eigenvalues 0, 1, 3 and 3, so the coefficients of x (x - 1) (x - 3)^2
    matrix = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], dtype=object)
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found == [0, -9, 15, -7, 1]
    assert [round(a / 2 ** b, 12) for a, b in whitening.largest_eigenvalues(found, 4)] == [3, 3, 1]
