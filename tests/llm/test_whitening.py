"""Whitening against exact sums and numpy's own decomposition."""

import numpy as np
import pytest

from fieldwork.llm.whitening import eigenvectors, fixed_point, whiten_vectors


def test_eigenvectors_of_near_and_equal_eigenvalues():
    draw = np.random.default_rng(0)
    basis, _ = np.linalg.qr(draw.normal(size=(40, 40)))
    values = np.concatenate([[9.0, 5.0, 5.0 - 1e-9, 5.0 - 2e-9, 3.0, 3.0], np.linspace(1, 0.1, 33), [0.0]])
    matrix = (basis * values) @ basis.T
    got, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert got == pytest.approx(values, abs=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * got).max() < 2e-14
    for k in (0, *range(6, 40)):  # those with a direction of their own
        assert abs(vectors[:, k] @ basis[:, k]) == pytest.approx(1, abs=1e-13)
    assert eigenvectors(np.zeros((3, 3)))[0].tolist() == [0, 0, 0]


def test_whitened_vectors_match_a_plain_computation(spark):
    draw = np.random.default_rng(1)
    rows = (draw.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0]).astype(np.float32)
    odd = [None, [], [float("nan")] * 6, [1.0] * 5 + [None], [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate([r.tolist() for r in rows] + odd)], "vec_id long, embedding array<float>, n string")
    points = fixed_point(table, 64, 1_000_000)
    got = {r.vec_id: r for r in whiten_vectors(points, 8).collect()}
    x = np.floor(64 * rows.astype(np.float64)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ vectors[:, :0:-1]) / np.sqrt(values[:0:-1])  # the last dimension does not vary
    white = np.array([got[k].whitened for k in range(len(x))])
    assert len(got) == len(x) and white.shape == (300, 5)
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-9
    assert got[3].deviation == ((len(x) * x[3] - x.sum(axis=0)) ** 2).sum() and got[3].n == 300
    assert got[0].explained == pytest.approx(values[:0:-1] / values.sum()) and got[0].identity_error < 1e-10


def test_few_rows_have_few_components(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whiten_vectors(fixed_point(one, 1, 0)).collect()] == [(1, 0, [])]
    assert whiten_vectors(fixed_point(one.limit(0), 1, 0)).count() == 0
