"""Whitened embeddings against a dense eigenvalue solver, and the exact steps one by one."""

from __future__ import annotations

import numpy as np
import pytest

from adlens.llm.whitening import characteristic_polynomial, largest_roots, whiten

SCHEMA = "vec_id long, embedding array<float>"


def test_polynomial_and_roots_are_exact(spark):
    draw = np.random.default_rng(1)
    q = draw.integers(-9, 9, (7, 5))
    matrix = (q @ q.T).astype(object)  # rank 5
    found = characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(found[::-1], float), np.poly(matrix.astype(float)), rtol=1e-9, atol=1e-2) and found[:2] == [0, 0]
    roots = [r / 2 ** 40 for r in largest_roots(found, 7, 40)]
    assert len(roots) == 5 and np.allclose(roots, np.linalg.eigvalsh(matrix.astype(float))[:1:-1])
    # (x - 3)^2 (x - 2) x
    assert [r / 2 ** 8 for r in largest_roots([0, -18, 21, -8, 1], 4, 8)] == [3, 3, 2]


def test_whitened_vectors_equal_a_dense_solver(spark):
    draw = np.random.default_rng(2)
    v = (draw.normal(size=(400, 9)) @ draw.normal(size=(9, 9)) / 5).astype(np.float32)
    v[:, 4] = 0.25
    v[100:250] = v[100]
    rows = whiten(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], SCHEMA), k=5).orderBy("vec_id").collect()
    x = np.floor(64 * v.astype(float))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert rows[0].explained == pytest.approx(values[:-6:-1] / values.sum()) and rows[0].identity_error < 1e-9
    assert [int(r.deviation) for r in rows] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


def test_equal_variances_give_components_at_right_angles(spark):
    rows = [(2 * i + s, [(1 - 2 * s) * float(i == j) for j in range(4)]) for i in range(4) for s in range(2)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 8 and found[0].explained == pytest.approx([0.25] * 4) and found[0].identity_error < 1e-12


def test_odd_vectors(spark):
    rows = [(1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [1.0]), (4, [1.0]), (5, [2.0, 1e6]), (None, []), (6, [float("inf")])]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 4, 4, 5] and {len(r.whitened) for r in found} == {2}
    equal = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, SCHEMA)).collect()
    assert [r.whitened for r in equal] == [[]] * 3
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
