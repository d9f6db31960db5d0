"""Whitening against numpy's eigenvectors, and its exact parts against known answers."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from sightrank.llm import whitening as W


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, component string")


def test_polynomial_of_a_known_matrix(spark):
    rng = np.random.default_rng(1)
    turned = rng.integers(-3, 4, (5, 5))
    matrix = (turned.T @ turned).astype(object)
    expected = [Fraction(c).limit_denominator(1) for c in np.poly(matrix.astype(float))[::-1]]
    assert W.characteristic_polynomial(spark, matrix) == expected
    roots = [9, 9, 5, 2, 0]
    coefficients = [int(c) for c in np.poly(roots)[::-1].round()]
    assert W.characteristic_polynomial(spark, np.diag(np.array(roots, object))) == coefficients
    assert W.largest_roots(coefficients, 9, 30) == [9, 9, 5, 2]


def test_products_are_exact_for_large_entries():
    x = np.array([[3, -(1 << 40)], [-7, (1 << 41) + 5], [0, 1]], np.int64)
    assert W.exact_products(x).tolist() == (x.astype(object).T @ x.astype(object)).tolist()


def test_whitened_vectors_equal_those_of_numpy(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((300, 12)) * np.geomspace(3, 0.5, 12)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[0].tolist()) for i in range(50)]
    odd = [None, [], [float("nan")] * 12, [None] * 12, [float("-inf")] * 12, [1.0, 2.0]]
    rows += [(2000 + i, v) for i, v in enumerate(odd)] + [(3000, data[1].tolist())] * 2
    found = W.whiten(table(spark, rows)).collect()

    x = np.floor(256 * data)
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    by_row = {(r.vec_id, r.component): r for r in found}
    assert len(found) == 4 * (350 + 2) and {i for i, _ in by_row} == {*range(300), *range(1000, 1050), 3000}
    for k in range(1, 5):
        expected = centred @ directions[:, -k] / np.sqrt(variances[-k])
        got = np.array([by_row[i, k].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
        assert by_row[0, k].explained == pytest.approx(variances[-k] / variances.sum(), rel=1e-12)
    whole = x.astype(int).astype(object)
    assert [by_row[i, 1].deviation for i in range(300)] == ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {300} and {r.identity_error < 1e-9 for r in found} == {True}


def test_equal_variances_give_right_angles(spark):
    corners = [(i, [float(i == k) - float(i == k + 4) for k in range(4)]) for i in range(8)]
    found = {(r.vec_id, r.component): r.whitened for r in W.whiten(table(spark, corners)).collect()}
    points = np.array([[found[i, k] for k in range(1, 5)] for i in range(8)])
    assert np.allclose(points.T @ points / 8, np.eye(4), atol=1e-12)


def test_tables_without_variance(spark):
    assert W.whiten(table(spark, [])).isEmpty()
    assert W.whiten(table(spark, [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None)])).isEmpty()
    line = W.whiten(table(spark, [(i, [float(i), 2.0 * i]) for i in range(3)])).collect()
    assert {r.component for r in line} == {1} and line[0].explained == 1
