"""Whitening against a plain eigendecomposition, and on awkward vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from ticketlens.llm.whitening import components_of, whiten

VECTORS = "vec_id long, embedding array<float>, component string"


def whitened(spark, vectors, **options):
    """``vectors`` by id; a column whose name the result has, too, comes with them."""
    rows = [(k, v, "x") for k, v in vectors]
    return whiten(spark.createDataFrame(rows, VECTORS), **options).toPandas()


def test_whitening_matches_a_plain_decomposition(spark):
    draw = np.random.default_rng(1)
    vectors = np.float32(draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 40)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(k, vectors[0].tolist()) for k in range(900, 1100)]
    rows += [(0, vectors[0].tolist()), (2000, None), (2001, [1.0, None] * 3), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, []), (2005, [1.0])]
    got = whitened(spark, rows, components=4)
    grid = np.floor(64 * vectors.astype(float)) + 1_000_000
    fitted = np.unique(grid, axis=0)
    n, centred = len(fitted), fitted - fitted.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]

    assert set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    assert len(got) == 4 * (300 + 200 + 1) and set(got.vec_id) == {*range(300), *range(900, 1100)}
    sums = [int(x) for x in fitted.sum(axis=0)]
    for row in got.itertuples():
        x = grid[row.vec_id if row.vec_id < 300 else 0]
        k = row.component - 1
        assert row.deviation == sum((n * int(v) - s) ** 2 for v, s in zip(x, sums))
        assert abs(row.explained / (values[k] / values.sum()) - 1) < 1e-9
        assert abs(abs(row.whitened) - abs((x - fitted.mean(axis=0)) @ directions[:, k]) / np.sqrt(values[k])) < 1e-8
    signs = {c: {np.sign(r.whitened * ((grid[r.vec_id] - fitted.mean(axis=0)) @ directions[:, c - 1])) for r in own.itertuples() if r.vec_id < 300} for c, own in got.groupby("component")}
    assert all(len(s - {0.0}) == 1 for s in signs.values())


def test_small_directions_are_as_accurate_as_large_ones():
    scales = np.array([1e6, 1.0, 1e-6])
    correlation = np.array([[1.0, 0.3, 0.2], [0.3, 1.0, 0.1], [0.2, 0.1, 1.0]])
    values, vectors = components_of(correlation * np.outer(scales, scales))
    exact = [[Fraction(str(x)) for x in row] for row in correlation]
    a, b, c = exact[0][1], exact[0][2], exact[1][2]
    determinant = float(1 + 2 * a * b * c - a * a - b * b - c * c)
    assert abs(np.prod(values) / (determinant * np.prod(scales**2)) - 1) < 1e-12  # lost by a plain decomposition
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-12)


def test_directions_without_variance_are_left_out(spark):
    got = whitened(spark, [(k, [float(k), 2.0 * k, 5.0, float(k % 3)]) for k in range(20)])
    assert set(got.component) == {1, 2} and abs(got.groupby("component").explained.first().sum() - 1) < 1e-12
    assert whitened(spark, [(k, [1.0, 2.0]) for k in range(5)]).empty
    assert whitened(spark, [(1, None)]).empty


def test_far_entries_give_no_false_deviation(spark):
    got = whitened(spark, [(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 3.0])])
    assert got.deviation.isna().any() and np.isfinite(got.whitened).all()
