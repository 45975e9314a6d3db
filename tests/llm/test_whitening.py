"""Whitening against exact sums and numpy's eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest

from starloader.llm.symmetric_eigen import count_below, leading, tridiagonal
from starloader.llm.whitening import whiten


def made_vectors(spark, rows=400, size=12, scale=1.0):
    rng = np.random.default_rng(31)
    vectors = (rng.normal(size=(rows, size)) @ rng.normal(size=(size, size)) * scale).astype("float32")
    vectors[1], vectors[2] = vectors[0], vectors[0]
    odd = [(9000, None), (9001, [float("nan")] * size), (9002, [None] + [1.0] * (size - 1)), (9003, [float("inf")] * size), (9004, [1.0]), (None, [0.5] * size)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    return df, np.vstack([vectors, np.full(size, 0.5, "float32")])


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_whitened_vectors_equal_a_plain_decomposition(spark, scale):
    df, vectors = made_vectors(spark, scale=scale)
    got = whiten(df.withColumn("component", df.vec_id), k=4).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    values, parts = np.linalg.eigh(np.cov(different.T, bias=True))
    assert len(got) == 4 * len(vectors) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        own = x[-1 if r.vec_id is None else r.vec_id]
        k = r.component
        want = (own - sums / n) @ parts[:, -k] / np.sqrt(values[-k])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)
        assert r.explained == pytest.approx(values[-k] / values.sum())
        assert int(r.deviation) == sum((n * int(a) - int(b)) ** 2 for a, b in zip(own, sums))


def test_vectors_that_span_few_directions(spark):
    rows = [(i, [float(i % 5), 2.0 * (i % 5), 7.0]) for i in range(20)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whiten(df).collect()
    assert {(r.component, r.n) for r in got} == {(1, 5)} and len(got) == 20 and got[0].explained == pytest.approx(1)
    assert whiten(df.where("vec_id % 5 = 0")).count() == 0
    assert whiten(df.where("false")).count() == 0


def test_eigenvectors_of_clusters_and_of_split_matrices():
    rng = np.random.default_rng(32)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    near = np.array([5, 5 - 1e-9, 5 - 2e-9, 4.999, *np.linspace(0, 3, 26)])
    for matrix in (turn @ np.diag(near) @ turn.T, np.eye(6), np.diag([3.0, 3, 3, 1, 0]), np.ones((6, 6)), np.zeros((3, 3)), np.array([[2.0]])):
        values, vectors = leading(matrix, 4)
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], abs=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    diagonal, beside, _ = tridiagonal(turn @ np.diag(near) @ turn.T)
    assert count_below(diagonal, beside, np.array([-1.0, 4.0, 4.9995, 6.0])).tolist() == [0, 26, 27, 30]
