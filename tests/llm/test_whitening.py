"""Whitening and singular values against NumPy's own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import singular_values, whitening

RNG = np.random.default_rng(11)
TURNED = np.linalg.qr(RNG.normal(size=(20, 20)))[0]
MATRICES = {
    "one": np.array([[-3.0]]),
    "random": np.linalg.qr(RNG.normal(size=(300, 40)), mode="r"),
    "identity": np.eye(12),
    "falls apart": np.diag([3.0, 3, 3, 1, 1]),
    "rank three": np.linalg.qr(RNG.normal(size=(50, 3)) @ RNG.normal(size=(3, 20)), mode="r"),
    "equal values": np.diag([5.0] * 6 + [1.0] * 14) @ TURNED,
    "close values": np.diag([5, 5 - 1e-9, 5 - 1e-5, 4.999, *[1.0] * 16]) @ TURNED,
    "graded": np.diag(np.logspace(0, -12, 20)) @ TURNED,
    "one column": np.pad(RNG.normal(size=(9, 1)), ((0, 0), (4, 4))),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_directions(name):
    r = MATRICES[name]
    want = np.linalg.svd(r, compute_uv=False) ** 2
    squares, directions = singular_values.leading_directions(r, 4)
    assert len(squares) == min(4, np.linalg.matrix_rank(r))
    assert np.allclose(squares, want[: len(squares)], rtol=1e-13)
    assert np.abs(directions.T @ directions - np.eye(len(squares))).max() < 1e-13
    assert np.abs(r.T @ (r @ directions) - directions * squares).max() < 1e-13 * want[0]


def test_small_values_keep_their_accuracy():
    q, e = np.logspace(0, -24, 12), np.logspace(-2, -26, 12)[:-1]
    got = singular_values.squared_values(q, e)
    # The determinant is the product of the diagonal, however small.
    assert np.isclose(np.log(got).sum(), np.log(q).sum(), rtol=1e-13) and (np.diff(got) <= 0).all()


def test_no_squares_of_zero():
    assert len(singular_values.leading_directions(np.zeros((4, 4)), 4)[0]) == 0


def test_whitening_equals_the_covariance_route(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(v) for v in rng.normal(size=7) * np.arange(1, 8)]) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(150)] + [vectors[1]]
    odd = [(2000, None), (2001, [float("nan")] * 7), (2002, [None] * 7), (2003, [float("inf")] * 7), (2004, []), (2005, [1.0] * 3), (None, [0.5] * 7)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>").withColumn("n", F.lit("clash")).repartition(50)
    got = whitening.whiten(table).toPandas()

    rows = [(i, np.floor(256 * np.float32(v).astype(float)).astype(int)) for i, v in [*vectors, odd[-1]]]
    fit = np.unique([x for _, x in rows], axis=0)
    n, total = len(fit), fit.sum(axis=0)
    value, vector = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-10
    want = {}
    for i, x in rows:
        want[str(i)] = int(((n * x - total) ** 2).sum()), np.abs((x - total / n) @ vector[:, ::-1] / np.sqrt(value[::-1]))[:4]
    for r in got.itertuples():
        deviation, place = want["None" if np.isnan(r.vec_id) else str(int(r.vec_id))]
        assert r.deviation == deviation and np.isclose(abs(r.whitened), place[r.component - 1], atol=1e-9)
        assert np.isclose(r.explained, value[::-1][r.component - 1] / value.sum(), rtol=1e-12)


def test_tables_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and got.count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<float>"))
    assert line.count() == 5 and {r.component for r in line.collect()} == {1}
