"""Whitening against a plain eigendecomposition, with nulls, copies and dependent dimensions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from followgraph.llm import whitening


def frame(spark, rows):
    return spark.createDataFrame([(i, [int(v) for v in r] if r is not None else None) for i, r in enumerate(rows)],
                                 "vec_id bigint, x array<bigint>").repartition(3)


def test_matches_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 40) + 1_000_000
    rows = [*x, *x[:50], *[x[0]] * 40]  # copies count once in the fit
    vectors = frame(spark, rows)
    model = whitening.fit(vectors, components=4)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert model.n == len(distinct) and model.sums == [int(s) for s in distinct.sum(axis=0)]
    np.testing.assert_allclose(model.variances, values[::-1][:4], rtol=1e-9)
    np.testing.assert_allclose(np.abs((directions[:, ::-1][:, :4] * model.components).sum(axis=0)), 1, atol=1e-10)
    assert model.identity_error < 1e-9
    got = {r.vec_id: r for r in whitening.apply(vectors, model, "vec_id").collect()}
    assert len(got) == len(rows)
    for i in (0, 7, 310, 389):
        expected = (rows[i] - distinct.mean(axis=0)) @ model.components / np.sqrt(model.variances)
        np.testing.assert_allclose(got[i].whitened, expected, atol=1e-8)
        assert got[i].deviation == sum((model.n * int(v) - s) ** 2 for v, s in zip(rows[i], model.sums))


def test_directions_without_variance_get_no_component(spark):
    rng = np.random.default_rng(6)
    a = rng.integers(-50, 50, (80, 2))
    x = np.column_stack([a, a.sum(axis=1), np.full(80, 9)])  # rank two in four dimensions
    model = whitening.fit(frame(spark, x))
    assert model.components.shape == (4, 2)
    assert model.identity_error < 1e-9 and model.explained.sum() == pytest.approx(1)


def test_odd_vectors(spark):
    rows = [None, [], [1, 2, 3], [4, 5], [4, 5], [6, 1], [7, 7]]
    vectors = frame(spark, rows)
    model = whitening.fit(vectors)
    assert model.n == 3
    assert {r.vec_id for r in whitening.apply(vectors, model, "vec_id").collect()} == {3, 4, 5, 6}
    for few in ([], [None], [[3, 4]], [[3, 4], [3, 4]]):
        rows = frame(spark, few)
        model = whitening.fit(rows)
        assert len(model.variances) == 0 and whitening.apply(rows, model, "vec_id").count() == 0


def test_deviation_is_exact_beyond_64_bits(spark):
    model = whitening.Whitening(3, [10**15, 5], np.eye(2), np.ones(2), np.ones(2), None)
    assert model.deviation(np.array([[-(10**14), 7]])) == [(3 * -(10**14) - 10**15) ** 2 + (21 - 5) ** 2]


def test_quantised_vectors(spark):
    made_up = [[0.5, -0.01], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], None, [3e38, 0.0]]
    rows = spark.createDataFrame([(v,) for v in made_up], "v array<float>")
    got = [r.x for r in rows.select(whitening.quantised(F.col("v")).alias("x")).collect()]
    assert got == [[1_000_032, 999_999], None, None, None, None, [2**52 + 1_000_000, 1_000_000]]
