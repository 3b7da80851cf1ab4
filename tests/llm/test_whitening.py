"""Whitening against NumPy's covariance, on small made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from belegfluss.llm import whitening

_random = np.random.default_rng(3)
MIXED = _random.normal(size=(300, 5)) @ _random.normal(size=(5, 5)) + 40


def frame(spark, vectors):
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], 7, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, key int, vector string").repartition(3)


def test_equals_the_covariance_of_the_rounded_entries(spark):
    odd = [None, [], [1, None, 2, 3, 4], [float("nan")] * 5, [float("inf"), 1, 2, 3, 4], [1, 2], [1e12] * 5]
    vectors = frame(spark, [*MIXED, *odd, MIXED[0]])
    model = whitening.fit(vectors, components=3)
    used = np.floor(np.vstack([MIXED, MIXED[:1]]) * 1024)
    variances, directions = np.linalg.eigh(np.cov(used.T, bias=True))
    assert model.n == 301 and model.explained == pytest.approx(variances[::-1][:3] / variances.sum(), rel=1e-12)
    placed = whitening.apply(vectors, model)
    got = sorted(placed.collect(), key=lambda r: r.vec_id)
    want = (used - used.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert np.abs([r.whitened for r in got]) == pytest.approx(np.abs(want), abs=1e-9)
    sums = [int(s) for s in used.sum(0)]
    assert [int(r.deviation) for r in got] == [sum((301 * int(x) - s)**2 for x, s in zip(row, sums)) for row in used]
    assert whitening.identity_error(placed, 3) < 1e-10


def test_covariances_are_exact_for_large_entries(spark):
    steps = _random.integers(-2**25, 2**25, (500, 3))
    model = whitening.fit(frame(spark, steps), scale=1)
    mean = [Fraction(int(s), 500) for s in steps.sum(0)]
    exact = np.array([[float(sum((int(x[i]) - mean[i]) * (int(x[j]) - mean[j]) for x in steps) / 500) for j in range(3)] for i in range(3)])
    # Components c whiten the covariance: c' V c is the identity.
    assert model.components.T @ exact @ model.components == pytest.approx(np.eye(3), abs=1e-12)


@pytest.mark.parametrize("vectors, n, components", [([], 0, 0), ([None], 0, 0), ([[1, 2]] * 4, 4, 0), ([[1, 2], [2, 4]], 2, 1), ([[3], [4]], 2, 1)])
def test_without_variance_there_are_no_components(spark, vectors, n, components):
    rows = frame(spark, vectors) if vectors else frame(spark, [[1]]).where("false")
    model = whitening.fit(rows)
    placed = whitening.apply(rows, model)
    assert (model.n, len(model.explained), placed.count()) == (n, components, n)
    assert all(len(r.whitened) == components for r in placed.collect()) and whitening.identity_error(placed, components) < 1e-12
