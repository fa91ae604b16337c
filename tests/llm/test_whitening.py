"""Whitened vectors against whole-number arithmetic.  All vectors are made up for the tests."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from hedonic.llm.whitening import whiten

COLUMNS = "id long, v array<float>, key string, component string"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(i + first, v, "clash", "clash") for i, v in enumerate(vectors)], COLUMNS)


def brute_force(vectors: list[list[float]]):
    steps = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, size = len(steps), len(steps[0])
    means = [Fraction(sum(x[d] for x in steps), n) for d in range(size)]
    covariance = np.array([[float(sum((x[a] - means[a]) * (x[b] - means[b]) for x in steps) / n) for b in range(size)] for a in range(size)])
    deviations = [int(sum((n * (c - m)) ** 2 for c, m in zip(x, means))) for x in steps]
    variances, axes = np.linalg.eigh(covariance)
    away = np.array([[float(c - m) for c, m in zip(x, means)] for x in steps])
    return deviations, (away @ axes / np.sqrt(variances))[:, ::-1], variances[::-1] / variances.sum()


def test_equals_whole_number_arithmetic(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).astype(float).tolist()
    vectors += [vectors[0]] * 50
    odd = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    found = whiten(table(spark, vectors + odd).repartition(5), "id", "v", components=4).toPandas()
    deviations, white, explained = brute_force(vectors)
    assert len(found) == len(vectors) * 4 and (found.n == len(vectors)).all()
    assert found.groupby("id").deviation.first().tolist() == deviations
    got = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    signs = np.sign((got * white[:, :4]).sum(axis=0))
    assert np.abs(got * signs - white[:, :4]).max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), explained[:4], rtol=1e-9)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_components_without_variance(spark):
    assert whiten(table(spark, []), "id", "v").count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 3), "id", "v").count() == 0
    flat = whiten(table(spark, [[float(i), 2.0 * i, 7.0] for i in range(9)]), "id", "v").toPandas()
    assert (flat.component == 1).all() and len(flat) == 9
    assert np.isclose((flat.whitened**2).mean(), 1) and np.isclose(flat.explained, 1).all()


@pytest.mark.parametrize("size", [1e8, 1e30])
def test_huge_entries(spark, size):
    vectors = [[size, 0.0], [-size, 1.0], [size / 2, 2.0], [0.0, 5.0]]
    found = whiten(table(spark, vectors), "id", "v").toPandas()
    assert len(found) and np.isfinite(found.whitened).all() and found.identity_error[0] < 1e-4
