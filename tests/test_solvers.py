"""Moment-based solvers against direct NumPy fits on generated rows."""

import numpy as np
import pytest

from hedonic.operators.moments import Moments
from hedonic.operators.solvers import elastic_net, metrics, ols


def gram(x, y):
    z = np.column_stack([np.ones(len(y)), x, y])
    return Moments(z.T @ z)


def test_ols_matches_lstsq():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 5)) * [1, 10, 100, 0.1, 3] + [0, 5, 50, 0, 1]
    y = x @ [1.0, -2.0, 0.03, 7.0, 0.5] + 4 + rng.normal(size=300)
    fit = ols(gram(x, y))
    beta = np.linalg.lstsq(np.column_stack([np.ones(300), x]), y, rcond=None)[0]
    assert fit.intercept == pytest.approx(beta[0], rel=1e-8)
    np.testing.assert_allclose(fit.coef, beta[1:], rtol=1e-8)
    sse = float(((y - beta[0] - x @ beta[1:]) ** 2).sum())
    assert metrics(gram(x, y), fit)["mse"] == pytest.approx(sse / 300, rel=1e-8)


def test_singular_design_keeps_fitted_values_and_zeroes_constants():
    rng = np.random.default_rng(2)
    a = rng.normal(size=200)
    x = np.column_stack([a, a, np.full(200, 3.0), rng.normal(size=200)])  # duplicate and constant columns
    y = 2 * a + x[:, 3] + rng.normal(size=200) * 0.1
    fit = ols(gram(x, y))
    assert fit.coef[2] == 0.0
    assert fit.coef[0] == pytest.approx(fit.coef[1], rel=1e-8)
    ref = np.linalg.lstsq(np.column_stack([np.ones(200), a, x[:, 3]]), y, rcond=None)[0]
    pred = fit.intercept + x @ fit.coef
    np.testing.assert_allclose(pred, ref[0] + ref[1] * a + ref[2] * x[:, 3], rtol=1e-8)


@pytest.mark.parametrize("lam,alpha", [(0.5, 1.0), (3.0, 1.0), (2.0, 0.3), (40.0, 0.9)])
def test_one_feature_closed_form(lam, alpha):
    # MLlib's standardised convention: beta = soft(cov/sx, lam*alpha) / (1 + lam(1-alpha)/sy) / sx
    rng = np.random.default_rng(3)
    x = rng.normal(size=500) * 4 + 2
    y = 3 * x + rng.normal(size=500) * 5
    sx, sy = x.std(), y.std()
    cov = ((x - x.mean()) * (y - y.mean())).mean()
    z = cov / sx
    soft = np.sign(z) * max(abs(z) - lam * alpha, 0)
    beta = soft / (1 + lam * (1 - alpha) / sy) / sx
    fit = elastic_net(gram(x[:, None], y), lam, alpha)
    assert fit.coef[0] == pytest.approx(beta, rel=1e-9, abs=1e-12)


def _objective(x, y, lam, alpha, intercept, coef):
    # the same objective in original units, scaled features, penalty lam/sy
    sx, sy = x.std(axis=0), y.std()
    w = coef * sx / sy
    r = (y - intercept - x @ coef) / sy
    return 0.5 * (r**2).mean() + lam / sy * (alpha * np.abs(w).sum() + (1 - alpha) / 2 * (w**2).sum())


@pytest.mark.parametrize("lam,alpha", [(5.0, 1.0), (20.0, 0.5), (60.0, 1.0)])
def test_elastic_net_is_a_minimiser(lam, alpha):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 8))
    x[:, 7] = x[:, 6] * 0.98 + rng.normal(size=400) * 0.05
    y = x @ [3, 0, 0, -2, 0.5, 0, 1, 1] * 10 + rng.normal(size=400) * 20
    fit = elastic_net(gram(x, y), lam, alpha)
    best = _objective(x, y, lam, alpha, fit.intercept, fit.coef)
    for _ in range(200):
        step = rng.normal(size=8) * 1e-3
        c = fit.coef + step
        b0 = y.mean() - x.mean(axis=0) @ c
        assert _objective(x, y, lam, alpha, b0, c) >= best - 1e-12


@pytest.mark.parametrize("lam,alpha", [(0.5, 1.0), (2.0, 0.5), (5.0, 0.9)])
def test_elastic_net_matches_mllib(spark, lam, alpha):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import LinearRegression

    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 4)) * [1.0, 3.0, 0.5, 2.0] + [0.0, 1.0, -2.0, 5.0]
    y = x @ [2.0, -1.0, 0.0, 0.3] + 10 + rng.normal(size=1500) * 2
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], ["features", "label"])
    # the normal-equation solver standardises with the population deviation, as here
    lr = LinearRegression(regParam=lam, elasticNetParam=alpha, maxIter=2000, tol=1e-14, solver="normal")
    model = lr.fit(df)
    fit = elastic_net(gram(x, y), lam, alpha)
    np.testing.assert_allclose(fit.coef, model.coefficients.toArray(), rtol=1e-4, atol=1e-6)
    assert fit.intercept == pytest.approx(model.intercept, rel=1e-4)


def test_best_run_ties_go_to_smaller_lambda():
    from hedonic.plans.model_jobs import pick_best_run

    rows = [(0.0, 1.0, 0.5, 10.0, 0.80), (0.3, 1.0, 0.5, 9.0, 0.85), (0.1, 1.0, 0.5, 9.0, 0.85 - 1e-12), (0.2, 1, 1, 1, None)]
    assert pick_best_run(rows) == [(0.1, 0.85 - 1e-12, 9.0)]
    assert pick_best_run([]) == []
