"""Reports of the price models against their scored rows, in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators.moments import Moments
from hedonic.operators import solvers as S
from hedonic.plans import final_model, io_jobs, model_jobs, selection_jobs
from hedonic.plans.context import SaleData


@pytest.fixture(scope="module")
def scored(spark, sf_small):
    model = model_jobs.PriceModel(SaleData(spark, sf_small))
    return model, model.scored().toPandas()


def _fit(rows):
    error = rows.label - rows.prediction
    mse = float((error**2).mean())
    return len(rows), mse, 1 - mse / float(rows.label.var(ddof=0))


def test_reports_equal_scored_rows(spark, sf_small, scored):
    model, rows = scored
    train, holdout = (_fit(rows[rows.split == split]) for split in ("train", "holdout"))
    close = lambda *values: pytest.approx(values, rel=1e-9)
    n, p = train[0], model.design.width
    assert tuple(model_jobs.fit_ols(spark, sf_small).first()) == close(n, holdout[0], *train[1:], *holdout[1:])
    assert tuple(model_jobs.holdout_metrics(spark, sf_small).first()) == close(*holdout[:2], holdout[1] ** 0.5, holdout[2])
    adjusted = 1 - (1 - train[2]) * (n - 1) / (n - p - 1)
    summary = tuple(model_jobs.training_summary(spark, sf_small).first())
    assert summary == close(n, p, train[1], train[1] ** 0.5, train[2], adjusted)


def test_holdout_fit_within_each_neighborhood(spark, sf_small, scored):
    rows = scored[1]
    parts = dict(list(rows[rows.split == "holdout"].groupby("neighborhood")))
    found = {r.neighborhood: r for r in model_jobs.holdout_metrics_by_level(spark, sf_small).collect()}
    assert found.keys() == parts.keys()
    for name, part in parts.items():
        r, error = found[name], part.label - part.prediction
        assert (r.n, r.mse, r.mean_residual) == pytest.approx((len(part), (error**2).mean(), error.mean()), rel=1e-7)
        spread = part.label.var(ddof=0)
        assert r.r2 == (pytest.approx(1 - r.mse / spread, rel=1e-7) if spread > 0 else None)


def test_terms_the_lasso_leaves_out(spark, sf_small, scored):
    model = scored[0]
    fit = model.fit(model_jobs.LASSO_REG_PARAM, model_jobs.LASSO_ALPHA)
    train = model.data.frame.where("split = 'train'").toPandas()
    want = set()
    for (variable, level), coefficient in zip(model.design.slot_names(), fit.coef):
        if coefficient == 0:
            held = train[variable].astype(str) == level if level else train[variable] != 0
            want.add((variable, level, int(held.sum())))
    assert {tuple(r) for r in model_jobs.zero_coefficients(spark, sf_small).collect()} == want


def test_residuals_beyond_the_fences(spark, sf_small):
    d = SaleData(spark, sf_small)
    rows = final_model.fit_final_model(d).scored().where("split = 'holdout'")
    rows = rows.select("order_no", (F.col(final_model.LOG_LABEL) - F.col("prediction")).alias("residual")).toPandas()
    low, high = np.percentile(rows.residual, [25, 75])
    reach = 1.5 * (high - low)
    beyond = rows[(rows.residual < low - reach) | (rows.residual > high + reach)]
    assert {r.order_no for r in final_model.residual_outliers(spark, sf_small).collect()} == set(beyond.order_no)


def test_moments_far_from_zero_keep_their_digits():
    """Rows, made up for the test, whose values are large beside their spread."""
    rng = np.random.default_rng(5)
    x = 1e7 + rng.normal(size=(400, 3))
    y = 1e8 + (x - 1e7) @ [1.0, -2.0, 0.5] + rng.normal(size=400)
    z = np.column_stack([np.ones(400), x, y])
    origin = z[0] * [0, 1, 1, 1, 1]
    parts = [Moments((part - origin).T @ (part - origin), origin) for part in (z[:250], z[250:])]
    both = parts[0] + parts[1]
    fit = S.ols(both)
    centred = np.column_stack([np.ones(400), x - x.mean(0)])
    error = y - y.mean() - centred @ np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    assert S.metrics(both, fit)["mse"] == pytest.approx((error**2).mean(), rel=1e-9)
    rest, part = (both - parts[1]).centred(), parts[0].centred()
    assert all(np.allclose(a, b, rtol=1e-12, atol=1e-6) for a, b in zip(rest, part))
    assert np.allclose(both.gram, z.T @ z, rtol=1e-12)
