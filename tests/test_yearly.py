"""Backtest, price index and renewal against fits on the rows themselves."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators.features import fit_level_dictionary
from hedonic.plans import yearly_jobs as Y
from hedonic.plans.context import SaleData
from hedonic.plans.feature_jobs import SELECTED_ATTRIBUTES
from hedonic.plans.final_model import LOG_LABEL, fit_log_prices, log_prices, price_with_saved_model
from hedonic.sources.model_folder import ModelFolder


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return SaleData(spark, sf_small)


@pytest.fixture(scope="module")
def rows(data):
    return log_prices(data.clean, data.roles)


def test_backtest_matches_a_fit_per_year(spark, data, rows):
    got = {r.yr_sold: r for r in Y.rolling_backtest(spark, data.data_dir).collect()}
    years = sorted(r[0] for r in rows.select("yr_sold").distinct().collect())
    assert sorted(got) == years[1:]
    coded = [t for t in SELECTED_ATTRIBUTES if t in data.roles.model("categorical")]
    for year in (years[1], years[-1]):
        past = rows.where(F.col("yr_sold") < year).withColumn("split", F.lit("train"))
        model = fit_log_prices(past, data.roles, fit_level_dictionary(past, coded)).model
        test = model.transform(rows.where(F.col("yr_sold") == year)).select(LOG_LABEL, "prediction").toPandas()
        priced = test.dropna()
        error = priced[LOG_LABEL] - priced["prediction"]
        r = got[year]
        assert (r.n_train, r.n_test, r.n_skipped) == (past.count(), len(priced), len(test) - len(priced))
        assert r.mse == pytest.approx((error**2).mean(), rel=1e-6)
        assert r.mean_residual == pytest.approx(error.mean(), abs=1e-8)
        assert r.r2 == pytest.approx(1 - (error**2).mean() / priced[LOG_LABEL].var(ddof=0), rel=1e-6)


def test_price_index_starts_at_100_and_shows_raw_means(spark, data, rows):
    got = sorted(Y.price_index(spark, data.data_dir).collect())
    means = rows.groupBy("yr_sold").agg(F.avg(LOG_LABEL).alias("m"), F.count("*").alias("n")).orderBy("yr_sold").collect()
    assert got[0].adjusted_index == got[0].raw_index == 100
    assert [(r.yr_sold, r.n_sales) for r in got] == [(m.yr_sold, m.n) for m in means]
    for r, m in zip(got, means):
        assert r.raw_index == pytest.approx(100 * math.exp(m.m - means[0].m))
        assert np.isfinite(r.adjusted_index) and r.adjusted_index > 0


def test_renewals_in_one_folder(spark, data, rows, tmp_path):
    path = str(tmp_path / "models")
    renewals = {r.yr_sold: r for r in Y.model_renewals(spark, data.data_dir, path).collect()}
    years = sorted(renewals)
    in_use = None
    for year in years:
        r = renewals[year]
        assert r.adopted == (in_use is None or r.r2_candidate > r.r2_in_use + Y.MIN_GAIN)
        in_use = year if r.adopted else in_use
        assert r.version_in_use == in_use and r.n_test > 0
    assert [renewals[y].n_train for y in years] == sorted(renewals[y].n_train for y in years)
    # A second run has nothing to renew, and pricing follows the model in use.
    again = Y.model_renewals(spark, data.data_dir, path)
    assert sorted(again.collect()) == sorted(renewals.values())
    folder = ModelFolder(spark, path)
    used = folder.in_use()
    assert used.version == in_use
    priced = price_with_saved_model(spark, data.data_dir, path).collect()
    assert sorted(priced) == sorted(price_with_saved_model(spark, data.data_dir, f"{path}/{used.folder}").collect())
    # One more renewal with the same sales; a candidate no better than the model in use changes nothing.
    told = {r.model: r for r in Y.renew_model(spark, data.data_dir, path).collect()}
    assert told["saved"].n_train == used.n_train and told["saved"].in_use != told["candidate"].in_use
    assert (folder.in_use() == used) == told["saved"].in_use
    # A candidate that was saved but never decided on is not used.
    folder.save(folder.load(used.folder))
    assert folder.in_use().folder == (used.folder if told["saved"].in_use else folder.record().orderBy("number").collect()[-1].folder)


def test_renewal_keeps_the_saved_model_unless_beaten(spark, data, tmp_path):
    first = {r.model: r for r in Y.renew_model(spark, data.data_dir).collect()}
    assert first["candidate"].n_train > first["saved"].n_train and first["candidate"].n_test == first["saved"].n_test > 0
    better = first["candidate"].r2_test > first["saved"].r2_test + Y.MIN_GAIN
    assert (first["candidate"].in_use, first["saved"].in_use) == (better, not better)


def test_each_year_is_fitted_from_one_pass(data, monkeypatch):
    passes, summed = [], Y.moment_matrices
    monkeypatch.setattr(Y, "moment_matrices", lambda *of: passes.append(of) or summed(*of))
    rows = log_prices(data.clean, data.roles)
    sales = Y.YearlySales(rows, data.roles, lambda frame, _: F.col("split"))
    year = sales.years[1]
    known = rows.where(F.col(Y.YEAR) <= year)
    want = fit_log_prices(known, data.roles, fit_level_dictionary(known, sales.coded))
    design = sales.design(year)
    got = sales.moments_for(design, sales.of(sales.years[0], "train") + sales.of(year, "train"))
    assert len(passes) == 1 and design == want.design
    gram = want.moments["train"].gram
    np.testing.assert_allclose(got.gram, gram, rtol=1e-9, atol=1e-12 * gram.max())
