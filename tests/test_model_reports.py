"""Model reports against fits on the rows themselves, and kept models that score as they did."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hedonic.operators import modeling as M
from hedonic.operators.features import feature_array, with_ages
from hedonic.plans import final_model as FM
from hedonic.plans import model_jobs as MJ
from hedonic.plans import model_reports as MR
from hedonic.plans import selection_jobs as SJ
from hedonic.plans.context import SaleData


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return SaleData(spark, sf_small)


def test_compared_models_are_those_of_the_single_jobs(spark, data, tmp_path):
    got = {r.model: r for r in MR.compare_models(spark, data.data_dir, str(tmp_path)).collect()}
    assert list(got) == ["intercept", "ols", "lasso", "cross_validated", "selected", "selected_products", "final"]
    single = {"intercept": MJ.fit_intercept_only, "ols": MJ.fit_ols, "lasso": MJ.fit_lasso}
    # The single jobs test on sales without a positive price as well.
    labels = [r[0] for r in data.frame.where("split = 'holdout'").select("sale_price").collect()]
    assert all(r.n_holdout == sum(v > 0 for v in labels) for r in got.values())
    if min(labels) > 0:
        for name, job in single.items():
            assert got[name].mse_holdout == pytest.approx(job(spark, data.data_dir).first().mse_holdout, rel=1e-6)
    best = max(got.values(), key=lambda r: r.r2_holdout)
    assert [r.model for r in got.values() if r.is_best] == [best.model]
    fm = FM.fit_final_model(data)
    rows = fm.scored().where("split = 'holdout'").select("sale_price", "prediction").toPandas()
    assert got["final"].mse_holdout == pytest.approx(((rows.sale_price - np.exp(rows.prediction)) ** 2).mean(), rel=1e-6)
    with pytest.raises(Exception):  # a model's folder is never overwritten
        MR.compare_models(spark, data.data_dir, str(tmp_path))


def test_effects_add_up_to_the_prediction(spark, data):
    effects = MR.explain_prices(spark, data.data_dir).toPandas()
    assert np.allclose(effects.factor, np.exp(effects.effect)) and effects.term.nunique() == 22
    train = FM.log_prices(data.clean, data.roles).where("split = 'train'")
    mean = train.agg(F.avg(FM.LOG_LABEL)).first()[0]
    priced = {r.listing_id: r.predicted_log_price for r in FM.score_pending_sales(spark, data.data_dir).collect()}
    total = effects.groupby("listing_id").effect.sum() + mean
    assert total.to_dict().keys() == priced.keys()
    assert all(priced[k] == pytest.approx(v, abs=1e-8) for k, v in total.items())


def test_term_tests_match_fits_on_the_rows(spark, data):
    got = {r.term: r for r in MR.term_tests(spark, data.data_dir).collect()}
    fm = FM.fit_final_model(data)
    frame = with_ages(fm.frame)
    rows = frame.where("split = 'train'").select(F.col(FM.LOG_LABEL).alias("y"), feature_array(frame, fm.design).alias("x")).collect()
    y, x = np.array([r.y for r in rows]), np.array([r.x for r in rows])
    x = x - x.mean(axis=0)
    x = np.column_stack([np.ones(len(x)), x / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)])

    def fit(x):
        w, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-8)
        return rank, ((y - x @ w) ** 2).sum()

    rank, error = fit(x)
    offsets = fm.design.offsets()
    assert len(got) == 22
    for term, (start, width) in offsets.items():
        less, without = fit(np.delete(x, np.arange(1 + start, 1 + start + width), axis=1))
        r = got[term.replace("*", "_x_")]
        assert r.df == rank - less
        assert r.sse_increase == pytest.approx(without - error if r.df else 0, rel=1e-5, abs=1e-7)
        if r.df:
            assert r.f_value == pytest.approx((without - error) / r.df / (error / (len(y) - rank)), rel=1e-5, abs=1e-6)
            assert 0 <= r.p_value <= 1


def test_tail_of_the_f_distribution():
    for f, n in ((0.3, 10), (4, 100), (7.5, 5000), (0.001, 3), (60, 2)):
        assert MR.f_tail(f, 2, n) == pytest.approx((1 + 2 * f / n) ** (-n / 2), rel=1e-9)
    for f in (0.1, 1, 50):
        assert MR.f_tail(f, 1, 1) == pytest.approx(1 - 2 / math.pi * math.atan(math.sqrt(f)), rel=1e-9)


def test_kept_models_score_as_they_did(spark, data, tmp_path):
    best = [r for r in MJ.cross_validate(spark, data.data_dir, str(tmp_path / "cv")).collect() if r.is_best][0]
    trace = SJ.forward_select(spark, data.data_dir, str(tmp_path / "chosen")).collect()
    steps = SJ.forward_select_products(spark, data.data_dir, str(tmp_path / "products")).collect()
    refit = MJ.PriceModel(data).fit(best.reg_param, best.elastic_net_param)
    rows = data.clean.join(data.frame.select("order_no", "split"), "order_no")

    def r2(folder):
        scored = PipelineModel.load(str(tmp_path / folder / "model")).transform(rows)
        return {r.split: r.r2 for r in M.split_metrics(scored.withColumn("label", F.col("sale_price").cast("double"))).collect()}["holdout"]

    assert r2("cv") == pytest.approx(MJ.PriceModel(data).moment_metrics(refit)["r2_holdout"], abs=1e-5)
    assert r2("chosen") == pytest.approx(trace[-1].r2_after, abs=1e-7)
    assert r2("products") == pytest.approx((steps or trace)[-1].r2_after, abs=1e-7)
