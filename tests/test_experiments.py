"""Recorded runs, per-fold metrics and the saved model of the attribute search."""

import pytest
from pyspark.sql import functions as F

from hedonic.functions.columns import split_label
from hedonic.plans import io_jobs as IO
from hedonic.plans import model_jobs as MJ
from hedonic.plans import selection_jobs as SJ
from hedonic.plans.context import SaleData
from hedonic.sources.experiments import record_run, recorded_runs


@pytest.fixture(scope="module")
def steps(spark, sf_tiny):
    return SJ.forward_select(spark, sf_tiny).collect()


def test_runs_add_up_and_names_are_refused_twice(spark, sf_tiny, steps, tmp_path):
    path = str(tmp_path / "runs")
    metrics = dict(n_train=1, n_holdout=1, mse_train=0.0, r2_train=None, mse_holdout=0.0, r2_holdout=2.0)
    record_run(spark, path, "earlier/run", 9.0, 1.0, metrics)
    got = {r.run: r for r in IO.experiment_table(spark, sf_tiny, path).collect()}
    assert set(got) == {"earlier/run", "selected", *map(str, range(1, 19))}
    assert got["selected"].r2_holdout == pytest.approx(steps[-1].r2_after, rel=1e-9)
    with pytest.raises(Exception, match="(?i)exists"):
        record_run(spark, path, "3", 0.0, 0.0, metrics)
    assert {r.run: r for r in recorded_runs(spark, path).collect()} == got
    assert MJ.best_experiment(spark, sf_tiny, path).first().reg_param == 9.0


def test_fold_metrics_average_to_the_chosen_pair(spark, sf_tiny):
    folds = sorted(MJ.fold_metrics(spark, sf_tiny).collect())
    best = MJ.cross_validate(spark, sf_tiny).where("is_best").first()
    assert [f.fold for f in folds] == [0, 1]
    assert (folds[0].n_train, folds[1].n_train) == (folds[1].n_validation, folds[0].n_validation)
    assert sum(f.mse_validation for f in folds) / 2 == pytest.approx(best.avg_mse, rel=1e-6)
    assert (folds[0].reg_param, folds[0].elastic_net_param) == (best.reg_param, best.elastic_net_param)


def test_support_counts_training_rows_per_level(spark, sf_tiny, steps):
    d = SaleData(spark, sf_tiny)
    train = d.frame.where("split = 'train'").toPandas()
    got = SJ.selection_trace_with_support(spark, sf_tiny).collect()
    for s in steps:
        rows = [r for r in got if r.step == s.step]
        assert {(r.term, r.r2_before, r.r2_after) for r in rows} == {(s.term, s.r2_before, s.r2_after)}
        if s.term in d.dictionary:
            assert [r.level for r in rows] == list(d.dictionary[s.term])
            assert [r.is_baseline for r in rows] == [False] * (len(rows) - 1) + [True]
            assert [r.n_train for r in rows] == [(train[s.term].astype(str) == r.level).sum() for r in rows]
        else:
            assert [(r.level, r.n_train, r.is_baseline) for r in rows] == [("", (train[s.term] != 0).sum(), False)]


def test_selected_model_reloads_and_is_not_overwritten(spark, sf_tiny, steps, tmp_path):
    path = str(tmp_path / "model")
    scored = SJ.selected_model_save(spark, sf_tiny, path)
    clean = SaleData(spark, sf_tiny).clean.select("order_no", "sale_price")
    holdout = scored.join(clean, "order_no").where(split_label(F.col("order_no")) == "holdout").toPandas()
    error = ((holdout.sale_price - holdout.prediction) ** 2).mean()
    assert 1 - error / holdout.sale_price.var(ddof=0) == pytest.approx(steps[-1].r2_after, rel=1e-6)
    with pytest.raises(Exception, match="(?i)exists"):
        SJ.selected_model_save(spark, sf_tiny, path)
