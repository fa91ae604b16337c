"""Laws of the modelling jobs on the sf0.01 tables, and selection against
a naive loop of row-level least-squares fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators import modeling as M
from hedonic.operators import selection as Sel
from hedonic.operators.moments import moment_matrices
from hedonic.plans import feature_jobs as FJ
from hedonic.plans import final_model as FMJ
from hedonic.plans import model_jobs as MJ
from hedonic.plans.context import SaleData


@pytest.fixture(scope="module")
def model(spark, sf_small):
    return MJ.PriceModel(SaleData(spark, sf_small))


def test_residual_mse_equals_fit_mse(spark, sf_small, model):
    fit = MJ.fit_ols(spark, sf_small).first()
    res = model.scored().where("split = 'holdout'")
    mse = res.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
    assert mse == pytest.approx(fit.mse_holdout, rel=1e-12)
    # moments give the same metrics as scored rows
    mm = model.moment_metrics(model.ols)
    assert mm["mse_holdout"] == pytest.approx(fit.mse_holdout, rel=1e-6)
    assert mm["r2_train"] == pytest.approx(fit.r2_train, rel=1e-6)


def test_coefficient_table_reproduces_predictions(spark, model):
    rows = M.coefficient_rows(model.design, model.ols)
    assert rows[0][1] == "(intercept)"
    coef = {(v, lv): c for _, v, lv, c, _ in rows}
    sample = model.data.frame.limit(50).collect()
    preds = {r.order_no: r.prediction for r in model.scored().where(F.col("order_no").isin([s.order_no for s in sample])).collect()}
    for s in sample:
        total = coef[("(intercept)", "")]
        for b in model.design.blocks:
            if b.kind == "categorical":
                total += coef.get((b.name, str(s[b.name])), 0.0)
            else:
                total += coef[(b.name, "")] * float(s[b.name])
        assert total == pytest.approx(preds[s.order_no], rel=1e-6)


def test_path_starts_at_least_squares(spark, sf_small, model):
    first = [r for r in MJ._path_rows(model) if r[0] == 0.0][0]
    fit = MJ.fit_ols(spark, sf_small).first()
    assert first[3] == pytest.approx(fit.mse_holdout, rel=1e-6)


def test_selection_matches_naive_row_fits(spark, sf_small):
    d = SaleData(spark, sf_small)
    terms = ["overall_qual", "gr_liv_area", "neighborhood", "kitchen_qual", "year_built"]
    design = d.design_for(terms)
    m = moment_matrices(d.frame, design, "sale_price", "split")
    trace, chosen = Sel.forward_select(m["train"], m["holdout"], design, terms)
    # naive: build the dense rows and fit each candidate with lstsq
    from hedonic.operators.features import feature_array

    rows = d.frame.select("split", F.col("sale_price").cast("double").alias("y"), feature_array(d.frame, design).alias("x")).collect()
    split = np.array([r.split for r in rows])
    y = np.array([r.y for r in rows])
    x = np.array([r.x for r in rows])
    offsets = design.offsets()

    def r2(cols):
        sl = [i for t in cols for i in range(offsets[t][0], offsets[t][0] + offsets[t][1])]
        tr, ho = split == "train", split == "holdout"
        # singular designs have many minimisers; take the minimum-norm one in
        # standardised units, the library's convention
        xt = x[tr][:, sl]
        mu, sd = xt.mean(axis=0), xt.std(axis=0)
        keep = sd > 0
        zs = (xt[:, keep] - mu[keep]) / sd[keep]
        w = np.linalg.lstsq(zs, y[tr] - y[tr].mean(), rcond=1e-10)[0]
        coef = np.zeros(len(sl))
        coef[keep] = w / sd[keep]
        b0 = y[tr].mean() - mu @ coef
        pred = b0 + x[ho][:, sl] @ coef
        return 1 - ((y[ho] - pred) ** 2).sum() / ((y[ho] - y[ho].mean()) ** 2).sum()

    naive, current, remaining = [], r2([]), list(terms)
    while remaining:
        scores = [(r2(naive + [t]), t) for t in remaining]
        best = max(scores, key=lambda s: s[0])
        if best[0] - current <= 0.001:
            break
        naive.append(best[1])
        remaining.remove(best[1])
        for step in trace[len(naive) - 1: len(naive)]:
            assert step.r2_after == pytest.approx(best[0], rel=1e-6)
        current = best[0]
    assert chosen == naive


def test_product_selection_matches_naive_row_fits(spark, sf_small):
    from hedonic.operators.features import feature_array, pairwise

    d = SaleData(spark, sf_small)
    terms = ["overall_qual", "gr_liv_area", "kitchen_qual", "year_built", "land_contour"]
    products = pairwise(terms)
    design = d.design_for(terms, products)
    m = moment_matrices(d.frame, design, "sale_price", "split")
    trace, _ = Sel.forward_select(m["train"], m["holdout"], design, [f"{a}*{b}" for a, b in products], base=terms)
    rows = d.frame.select("split", F.col("sale_price").cast("double").alias("y"), feature_array(d.frame, design).alias("x")).collect()
    train, y, x = np.array([r.split == "train" for r in rows]), np.array([r.y for r in rows]), np.array([r.x for r in rows])
    spread = x[train].std(axis=0)  # a level never sold in training adds nothing
    x = np.column_stack([np.ones(len(x)), np.where(spread > 0, (x - x[train].mean(axis=0)) / np.where(spread > 0, spread, 1), 0)])
    slots = lambda names: [0] + [1 + i for t in names for i in range(design.offsets()[t][0], sum(design.offsets()[t]))]

    def r2(names):
        w = np.linalg.lstsq(x[train][:, slots(names)], y[train], rcond=1e-10)[0]
        left = y[~train] - x[~train][:, slots(names)] @ w
        return 1 - (left**2).sum() / ((y[~train] - y[~train].mean()) ** 2).sum()

    chosen, current, naive = list(terms), r2(terms), []
    rest = [f"{a}*{b}" for a, b in products]
    while rest:
        best = max(rest, key=lambda t: r2([*chosen, t]))
        if r2([*chosen, best]) - current <= Sel.MIN_GAIN:
            break
        chosen.append(best), rest.remove(best)
        naive.append((best, pytest.approx(current, rel=1e-6), pytest.approx(current := r2(chosen), rel=1e-6)))
    assert naive and [(t.term, t.r2_before, t.r2_after) for t in trace] == naive


def test_saved_final_model_scores_like_memory(spark, sf_tiny, tmp_path):
    d = SaleData(spark, sf_tiny)
    fm = FMJ.fit_final_model(d)
    fm.model.write().save(str(tmp_path / "model"))
    from pyspark.ml import PipelineModel

    loaded = PipelineModel.load(str(tmp_path / "model"))
    rows = d.clean.where("sale_price > 0")
    a = {r.order_no: r.prediction for r in fm.model.transform(rows).select("order_no", "prediction").collect()}
    b = {r.order_no: r.prediction for r in loaded.transform(rows).select("order_no", "prediction").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(a[k], rel=1e-12)


def test_product_terms_use_level_index(spark, sf_tiny):
    d = SaleData(spark, sf_tiny)
    levels = d.dictionary["land_contour"]
    out = FJ.product_terms(spark, sf_tiny).join(d.clean.select("order_no", "gr_liv_area", "land_contour"), "order_no").collect()
    for r in out[:200]:
        assert r.gr_liv_area_x_land_contour == pytest.approx(r.gr_liv_area * levels.index(r.land_contour))


def test_stage_profile_laws(spark, sf_small):
    from hedonic.plans import cleaning_jobs as CJ

    prof = CJ.null_profile_by_stage(spark, sf_small).collect()
    rows_by_stage = {}
    for r in prof:
        rows_by_stage.setdefault(r.stage, set()).add(r.n_rows)
    counts = [rows_by_stage[k].pop() for k in sorted(rows_by_stage)]
    assert counts == sorted(counts, reverse=True)
    d = SaleData(spark, sf_small, reuse=False)
    assert counts[-1] == d.clean.count()
    modelled = set(d.roles.modelled)
    assert all(r.n_missing == 0 for r in prof if r.stage == 7 and r.column_name in modelled)


def test_formula_handles_awkward_level_text(spark):
    from hedonic.operators.features import Block, Design, feature_array
    from hedonic.operators.formula import formula_model
    from hedonic.operators.solvers import LinearFit

    # made-up level texts for the test: quotes, a backslash, blanks
    levels = ("plain", "it's", "back\\slash", " padded ", "last")
    design = Design((Block("code", "categorical", levels), Block("area", "numeric")), (("area", "code"),))
    fit = LinearFit(0.5, np.array([1e-7, -20.0, 300.0, 4e20, 0.25, -3.0]))
    rows = [(lv, 10) for lv in levels] + [("unseen", 10), (None, 10), ("NA", 10), ("plain", None)]
    df = spark.createDataFrame(rows, "code string, area int")
    # the missing code means 'last' here, so it is priced as that level
    out = formula_model(design, fit, {"code": "last"}, ages=()).transform(df).collect()
    want = {r.code: fit.intercept + fit.coef @ np.array(r.f)
            for r in df.where("area is not null").select("code", feature_array(df, design).alias("f")).collect() if r.code in levels}
    want |= {None: want["last"], "NA": want["last"]}
    for r in out:
        if r.code == "unseen" or r.area is None:
            assert r.prediction is None
        else:
            assert r.prediction == pytest.approx(want[r.code], rel=1e-12)


def test_fitted_dictionary_matches_level_index(spark, sf_small):
    from hedonic.plans import feature_jobs as FJ2

    d = SaleData(spark, sf_small)
    index = {}
    for r in FJ2.index_levels(spark, sf_small).collect():
        index.setdefault(r["column_name"], []).append((r["index"], r["level"]))
    for c, levels in d.dictionary.items():
        assert list(levels) == [lv for _, lv in sorted(index[c])]
