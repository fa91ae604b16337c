"""Reports on fitted models: which is best, what moves a price, which terms matter."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import split_label
from hedonic.operators import modeling as M
from hedonic.operators.features import Design
from hedonic.operators.formula import formula_model, term_sql
from hedonic.operators.moments import Moments
from hedonic.operators.selection import TIE, term_slots
from hedonic.operators.solvers import LinearFit, metrics, ols, sse
from hedonic.plans.context import SaleData, workspace
from hedonic.plans.final_model import fit_final_model
from hedonic.plans.model_jobs import LASSO_ALPHA, LASSO_REG_PARAM, CrossValidation, PriceModel
from hedonic.plans.selection_jobs import AttributeSearch, ProductSearch
from hedonic.sources import tables as T

#: Smallest eigenvalue, relative to the largest, of a direction that counts towards a rank.
RANK_TOLERANCE = 1e-10


def compare_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every model of the study on the same holdout sales, in price units.

    Each model is saved in its own folder under ``model_dir``, which must not
    hold one of that name yet, and the comparison uses the reloaded models."""
    d = SaleData(spark, data_dir)
    price, labels = PriceModel(d), d.roles.absent_labels()
    train = price.moments["train"]
    cv, attributes = CrossValidation(d), AttributeSearch(d)
    with_products = ProductSearch(attributes)
    of_all = lambda fit: formula_model(d.design, fit, labels)
    mean = LinearFit(train.gram[0, -1] / train.n if train.n else math.nan, np.zeros(0))
    models = {
        "intercept": (0.0, 0.0, formula_model(Design(()), mean, labels)),
        "ols": (0.0, 0.0, of_all(price.ols)),
        "lasso": (LASSO_REG_PARAM, LASSO_ALPHA, of_all(price.fit(LASSO_REG_PARAM, LASSO_ALPHA))),
        "selected": (0.0, 0.0, attributes.model()),
        "selected_products": (0.0, 0.0, with_products.model()),
        "final": (0.0, 0.0, fit_final_model(d).model),
    }
    if cv.best is not None:
        models["cross_validated"] = (*cv.best, of_all(cv.refit()))
    order = ["intercept", "ols", "lasso", "cross_validated", "selected", "selected_products", "final"]
    names = [name for name in order if name in models]

    root = model_dir or workspace(spark, "compared_models")
    label = F.col(d.roles.label).cast("double")
    rows = d.clean.where((split_label(F.col("order_no")) == "holdout") & (label > 0))
    for name in names:
        models[name][2].write().save(f"{root}/{name}")
        rows = PipelineModel.load(f"{root}/{name}").transform(rows).withColumnRenamed("prediction", f"_{name}")
    priced = {name: F.exp("_final") if name == "final" else F.col(f"_{name}") for name in names}
    errors = [F.avg((label - value) ** 2).alias(name) for name, value in priced.items()]
    found = rows.agg(F.count("*").alias("n"), F.var_pop(label).alias("spread"), *errors).first()
    r2 = {name: 1 - found[name] / found.spread if found.spread and found[name] is not None else None for name in names}
    top = max((v for v in r2.values() if v is not None), default=None)
    best = next((name for name in names if top is not None and r2[name] is not None and r2[name] >= top - TIE), None)
    return spark.createDataFrame(
        [(name, *map(float, models[name][:2]), found.n, found[name], r2[name], name == best) for name in names],
        "model string, reg_param double, elastic_net_param double, n_holdout bigint, mse_holdout double, r2_holdout double, is_best boolean",
    )


def _named(term: str) -> str:
    """A product named as its column is in the product table."""
    return term.replace("*", "_x_")


def explain_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every term of the final model adds to a listing's log price, compared
    with the average training sale, and the factor by which it changes the price.

    A listing's effects and the mean log price of the training sales add up to its
    predicted log price.  Listings that can't be priced are left out."""
    d = SaleData(spark, data_dir)
    fm = fit_final_model(d)
    train, offsets = fm.moments["train"], fm.design.offsets()
    if not train.n:
        return spark.createDataFrame([], "listing_id bigint, term string, effect double, factor double")
    effects = []
    for term, added in term_sql(fm.design, fm.fit, d.roles.absent_labels()).items():
        start, width = offsets[term]
        mean = float(train.gram[0, 1 + start : 1 + start + width] @ fm.fit.coef[start : start + width] / train.n)
        effects.append(F.struct(F.lit(_named(term)).alias("term"), (F.expr(added) - F.lit(mean)).alias("effect")))
    priced = fm.model.transform(d.table(T.LISTINGS)).where("prediction is not null")
    return priced.select("listing_id", F.inline(F.array(*effects))).withColumn("factor", F.exp("effect"))


def _rank(moments: Moments) -> int:
    """Rank of the design behind the moments, intercept included."""
    n, _, _, cxx, _, _ = moments.centred()
    spread = np.diag(cxx)
    used = spread > RANK_TOLERANCE * np.maximum(np.diag(moments.gram)[1:-1], 1)
    if not used.any():
        return int(n > 0)
    scale = np.sqrt(spread[used])
    values = np.linalg.eigvalsh(cxx[np.ix_(used, used)] / np.outer(scale, scale))
    return 1 + int((values > RANK_TOLERANCE * values.max()).sum())


def f_tail(value: float, df: int, rest: int) -> float:
    """The chance that an F variable with ``df`` and ``rest`` degrees of freedom exceeds ``value``.

    This is the regularised incomplete beta function I_x(rest / 2, df / 2) at
    x = rest / (rest + df * value), by its continued fraction."""
    a, b, x = rest / 2, df / 2, rest / (rest + df * value)
    if x >= 1 or x <= 0:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):  # the fraction converges fast on the other side
        return 1 - _beta_part(b, a, 1 - x)
    return _beta_part(a, b, x)


def _beta_part(a: float, b: float, x: float) -> float:
    fraction = 1.0
    for m in range(2000, 0, -1):  # from the inside out
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + even / (1 + odd / fraction)
    first = 1 - (a + b) * x / (a + 1) / fraction
    log_front = a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return math.exp(log_front) / (a * first)


def term_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the final model loses without each of its terms: training error with
    its F test, and holdout R^2.  All fits come from the same moments."""
    fm = fit_final_model(SaleData(spark, data_dir))
    train, holdout = fm.moments["train"], fm.moments["holdout"]
    terms = list(fm.design.offsets())
    rank, error, r2 = _rank(train), sse(train, fm.fit), metrics(holdout, fm.fit)["r2"]
    rest = int(round(train.n)) - rank
    rows = []
    for term in terms:
        slots = term_slots(fm.design, [t for t in terms if t != term])
        without = train.subset(slots)
        fit = ols(without)
        df = rank - _rank(without)
        more = max(sse(without, fit) - error, 0.0) if df else 0.0
        f = more / df / (error / rest) if df and rest > 0 and error > 0 else None
        r2_without = metrics(holdout.subset(slots), fit)["r2"]
        loss = None if None in (r2, r2_without) else r2 - r2_without
        rows.append((_named(term), df, more, f, None if f is None else f_tail(f, df, rest), loss))
    return spark.createDataFrame(rows, "term string, df int, sse_increase double, f_value double, p_value double, r2_holdout_loss double")
