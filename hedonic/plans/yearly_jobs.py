"""The final model over the years: backtest, price index and renewal."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import modeling as M
from hedonic.operators.features import (
    Block,
    Design,
    build_design,
    constant_array,
    fit_level_dictionary,
    index_expr,
    with_ages,
)
from hedonic.operators.formula import formula_model
from hedonic.operators.moments import Moments, moment_matrices
from hedonic.operators.profiling import level_long
from hedonic.operators.solvers import metrics, ols
from hedonic.plans.context import SaleData, workspace
from hedonic.plans.correction_jobs import clean_corrected_table
from hedonic.plans.feature_jobs import FINAL_PRODUCTS, SELECTED_ATTRIBUTES
from hedonic.plans.final_model import LOG_LABEL, log_prices
from hedonic.sources.model_folder import ModelFolder
from hedonic.sources.tables import Roles

YEAR = "yr_sold"
#: A renewed model must beat the one in use by more than this in R^2.
MIN_GAIN = 0.001


def _ranked(counts: Counter) -> tuple[str, ...]:
    """Levels in index order: by descending rows, ties by text."""
    return tuple(sorted(counts, key=lambda level: (-counts[level], level)))


def _every_slot(wide: Design, design: Design) -> np.ndarray:
    """The linear map from moments of ``wide``, with a slot for every level and
    every product of a level, to those of ``design``."""
    at, to = wide.offsets(), design.offsets()
    out = np.zeros((wide.width + 2, design.width + 2))
    out[0, 0] = out[-1, -1] = 1.0
    for b in design.blocks:
        if b.kind == "numeric":
            out[1 + at[b.name][0], 1 + to[b.name][0]] = 1.0
            continue
        position = {lv: i for i, lv in enumerate(wide.block(b.name).levels)}
        for i, level in enumerate(b.levels[: b.width]):
            out[1 + at[b.name][0] + position[level], 1 + to[b.name][0] + i] = 1.0
    for a, b in design.products:
        position = {lv: i for i, lv in enumerate(wide.block(b).levels)}
        for index, level in enumerate(design.block(b).levels):
            out[1 + at[f"{a}*{b}"][0] + position[level], 1 + to[f"{a}*{b}"][0]] = index
    return out


class YearlySales:
    """Levels and moments of the final model's terms per year of sale.

    Every year has levels, indexes and coefficients of its own, yet the sales
    are aggregated once: moments per year over all levels hold what each
    year's design needs, as it is a linear map of them.  ``part`` names groups
    of rows within a year; it is given the rows and whether every product has a
    level that was met in an earlier year."""

    def __init__(self, rows: DataFrame, roles: Roles, part: Callable[[DataFrame, Column], Column]):
        self.roles = roles
        self.coded = coded = [t for t in SELECTED_ATTRIBUTES if t in roles.model("categorical")]
        self.by_year: dict[int, dict[str, Counter]] = {}
        counts = level_long(rows, coded, extra=(F.col(YEAR),), unknown=None).groupBy(YEAR, "column_name", "level").count()
        for year, column, level, n in counts.collect():  # one row per year and level, as in the model
            found = self.by_year.setdefault(year, {c: Counter() for c in coded})
            found[column][level] = n
        self.years = years = sorted(self.by_year)
        levels = {c: sorted(set().union(*[self.by_year[y][c] for y in years])) for c in coded}

        # Every level gets a slot; '' means missing and so never is a level: it stands in as the baseline.
        blocks = [Block(t, "categorical", (*levels[t], "")) if t in coded else Block(t, "numeric") for t in SELECTED_ATTRIBUTES]
        frame, known = with_ages(rows), F.lit(True)
        for a, b in FINAL_PRODUCTS:
            frame = frame.withColumn(f"{a}*{b}", F.col(b))
            blocks.append(Block(f"{a}*{b}", "categorical", (*levels[b], ""), weight=a))
            first = constant_array([min(y for y in years if lv in self.by_year[y][b]) for lv in levels[b]], "int")
            known &= F.get(first, index_expr(frame, b, (*levels[b], ""))) < F.col(YEAR)
        self.wide = Design(tuple(blocks))
        group = F.concat_ws(" ", F.col(YEAR), part(frame, known))
        self.moments = moment_matrices(frame.withColumn("_group", group), self.wide, LOG_LABEL, "_group")

    def of(self, year: int, part: str) -> Moments:
        return self.moments.get(f"{year} {part}", Moments.empty(self.wide.width))

    def design(self, until: int) -> Design:
        """The final terms with the levels of all sales up to the year ``until``."""
        seen = {c: sum((self.by_year[y][c] for y in self.years if y <= until), Counter()) for c in self.coded}
        return build_design(self.roles, {c: _ranked(seen[c]) for c in self.coded}, SELECTED_ATTRIBUTES, FINAL_PRODUCTS)

    def moments_for(self, design: Design, moments: Moments) -> Moments:
        change = _every_slot(self.wide, design)
        return Moments(change.T @ moments.gram @ change)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model as it would be used: fitted on past years, predicting the next."""
    d = SaleData(spark, data_dir)
    sales = YearlySales(log_prices(d.clean, d.roles), d.roles, lambda _, known: F.when(known, "known").otherwise("new"))
    out = []
    past = Moments.empty(sales.wide.width)
    for before, year in zip([None, *sales.years], sales.years):
        if past.n:
            design = sales.design(before)
            train, test = (sales.moments_for(design, m) for m in (past, sales.of(year, "known")))
            fit, n = ols(train), int(round(test.n))
            m = metrics(test, fit)
            mean = float(test.gram[0, -1] - fit.intercept * n - test.gram[0, 1:-1] @ fit.coef) / n if n else None
            out.append((year, int(round(train.n)), n, int(round(sales.of(year, "new").n)), m["mse"], mean, m["r2"]))
        past = past + sales.of(year, "known") + sales.of(year, "new")
    return spark.createDataFrame(
        out, "yr_sold int, n_train bigint, n_test bigint, n_skipped bigint, mse double, mean_residual double, r2 double"
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price index adjusted for what was sold, beside the unadjusted one.

    The adjusted index comes from the year terms of a fit that also holds the
    final model's terms; the first year is 100 in both."""
    d = SaleData(spark, data_dir)
    rows = log_prices(d.clean, d.roles)
    coded = [t for t in SELECTED_ATTRIBUTES if t in d.roles.model("categorical")]
    sold = {r[YEAR]: r for r in rows.groupBy(YEAR).agg(F.count(F.lit(1)).alias("n"), F.avg(LOG_LABEL).alias("mean")).collect()}
    years = sorted(sold)
    terms = build_design(d.roles, fit_level_dictionary(rows, coded), SELECTED_ATTRIBUTES, FINAL_PRODUCTS)
    # The last level of a block is its baseline: the first year.
    by_year = Block(YEAR, "categorical", tuple(str(y) for y in years[1:] + years[:1]))
    design = Design((*terms.blocks, by_year), terms.products)
    moments = moment_matrices(with_ages(rows).withColumn("_all", F.lit("all")), design, LOG_LABEL, "_all")
    fit = ols(moments.get("all", Moments.empty(design.width)))
    start, width = design.offsets()[YEAR]
    effects = [0.0, *fit.coef[start : start + width]]
    out = [
        (y, sold[y].n, float(100 * np.exp(e)), float(100 * np.exp(sold[y].mean - sold[years[0]].mean)))
        for y, e in zip(years, effects)
    ]
    return spark.createDataFrame(out, "yr_sold int, n_sales bigint, adjusted_index double, raw_index double")


def _renew(folder: ModelFolder, sales: YearlySales, version: int, tested: DataFrame) -> Row:
    """Fit a candidate on the sales up to the year ``version``, save it, and take it into
    use if none is yet or if it predicts the holdout rows among ``tested`` better.

    Both models are compared on the same rows: those the model in use can price,
    as it gives no price where it never met the level of a product."""
    design = sales.design(version)
    known = sum((sales.of(y, "train") for y in sales.years if y <= version), Moments.empty(sales.wide.width))
    train = sales.moments_for(design, known)
    saved = folder.save(formula_model(design, ols(train), sales.roles.absent_labels()))
    entry = folder.in_use()
    models = {"candidate": folder.load(saved)}
    if entry:
        models["in_use"] = folder.load(entry.folder)
    test = tested.where(F.col("split") == "holdout")
    for name, model in models.items():
        test = model.transform(test).withColumnRenamed("prediction", name)
    test = test.dropna(subset=list(models))
    long = test.select(
        F.col(LOG_LABEL).alias("label"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("prediction")) for n in models])).alias("_m"),
    ).select("label", "_m.*")
    scores = {r.model: r for r in M.split_metrics(long, group="model").collect()}
    figures = {f"{k}_{name}": scores[name][k] for name in models if name in scores for k in ("mse", "r2")}
    new, old = figures.get("r2_candidate"), figures.get("r2_in_use")
    better = entry is None or (None not in (new, old) and new > old + MIN_GAIN)
    n_test = scores["candidate"].n if scores else 0
    return folder.decide(version, saved, better, n_train=int(round(train.n)), n_test=n_test, **figures)


def _corrected_log_prices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, YearlySales]:
    roles = SaleData(spark, data_dir).roles
    rows = log_prices(clean_corrected_table(spark, data_dir), roles)  # stored already
    return rows, YearlySales(rows, roles, lambda frame, _: F.col("split"))


def renew_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Retrain on corrected records and compare with the model in use on the
    latest year's holdout sales; the new model is taken into use only if it
    predicts them better.

    ``model_dir`` is the lasting folder of all models (see ``model_folder``): each
    call adds a candidate, and pricing jobs follow the one in use.  Without it, a
    model of the earlier years stands in for the one in use in a new folder.  If none
    is in use, the candidate is and stands alone."""
    rows, sales = _corrected_log_prices(spark, data_dir)
    first, last = (sales.years[0], sales.years[-1]) if sales.years else (None, None)
    folder = ModelFolder(spark, model_dir or workspace(spark, "renewed_models"))
    if model_dir is None and first != last:
        _renew(folder, sales, last - 1, rows.limit(0))
    before = folder.in_use()
    new = _renew(folder, sales, last, rows.where(F.col(YEAR) == F.lit(last)))
    out = [("candidate", new.n_train, new.n_test, new.mse_candidate, new.r2_candidate, new.adopted)]
    if before:
        out.append(("saved", before.n_train, new.n_test, new.mse_in_use, new.r2_in_use, not new.adopted))
    return spark.createDataFrame(out, "model string, n_train bigint, n_test bigint, mse_test double, r2_test double, in_use boolean")


def model_renewals(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Renew the model after each year of sales in one lasting folder, and report
    what was decided each time.

    Every renewal knows the sales up to its year only.  A year whose renewal is
    recorded in ``model_dir`` isn't renewed again, so a run that stopped goes on."""
    rows, sales = _corrected_log_prices(spark, data_dir)
    folder = ModelFolder(spark, model_dir or workspace(spark, "renewed_models"))
    done = {r.version for r in folder.record().collect()}
    for year in sales.years:
        if year not in done:
            _renew(folder, sales, year, rows.where(F.col(YEAR) == year))
    return folder.record().select(
        F.col("version").alias(YEAR), "n_train", "n_test", "r2_candidate", "r2_in_use", "adopted", "version_in_use"
    )
