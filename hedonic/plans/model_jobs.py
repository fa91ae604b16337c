"""Least-squares and penalised fits of the sale price on all features.

One Spark pass aggregates the moment matrices of the training and holdout
rows; every fit below is solved from them on the driver (model-sized),
and predictions are scored back onto the rows as a Spark expression.
Only reports that list rows (predictions, residuals) or group them score
them; the metrics of a fit come from the moments.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import modeling as M
from hedonic.operators import solvers as S
from hedonic.operators.features import Design
from hedonic.operators.formula import formula_model
from hedonic.operators.moments import Moments
from hedonic.plans.context import SaleData, workspace
from hedonic.sources import csv_io
from hedonic.sources.experiments import recorded_runs

# Default penalty settings: lambda 1.3 for the lasso; lambda 0.4 with
# alpha 0.9 for the elastic net.
LASSO_REG_PARAM, LASSO_ALPHA = 1.3, 1.0
ELASTIC_NET_REG_PARAM, ELASTIC_NET_ALPHA = 0.4, 0.9

# The lasso path: lambda 0, 0.1, ..., 1.5 with alpha 1.
PATH_REG_PARAMS = [round(0.1 * i, 1) for i in range(16)]

# The cross-validation grid: lambda and alpha each in 0.1, ..., 1.0.
CV_GRID = [round(0.1 * i, 1) for i in range(1, 11)]


def fit_metrics(train: Moments, holdout: Moments, fit: S.LinearFit) -> dict:
    """Row counts, errors and R^2 of ``fit`` on training and holdout rows."""
    tr, ho = S.metrics(train, fit), S.metrics(holdout, fit)
    return {
        "n_train": tr["n"], "n_holdout": ho["n"],
        "mse_train": tr["mse"], "r2_train": tr["r2"],
        "mse_holdout": ho["mse"], "r2_holdout": ho["r2"],
    }


@dataclass
class PriceModel:
    """All features, sale price label, train/holdout moments of one data folder."""

    data: SaleData

    @cached_property
    def design(self) -> Design:
        return self.data.summed_design

    @cached_property
    def moments(self) -> dict[str, Moments]:
        return self.data.moments

    @cached_property
    def ols(self) -> S.LinearFit:
        return S.ols(self.moments["train"])

    def fit(self, reg_param: float, alpha: float, warm: S.LinearFit | None = None) -> S.LinearFit:
        return S.elastic_net(self.moments["train"], reg_param, alpha, warm=warm)

    def scored(self, fit: S.LinearFit | None = None) -> DataFrame:
        fit = fit or self.ols
        frame = self.data.frame
        return frame.select(
            "order_no",
            "split",
            "neighborhood",
            F.col(self.data.roles.label).cast("double").alias("label"),
            M.prediction_expr(frame, self.design, fit).alias("prediction"),
        )

    def moment_metrics(self, fit: S.LinearFit) -> dict:
        return fit_metrics(self.moments["train"], self.moments["holdout"], fit)


FIT_SCHEMA = "n_train bigint, n_holdout bigint, mse_train double, r2_train double, mse_holdout double, r2_holdout double"


def _fit_row(spark, m: dict) -> DataFrame:
    return spark.createDataFrame(
        [(m["n_train"], m["n_holdout"], m["mse_train"], m["r2_train"], m["mse_holdout"], m["r2_holdout"])], FIT_SCHEMA
    )


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of price on all features; training and holdout fit."""
    model = PriceModel(SaleData(spark, data_dir))
    return _fit_row(spark, model.moment_metrics(model.ols))


def fit_intercept_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-mean baseline and its holdout score."""
    d = SaleData(spark, data_dir, reuse=False)
    y = F.col(d.roles.label).cast("double")
    frame = d.frame.select("split", y.alias("y"))
    stats = frame.groupBy().agg(
        F.avg(F.when(F.col("split") == "train", F.col("y"))).alias("intercept"),
        F.count_if(F.col("split") == "train").cast("long").alias("n_train"),
        F.count_if(F.col("split") == "holdout").alias("_nh"),
        F.sum(F.when(F.col("split") == "holdout", F.col("y"))).alias("_sh"),
        F.sum(F.when(F.col("split") == "holdout", F.col("y") * F.col("y"))).alias("_ssh"),
        F.var_pop(F.when(F.col("split") == "holdout", F.col("y"))).alias("_vh"),
    )
    a, nh, sh, ssh = F.col("intercept"), F.col("_nh"), F.col("_sh"), F.col("_ssh")
    mse = (ssh - 2 * a * sh + a * a * nh) / nh
    return stats.select(
        "intercept",
        "n_train",
        F.when(nh > 0, mse).alias("mse_holdout"),
        F.when(F.col("_vh") > 0, 1 - mse / F.col("_vh")).alias("r2_holdout"),
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares prediction of every clean sale."""
    return PriceModel(SaleData(spark, data_dir)).scored().select("order_no", "split", "prediction")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, prediction and residual of each holdout sale."""
    s = PriceModel(SaleData(spark, data_dir)).scored()
    return s.where(F.col("split") == "holdout").select(
        "order_no", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual")
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error, R^2 and adjusted R^2 of the least-squares model."""
    model = PriceModel(SaleData(spark, data_dir))
    m, p = S.metrics(model.moments["train"], model.ols), model.design.width
    n, mse, r2 = m["n"], m["mse"], m["r2"]
    adjusted = 1 - (1 - r2) * (n - 1) / (n - p - 1) if r2 is not None and n - p - 1 > 0 else None
    return spark.createDataFrame(
        [(n, p, mse, None if mse is None else mse**0.5, r2, adjusted)],
        "n_train bigint, n_features int, mse_train double, rmse_train double, r2_train double, adj_r2_train double",
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error and R^2 of the least-squares model."""
    model = PriceModel(SaleData(spark, data_dir))
    m = S.metrics(model.moments["holdout"], model.ols)
    rmse = None if m["mse"] is None else m["mse"] ** 0.5
    return spark.createDataFrame([(m["n"], m["mse"], rmse, m["r2"])], "n_holdout bigint, mse double, rmse double, r2 double")


def holdout_metrics_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error and R^2 of the least-squares model within each neighborhood."""
    s = PriceModel(SaleData(spark, data_dir)).scored().where(F.col("split") == "holdout")
    return M.split_metrics(s, group="neighborhood").select("neighborhood", "n", "mse", "mean_residual", "r2")


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every least-squares coefficient named by variable and level."""
    model = PriceModel(SaleData(spark, data_dir))
    return M.coefficient_table(spark, model.design, model.ols)


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-penalised fit at lambda 1.3 and its training and holdout fit."""
    model = PriceModel(SaleData(spark, data_dir))
    return _fit_row(spark, model.moment_metrics(model.fit(LASSO_REG_PARAM, LASSO_ALPHA)))


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net fit at lambda 0.4, alpha 0.9 and its training and holdout fit."""
    model = PriceModel(SaleData(spark, data_dir))
    return _fit_row(spark, model.moment_metrics(model.fit(ELASTIC_NET_REG_PARAM, ELASTIC_NET_ALPHA)))


def zero_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso terms with coefficient exactly zero, with their training support."""
    model = PriceModel(SaleData(spark, data_dir))
    fit = model.fit(LASSO_REG_PARAM, LASSO_ALPHA)
    train = model.moments["train"].gram
    rows = []
    numeric_zero = []
    offsets = model.design.offsets()
    for b in model.design.blocks:
        start, width = offsets[b.name]
        if b.kind == "categorical":
            for i in range(width):
                if fit.coef[start + i] == 0.0:
                    rows.append((b.name, b.levels[i], int(round(train[0, 1 + start + i]))))
        elif fit.coef[start] == 0.0:
            numeric_zero.append(b.name)
    out = spark.createDataFrame(rows, "variable string, level string, n_train bigint")
    if numeric_zero:
        tr = model.data.frame.where(F.col("split") == "train")
        counts = tr.agg(*[F.count_if(F.col(c) != 0).cast("long").alias(c) for c in numeric_zero])
        structs = [F.struct(F.lit(c).alias("variable"), F.lit("").alias("level"), F.col(c).alias("n_train")) for c in numeric_zero]
        out = out.unionByName(counts.select(F.explode(F.array(*structs)).alias("_z")).select("_z.*"))
    return out


def _path_rows(model: PriceModel) -> list[tuple]:
    rows, warm = [], None
    for lam in sorted(PATH_REG_PARAMS, reverse=True):
        fit = model.fit(lam, 1.0, warm=warm)
        warm = fit if lam > 0 else warm
        m = model.moment_metrics(fit)
        rows.append((float(lam), m["mse_train"], m["r2_train"], m["mse_holdout"], m["r2_holdout"]))
    return sorted(rows)


PATH_SCHEMA = "reg_param double, mse_train double, r2_train double, mse_holdout double, r2_holdout double"


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and holdout metrics of the lasso for lambda 0 to 1.5."""
    return spark.createDataFrame(_path_rows(PriceModel(SaleData(spark, data_dir))), PATH_SCHEMA)


def pick_best_run(rows: list[tuple], tie: float = 1e-9) -> list[tuple]:
    """(reg_param, r2_holdout, mse_holdout) of the run with the greatest
    holdout R^2; runs within ``tie`` of it go to the smaller lambda."""
    scored = [r for r in rows if r[4] is not None]
    if not scored:
        return []
    top = max(r[4] for r in scored)
    best = min((r for r in scored if r[4] >= top - tie), key=lambda r: r[0])
    return [(best[0], best[4], best[3])]


def best_experiment(spark: SparkSession, data_dir: str, experiments: str | None = None) -> DataFrame:
    """The run with the highest holdout R^2 (ties to the smaller lambda): of the
    lasso path, or of the runs recorded in the table ``experiments``."""
    if experiments is None:
        rows = _path_rows(PriceModel(SaleData(spark, data_dir)))
    else:
        columns = ["reg_param", "mse_train", "r2_train", "mse_holdout", "r2_holdout"]
        rows = [tuple(r) for r in recorded_runs(spark, experiments).select(*columns).collect()]
    return spark.createDataFrame(pick_best_run(rows), "reg_param double, r2_holdout double, mse_holdout double")


class CrossValidation:
    """Two-fold cross-validation of lambda and alpha over the grid."""

    def __init__(self, d: SaleData):
        self.design = d.summed_design
        self.folds = [d.summed[1][k] for k in ("0", "1")]
        errors: dict[tuple[float, float], list[float]] = {}
        for validated in (1, 0):
            for alpha in CV_GRID:
                warm = None
                for lam in sorted(CV_GRID, reverse=True):
                    warm = S.elastic_net(self.folds[1 - validated], lam, alpha, warm=warm)
                    mse = S.metrics(self.folds[validated], warm)["mse"]
                    errors.setdefault((lam, alpha), []).extend([] if mse is None else [mse])
        self.errors = {pair: float(np.mean(mses)) if mses else None for pair, mses in errors.items()}
        scored = [(mse, *pair) for pair, mse in self.errors.items() if mse is not None]
        #: The pair with the lowest mean error, ties by smaller lambda, then alpha; None without training rows.
        self.best = min(scored)[1:] if scored else None

    def refit(self) -> S.LinearFit:
        """The best pair fitted on all training rows."""
        return S.elastic_net(self.folds[0] + self.folds[1], *self.best)


def cross_validate(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Two-fold cross-validation of lambda and alpha over a 10 x 10 grid, then a
    refit of the chosen pair on all training rows, kept in the new folder
    ``model_dir``: the model, and its coefficient table."""
    d = SaleData(spark, data_dir)
    cv = CrossValidation(d)
    if cv.best is not None:
        refit, path = cv.refit(), model_dir or workspace(spark, "cross_validate")
        formula_model(cv.design, refit, d.roles.absent_labels()).write().save(f"{path}/model")
        csv_io.write_run(M.coefficient_table(spark, cv.design, refit), path, f"run_{cv.best[0]}_{cv.best[1]}")
    rows = [(*pair, mse, pair == cv.best) for pair, mse in sorted(cv.errors.items())]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, avg_mse double, is_best boolean")


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation fit per fold of the pair that cross-validation
    chose, to show the spread behind its mean error."""
    cv = CrossValidation(SaleData(spark, data_dir))
    rows = []
    for k in (0, 1) if cv.best is not None else ():
        fitted, validated = cv.folds[1 - k], cv.folds[k]
        fit = S.elastic_net(fitted, *cv.best)
        train, validation = S.metrics(fitted, fit), S.metrics(validated, fit)
        rows.append((k, *cv.best, train["n"], validation["n"], train["mse"], train["r2"], validation["mse"], validation["r2"]))
    return spark.createDataFrame(
        rows,
        "fold int, reg_param double, elastic_net_param double, n_train bigint, n_validation bigint, "
        "mse_train double, r2_train double, mse_validation double, r2_validation double",
    )
