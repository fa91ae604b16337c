"""The final log-price model and the jobs around it.

The model is least squares of ln(price) on twenty attributes and two products,
solved from one aggregation pass over the training rows (see ``moments``).  It
is kept as a ``PipelineModel`` that holds one SQL formula (see ``formula``), so
it can be saved, reloaded anywhere and applied to clean, unencoded rows or to
listings.  Levels and their indexes come from all rows the model knows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import safe_ln, split_label
from hedonic.operators import modeling as M
from hedonic.operators.features import Design, build_design, with_ages
from hedonic.operators.formula import formula_model
from hedonic.operators.moments import Moments, moment_matrices
from hedonic.operators.profiling import QUARTILES, WHISKER_RANGE, spread_quantiles
from hedonic.operators.solvers import LinearFit, ols
from hedonic.plans.context import SaleData, workspace
from hedonic.plans.feature_jobs import FINAL_PRODUCTS, SELECTED_ATTRIBUTES
from hedonic.sources import tables as T
from hedonic.sources.model_folder import load_model

LOG_LABEL = "log_price"


@dataclass
class FinalModel:
    design: Design
    fit: LinearFit
    model: PipelineModel
    frame: DataFrame  # clean rows with a positive price, log label and split
    moments: dict[str, Moments]  # of the splits fitted and tested on

    def scored(self, df: DataFrame | None = None) -> DataFrame:
        return self.model.transform(self.frame if df is None else df)


def log_prices(clean: DataFrame, roles: T.Roles) -> DataFrame:
    """Clean rows with a positive price, their log price and split."""
    return (
        clean.where(F.col(roles.label) > 0)
        .withColumn(LOG_LABEL, safe_ln(F.col(roles.label)))
        .withColumn("split", split_label(F.col("order_no")))
    )


def fit_log_prices(frame: DataFrame, roles: T.Roles, dictionary: dict[str, tuple[str, ...]]) -> FinalModel:
    """Fit the final terms on the training rows of ``frame`` (see ``log_prices``)."""
    design = build_design(roles, dictionary, SELECTED_ATTRIBUTES, FINAL_PRODUCTS)
    found = moment_matrices(with_ages(frame), design, LOG_LABEL, "split")
    moments = {split: found.get(split, Moments.empty(design.width)) for split in ("train", "holdout")}
    fit = ols(moments["train"])
    return FinalModel(design, fit, formula_model(design, fit, roles.absent_labels()), frame, moments)


def fit_final_model(d: SaleData) -> FinalModel:
    """Fit the final model on the clean sales with a positive price."""
    return fit_log_prices(log_prices(d.clean, d.roles), d.roles, d.dictionary)


def _metrics_row(fm: FinalModel, scored: DataFrame | None = None) -> DataFrame:
    scored = (fm.scored() if scored is None else scored).select("split", F.col(LOG_LABEL).alias("label"), "prediction")
    per = M.split_metrics(scored)
    p = fm.design.width

    def pick(split: str, column: str):
        return F.max(F.when(F.col("split") == split, F.col(column)))

    row = per.agg(
        F.coalesce(pick("train", "n"), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(pick("holdout", "n"), F.lit(0)).cast("long").alias("n_holdout"),
        pick("train", "mse").alias("mse_train"),
        pick("train", "r2").alias("r2_train"),
        pick("holdout", "mse").alias("mse_holdout"),
        pick("holdout", "r2").alias("r2_holdout"),
    )
    n = F.col("n_train")
    adj = F.when(n - p - 1 > 0, 1 - (1 - F.col("r2_train")) * (n - 1) / (n - p - 1))
    return row.select("n_train", "n_holdout", "mse_train", "r2_train", adj.alias("adj_r2_train"), "mse_holdout", "r2_holdout")


def holdout_residuals(fm: FinalModel, scored: DataFrame | None = None) -> DataFrame:
    s = (fm.scored() if scored is None else scored).where(F.col("split") == "holdout")
    return s.select(
        "order_no",
        "neighborhood",
        F.col(LOG_LABEL).alias("label"),
        "prediction",
        (F.col(LOG_LABEL) - F.col("prediction")).alias("residual"),
    )


def export_final_model(spark: SparkSession, fm: FinalModel, run_dir: str) -> DataFrame:
    """Write metrics, the named coefficient table, holdout residuals and the
    whole pipeline model under ``run_dir``; every write fails if its folder
    exists.  Metrics are written before the model."""
    # metrics and residuals read the same scored rows: score them once
    scored = fm.scored().select("order_no", "neighborhood", "split", LOG_LABEL, "prediction").persist()
    row = _metrics_row(fm, scored)
    metrics = spark.createDataFrame(row.collect(), row.schema)
    metrics.write.mode("errorifexists").option("header", True).csv(f"{run_dir}/metrics")
    coefs = M.coefficient_table(spark, fm.design, fm.fit)
    coefs.select("variable", "level", "coefficient").write.mode("errorifexists").csv(f"{run_dir}/coefficients")
    holdout_residuals(fm, scored).select("order_no", "label", "prediction", "residual").write.mode(
        "errorifexists"
    ).csv(f"{run_dir}/residuals")
    scored.unpersist()
    fm.model.write().save(f"{run_dir}/model")
    return metrics


def final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final log-price model, export it, and report its fit."""
    d = SaleData(spark, data_dir)
    fm = fit_final_model(d)
    return export_final_model(spark, fm, workspace(spark, "final_model"))


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the whole final pipeline, reload it and score the clean rows."""
    d = SaleData(spark, data_dir)
    reloaded = PipelineModel.load(saved_model(d))
    rows = d.clean.where(F.col(d.roles.label) > 0)
    return reloaded.transform(rows).select("order_no", "prediction")


def price_listings(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Each of ``listings`` with its price by a fitted or loaded model; not
    scored when it lacks a numeric term, or when its product term has a level
    never met in fitting."""
    return model.transform(listings).select(
        "listing_id",
        F.col("prediction").isNotNull().alias("scored"),
        F.col("prediction").alias("predicted_log_price"),
        F.exp("prediction").alias("predicted_price"),
    )


def scored_listings(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Prices of the listings that can be scored."""
    return price_listings(model, listings).where("scored").drop("scored")


def price_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Price every listing from the model saved in ``model_dir`` alone, or from the
    one in use there if the folder holds renewed models; a missing or incomplete
    folder is an error.  Without ``model_dir`` a model is fitted
    and saved first, as an earlier run would have done."""
    path = saved_model(SaleData(spark, data_dir)) if model_dir is None else model_dir
    return price_listings(load_model(spark, path), T.read_table(spark, data_dir, T.LISTINGS))


def saved_model(d: SaleData) -> str:
    """Fit the final model and save it whole; returns its folder."""
    path = workspace(d.spark, "models") + "/final_model"
    fit_final_model(d).model.write().save(path)
    return path


def score_pending_sales(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Price the listings awaiting sale with the final log-price model: the one
    saved or in use in ``model_dir``, or one fitted now."""
    d = SaleData(spark, data_dir)
    model = load_model(spark, model_dir) if model_dir else fit_final_model(d).model
    return scored_listings(model, d.table(T.LISTINGS))


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout sales whose final-model residual lies beyond the box-plot fences."""
    d = SaleData(spark, data_dir)
    res = holdout_residuals(fit_final_model(d))
    found = spread_quantiles(res.select(F.col("residual").alias("value")), [], QUARTILES).first()
    q = found.quantiles if found else None
    if q is None:
        return res.limit(0).select("order_no", "residual", F.lit(None).cast("double").alias("lower_fence"),
                                   F.lit(None).cast("double").alias("upper_fence"), "neighborhood")
    iqr = q[2] - q[0]
    lower, upper = q[0] - WHISKER_RANGE * iqr, q[2] + WHISKER_RANGE * iqr
    return res.where((F.col("residual") < lower) | (F.col("residual") > upper)).select(
        "order_no", "residual", F.lit(lower).alias("lower_fence"), F.lit(upper).alias("upper_fence"), "neighborhood"
    )
