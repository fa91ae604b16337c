"""Scoring and reporting of linear models fitted from moments.

A fitted model is an intercept plus one coefficient per design slot.
Scoring is a Spark expression (a constant array of coefficients per
categorical block, a product per numeric term), so predictions stay inside
whole-stage code generation and need no join or Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.operators.features import Design, constant_array, index_expr, term_value
from hedonic.operators.solvers import LinearFit


def prediction_expr(df: DataFrame, design: Design, fit: LinearFit) -> Column:
    """intercept + sum of coefficients times the row's features."""
    terms: list[Column] = [F.lit(float(fit.intercept))]
    offsets = design.offsets()
    for b in design.blocks:
        start, width = offsets[b.name]
        if b.kind == "categorical":
            if width == 0:
                continue
            coefficients = constant_array([float(c) for c in fit.coef[start : start + width]], "double")
            terms.append(F.coalesce(F.get(coefficients, index_expr(df, b.name, b.levels)), F.lit(0.0)))
        else:
            terms.append(F.col(b.name).cast("double") * F.lit(float(fit.coef[start])))
    for a, c in design.products:
        start, _ = offsets[f"{a}*{c}"]
        terms.append(term_value(df, design, a) * term_value(df, design, c) * F.lit(float(fit.coef[start])))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def coefficient_rows(design: Design, fit: LinearFit) -> list[tuple]:
    """(position, variable, level, coefficient, is_baseline): intercept first,
    then every level of each categorical block in index order (baseline with
    coefficient 0), numerics and products with level ''."""
    rows = [(0, "(intercept)", "", float(fit.intercept), False)]
    offsets = design.offsets()
    for b in design.blocks:
        start, width = offsets[b.name]
        if b.kind == "categorical":
            for i, lv in enumerate(b.levels):
                if i < width:
                    rows.append((len(rows), b.name, lv, float(fit.coef[start + i]), False))
                else:
                    rows.append((len(rows), b.name, lv, 0.0, True))
        else:
            rows.append((len(rows), b.name, "", float(fit.coef[start]), False))
    for a, c in design.products:
        start, _ = offsets[f"{a}*{c}"]
        rows.append((len(rows), f"{a}*{c}", "", float(fit.coef[start]), False))
    return rows


COEFFICIENT_SCHEMA = "position int, variable string, level string, coefficient double, is_baseline boolean"


def coefficient_table(spark, design: Design, fit: LinearFit) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(design, fit), COEFFICIENT_SCHEMA)


def split_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction", group: str = "split") -> DataFrame:
    """n, mse and R^2 about the group's own label mean, per group."""
    err = F.col(label) - F.col(prediction)
    g = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("_sst"),
        F.avg(err).alias("mean_residual"),
    )
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return g.select(group, F.col("n").cast("long"), "mse", r2.alias("r2"), "mean_residual")
