"""Linear models as one SQL formula, saved and loaded as a ``PipelineModel``.

The formula starts from clean rows or raw listings: it names missing
descriptors by their absent label, turns years to ages, looks levels up and
adds the coefficients.  So a saved folder holds encoders, labels and
coefficients together and needs nothing else to price a row.  A missing level,
or one never met in fitting, adds nothing; a row without a numeric term, or
whose product term has no level index, gets a null prediction.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from hedonic.functions.columns import MISSING_TOKENS
from hedonic.operators.features import AGE_COLUMNS, AGE_REFERENCE, Design
from hedonic.operators.solvers import LinearFit


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _number(value: float) -> str:
    return f"({float(value)!r}D)" if math.isfinite(value) else f"DOUBLE('{value}')"


def _level(column: str, labels: dict[str, str]) -> str:
    level = f"CAST({_name(column)} AS STRING)"
    for token in MISSING_TOKENS:
        level = f"NULLIF({level}, {_text(token)})"
    return f"COALESCE({level}, {_text(labels[column])})" if column in labels else level


def _position(column: str, labels: dict[str, str], levels) -> str:
    """Position of the row's level from 1; 0 when it isn't among ``levels``, null when missing.

    Constant arrays keep the generated code small, however many levels there are."""
    known = ", ".join(_text(lv) for lv in levels)
    return f"CAST(ARRAY_POSITION(ARRAY({known}), {_level(column, labels)}) AS INT)"


def term_sql(design: Design, fit: LinearFit, labels: dict[str, str], ages=AGE_COLUMNS) -> dict[str, str]:
    """What each term of ``fit`` adds, as SQL expressions over columns that are not encoded yet."""
    kinds = {b.name: b for b in design.blocks}

    def value(term: str) -> str:
        block = kinds.get(term)
        if block is not None and block.kind == "categorical":
            return f"CAST(NULLIF({_position(term, labels, block.levels)}, 0) - 1 AS DOUBLE)" if block.levels else "DOUBLE(NULL)"
        years = f"{_name(AGE_REFERENCE)} - {_name(term)}" if term in ages else _name(term)
        return f"CAST({years} AS DOUBLE)"

    offsets = design.offsets()
    terms = {}
    for b in design.blocks:
        start, width = offsets[b.name]
        if b.kind == "categorical":
            effects = ", ".join(_number(c) for c in fit.coef[start : start + width])
            terms[b.name] = f"COALESCE(GET(ARRAY({effects}), {_position(b.name, labels, b.levels[:width])} - 1), 0D)" if width else "0D"
        else:
            terms[b.name] = f"{value(b.name)} * {_number(fit.coef[start])}"
    for a, b in design.products:
        terms[f"{a}*{b}"] = f"{value(a)} * {value(b)} * {_number(fit.coef[offsets[f'{a}*{b}'][0]])}"
    return terms


def prediction_sql(design: Design, fit: LinearFit, labels: dict[str, str], ages=AGE_COLUMNS) -> str:
    """The prediction of ``fit`` as an SQL expression over columns that are not encoded yet."""
    return " + ".join([_number(fit.intercept), *(t for t in term_sql(design, fit, labels, ages).values() if t != "0D")])


def formula_model(design: Design, fit: LinearFit, labels: dict[str, str], ages=AGE_COLUMNS) -> PipelineModel:
    """A pipeline that adds ``prediction`` to the rows it is given."""
    statement = f"SELECT *, {prediction_sql(design, fit, labels, ages)} AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])
