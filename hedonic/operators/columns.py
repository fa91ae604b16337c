"""Column selection and row predicates by name, checked against the schema."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import missing


def drop_columns(df: DataFrame, names: list[str], strict: bool = False) -> DataFrame:
    """Drop the named columns; an unknown name warns, or raises with ``strict``."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        message = f"unknown columns: {', '.join(unknown)}"
        if strict:
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)
    return df.drop(*[n for n in names if n in df.columns])


def keep_columns(df: DataFrame, names: list[str], label: str | None = None) -> DataFrame:
    """Keep a column list (in its order) plus the label."""
    cols = list(names) + ([label] if label and label not in names else [])
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    return df.select(*cols)


def filter_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Rows where ``column op value`` holds; a missing value never matches."""
    c = F.col(column)
    tests = {"==": c == value, ">": c > value, ">=": c >= value, "<": c < value, "<=": c <= value, "!=": c != value}
    return df.where(F.coalesce(tests[op], F.lit(False)))


def filter_missing(df: DataFrame, column: str, is_missing: bool = True) -> DataFrame:
    """Rows where the column is missing (null, or NA / '' in text), or present."""
    m = missing(df, column)
    return df.where(m if is_missing else ~m)
