"""Vectors held as arrays in a column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector can be computed with, and how many entries those have.

    Vectors that are null or empty, or hold null or non-finite entries, are left out,
    and so are those of another length than most have (the longer, of equally frequent ones).
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    entries = F.col(vector).cast("array<double>")
    good = df.where(F.coalesce((F.size(vector) > 0) & ~F.exists(entries, bad), F.lit(False)))
    sizes = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    return good.where(F.size(vector) == size), size


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of an Arrow batch as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
