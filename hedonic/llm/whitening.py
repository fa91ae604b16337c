"""Whitening of embeddings with exact covariances.

Entries are first rounded down to whole steps, so every sum is exact and the
same however the rows are spread.  Covariances come from squares alone:

    2 cov(a, b) = var(a + b) - var(a) - var(b)

Tasks add up the squares of every dimension and of every sum of two, and only
those sums, a few thousand numbers, meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tables import read
from hedonic.llm.vectors import as_matrix, usable_vectors

#: Steps in a unit: entries are rounded down to 1/64.
STEPS = 64
#: Added to the steps; no result depends on it, as all values are centred exactly.
OFFSET = 1_000_000
#: Largest number of steps; entries beyond are taken as that.
MOST_STEPS = 2**40
#: Components with a smaller part of the largest variance have none but for rounding.
LEAST_VARIANCE = 1e-12
#: Vectors that a task whitens together.
ROWS_AT_ONCE = 1000


def _steps(batch: pa.RecordBatch, size: int, centre: np.ndarray | int = 0) -> np.ndarray:
    """The whole steps of a batch's vectors, less ``centre``."""
    entries = np.clip(np.floor(as_matrix(batch["vector"], size) * STEPS), -MOST_STEPS, MOST_STEPS)
    return entries.astype(np.int64) + OFFSET - centre


def _summed(vectors: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray]) -> dict[int, int | float]:
    """Totals by cell of what ``sums`` gives for each batch: exact for whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + sums(batch)
        if isinstance(total, np.ndarray):
            # Python's whole numbers have no largest value; they travel in two parts.
            high, low = zip(*(divmod(v, 2**40) for v in total.tolist()))
            yield pa.RecordBatch.from_pydict({"cell": list(range(len(total))), "high": [int(v) for v in high], "low": [int(v) for v in low]})

    parts = vectors.select("vector").mapInArrow(run, "cell long, high long, low long")
    totals = parts.groupBy("cell").agg(F.sum(F.col("high").cast("decimal(38,0)")), F.sum(F.col("low").cast("decimal(38,0)")))
    return {cell: int(high) * 2**40 + int(low) for cell, high, low in totals.collect()}


def _wide(numbers: np.ndarray, largest: int) -> np.ndarray:
    """``numbers`` in whole numbers of any size if ``largest`` needs more than 64 bits."""
    return numbers.astype(object) if largest >= 2**63 else numbers


def _squares(numbers: np.ndarray, largest: int) -> np.ndarray:
    """Exact sums of squares by column; no number is larger than ``largest``."""
    numbers = _wide(numbers, largest**2 * len(numbers))
    return (numbers * numbers).sum(axis=0).astype(object)


@dataclass(frozen=True)
class Whitening:
    """How to whiten the vectors it was fitted on.

    ``centre`` + ``rest`` / ``count`` is the exact mean in steps, ``covariance`` that of
    the steps (divisor ``count``), ``axes`` has a unit eigenvector a row, by falling ``variances``.
    """

    size: int
    count: int
    centre: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def project(self, batch: pa.RecordBatch) -> np.ndarray:
        away = _steps(batch, self.size, self.centre) - self.rest / max(self.count, 1)
        return away @ self.axes.T / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """The whitening of a table whose ``vector`` column has ``size`` entries a row.

    One pass finds the exact mean, a second the squares about it.
    """
    first = _summed(vectors, lambda batch: np.append(_steps(batch, size).astype(object).sum(axis=0), batch.num_rows))
    count = first.pop(size, 0)
    if not count:
        nothing = np.zeros(0)
        return Whitening(size, 0, nothing, nothing, np.zeros((0, 0)), np.zeros((0, size)), nothing)
    centre, rest = (np.array(part, dtype=np.int64) for part in zip(*(divmod(first[d], count) for d in range(size))))

    def squares(batch: pa.RecordBatch) -> np.ndarray:
        steps = _steps(batch, size, centre)
        largest = 2 * int(np.abs(steps).max())
        return np.concatenate([_squares(steps, largest), *(_squares(steps[:, d : d + 1] + steps[:, d + 1 :], largest) for d in range(size - 1))])

    found = _summed(vectors, squares)
    # Squares were taken about the mean rounded down; (count * mean's rest)^2 mends that exactly.
    exact = lambda cell, off: count * found[cell] - off**2
    rests = rest.tolist()
    single = [exact(d, rests[d]) for d in range(size)]
    covariance = np.empty((size, size))
    cell = size
    for a in range(size):
        covariance[a, a] = single[a] / count**2
        for b in range(a + 1, size):
            both = exact(cell, rests[a] + rests[b])
            covariance[a, b] = covariance[b, a] = (both - single[a] - single[b]) / (2 * count**2)
            cell += 1
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), 0)]
    return Whitening(size, count, centre, rest, covariance, axes[:, order].T, variances[order])


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors, measured on all of them, and the identity."""
    n = len(fitted.variances)
    if not n:
        return 0.0

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(n), np.zeros((n, n))
        for batch in batches:
            white = fitted.project(batch)
            sums, products = sums + white.sum(axis=0), products + white.T @ white
        yield pa.RecordBatch.from_pydict({"cell": np.arange(n + n * n), "value": np.append(sums, products)})

    cells = vectors.select("vector").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()
    values = np.array([value for _, value in cells]) / fitted.count
    return float(np.abs(values[n:].reshape(n, n) - np.outer(values[:n], values[:n]) - np.eye(n)).max())


def whiten(df: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """Every vector along the main components of all, each scaled to variance 1.

    ``key`` names a column of whole numbers, which may repeat or be null.  See
    :func:`usable_vectors` for the vectors that are left out.  Components
    without any variance can't be scaled and are left out too.

    Returns a row for each vector and component: the key; component, from 1 by falling
    variance; n vectors; deviation, the exact sum over dimensions of (n * (steps -
    mean))^2, null beyond 64 bits; whitened; explained, the component's part of all
    variance; identity_error (see :func:`identity_error`).
    """
    good, size = usable_vectors(df.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")), "vector")
    fitted = fit_whitening(good, size, components)
    n, found = fitted.count, len(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows if found else 0, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                away = _steps(batch, size, fitted.centre)
                largest = n * (int(np.abs(away).max()) + 1)
                sums = _squares((_wide(away, largest) * n - fitted.rest).T, largest)
                deviation = pa.array([v if v < 2**63 else None for v in sums.tolist()], pa.int64())
                each = pa.array(np.repeat(np.arange(batch.num_rows), found))
                component = pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), batch.num_rows))
                columns = [batch["key"].take(each), component, deviation.take(each), pa.array(fitted.project(batch).ravel())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "component", "deviation", "whitened"])

    rows = good.mapInArrow(project, "key long, component int, deviation long, whitened double")
    parts = fitted.variances / (np.trace(fitted.covariance) or 1)
    explained = F.element_at(F.array(*map(F.lit, parts.tolist())), F.col("component")) if found else F.lit(0.0)
    return rows.select(
        F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(identity_error(good, fitted)).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 main components of all embeddings."""
    return whiten(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
