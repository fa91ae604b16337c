"""Column helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def indexes(count: Column) -> Column:
    """0, 1, ... count - 1 as an array; empty for a count below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


#: Values that are summed in one go by ``sums_before``.
SUMMED = 128


def sums_before(values: Column) -> Column:
    """For each value the sum of all before it.  Sums grow inside blocks, so a long array isn't copied for each of its values."""

    def sums(part: Column, start: Column) -> Column:
        longer = F.aggregate(part, F.array(start), lambda out, v: F.concat(out, F.array(F.element_at(out, -1) + v)))
        return F.slice(longer, 1, F.size(part))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, v: total + v))
        return F.flatten(F.zip_with(blocks, sums(totals, F.lit(0)), sums))

    count = F.ceil(F.size(values) / SUMMED)
    return let(F.transform(indexes(count), lambda b: F.slice(values, b * SUMMED + 1, F.lit(SUMMED))), joined)
