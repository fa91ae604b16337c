"""Levels and moments from one pass, on small made-up sales."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from hedonic.operators.features import Block, Design, fit_level_dictionary
from hedonic.operators.moments import level_moments, moment_matrices
from hedonic.session import BATCH_BYTES


def test_levels_and_moments_of_one_pass_are_those_of_two(spark):
    rows = [(f"{k % 5}:b", None if k % 7 == 0 else "xyz"[k * k % 3], float(k % 11) + 2000, None if k == 8 else k * 1.5, str(k % 2)) for k in range(90)]
    rows += [("late", "x", None, 3.0, "0"), ("late", "", float("nan"), 3.0, "1"), ("0:b", "NA", 2001.0, 4.0, None)]
    df = spark.createDataFrame(rows, "a string, b string, size double, price double, part string").repartition(4)
    levels, found = level_moments(df, ["a", "b"], ["size"], "price", "part")
    assert levels == fit_level_dictionary(df, ["a", "b"])
    design = Design((Block("a", "categorical", levels["a"]), Block("b", "categorical", levels["b"]), Block("size", "numeric")))
    want = moment_matrices(df.where("part is not null"), design, "price", "part")
    assert found.keys() == want.keys() == {"0", "1"}
    for part, moments in want.items():
        np.testing.assert_allclose(found[part].gram, moments.gram, rtol=1e-12)


def test_no_rows_have_no_levels(spark):
    df = spark.createDataFrame([], "a string, size double, price double, part string")
    assert level_moments(df, ["a"], ["size"], "price", "part") == ({"a": ()}, {})


@pytest.mark.parametrize("given", [None, "1m"])
def test_batches_of_moments_are_bounded_in_rows_unless_the_session_bounds_bytes(spark, monkeypatch, given):
    df = spark.createDataFrame([("x", 1.0, 2.0, "0"), ("y", 2.0, 3.0, "0")], "a string, size double, price double, part string")
    default, seen, to_pandas = spark.conf.get(BATCH_BYTES), [], type(df).toPandas

    def noted(self: DataFrame):
        seen.append(spark.conf.get(BATCH_BYTES))
        return to_pandas(self)

    monkeypatch.setattr(type(df), "toPandas", noted)
    if given:
        spark.conf.set(BATCH_BYTES, given)
    try:
        before = spark.conf.get(BATCH_BYTES)
        levels, _ = level_moments(df, ["a"], ["size"], "price", "part")
        moment_matrices(df, Design((Block("a", "categorical", levels["a"]),)), "price", "part")
        assert spark.conf.get(BATCH_BYTES) == before
    finally:
        spark.conf.unset(BATCH_BYTES)
    assert len(seen) == 2 and len(set(seen)) == 1
    assert (seen[0] == before) == bool(given)
    assert spark.conf.get(BATCH_BYTES) == default
