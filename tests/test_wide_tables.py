"""Steps over many columns stay compiled and don't multiply the rows."""

import pytest

from hedonic.operators.features import fit_level_dictionary, index_levels
from hedonic.plans.context import SaleData
from hedonic.session import COMPILED_METHOD, METHOD_LIMIT


@pytest.mark.parametrize("given, kept", [(None, str(COMPILED_METHOD)), ("20000", "20000")])
def test_jobs_keep_generated_methods_small(spark, sf_tiny, given, kept):
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.unset(METHOD_LIMIT) if given is None else spark.conf.set(METHOD_LIMIT, given)
    SaleData(spark, sf_tiny)
    found = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, before)
    assert found == kept


def test_levels_are_counted_without_a_row_per_column(spark, capsys):
    rows = [("a", 3), ("b", 3), ("b", None), ("NA", 10), ("", 10), (None, 10)]
    df = spark.createDataFrame(rows, "letter string, code int").repartition(3)
    assert fit_level_dictionary(df, ["letter", "code"]) == {"letter": ("b", "a"), "code": ("10", "3")}
    levels = index_levels(df, ["letter", "code"])
    assert {tuple(r) for r in levels.collect()} == {
        ("letter", "b", 0, 2, False), ("letter", "a", 1, 1, True), ("code", "10", 0, 3, False), ("code", "3", 1, 2, True),
    }
    levels.explain()
    assert "Generate" not in capsys.readouterr().out
