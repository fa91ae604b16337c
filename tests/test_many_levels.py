"""Encoders and fits over a column with thousands of levels, on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators import solvers as S
from hedonic.operators.features import Block, Design, feature_array, fit_level_dictionary, index_levels, join_level_index, one_hot_long
from hedonic.operators.modeling import prediction_expr
from hedonic.operators.moments import moment_matrices

LEVELS = 4200


@pytest.fixture(scope="module")
def sales(spark):
    """Two sales of each level, priced 10 apart around a mean that the level sets."""
    row = F.col("id")
    level = (row % LEVELS).cast("int")
    price = level * 3.0 + F.when(row < LEVELS, 5.0).otherwise(-5.0)
    return spark.range(2 * LEVELS).select(
        row.alias("order_no"), F.format_string("L%05d", level).alias("code"), price.alias("price"), F.lit("all").alias("part")
    )


def test_one_hot_codes_all_but_the_last_level(sales):
    slots = one_hot_long(sales, index_levels(sales, ["code"]), ["code"])
    assert slots.count() == 2 * (LEVELS - 1)
    got = slots.agg(F.min("slot"), F.max("slot"), F.count_distinct("slot")).first()
    assert tuple(got) == (0, LEVELS - 2, LEVELS - 1)


def test_level_index_joins_every_row(sales):
    indexed = join_level_index(sales, index_levels(sales, ["code"]), "code", "at")
    # equal counts, so levels are indexed by their text
    assert indexed.where(F.col("at") == F.substring("code", 2, 5).cast("int")).count() == 2 * LEVELS


def test_least_squares_gives_each_level_its_mean(sales):
    design = Design((Block("code", "categorical", fit_level_dictionary(sales, ["code"])["code"]),))
    fit = S.ols(moment_matrices(sales, design, "price", "part")["all"])
    error = sales.select((prediction_expr(sales, design, fit) - F.substring("code", 2, 5).cast("int") * 3.0).alias("e"))
    assert error.agg(F.max(F.abs("e"))).first()[0] < 1e-5
    x = sales.where("order_no in (0, 4199)").orderBy("order_no").select(feature_array(sales, design)).collect()
    assert np.flatnonzero(x[0][0]).tolist() == [0] and len(x[0][0]) == LEVELS - 1 and not np.any(x[1][0])
