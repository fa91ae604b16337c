"""Cleaning rules and audits on small hand-built rows, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from hedonic.functions.columns import split_label, tokens_to_null
from hedonic.operators import cleaning as C
from hedonic.operators import quality as Q
from hedonic.operators.records import latest_records

SCHEMA = (
    "order_no bigint, recorded_at timestamp, garage_yr_blt int, alley string, garage_area int, "
    "garage_type string, bsmtfin_sf_1 int, bsmtfin_sf_2 int, bsmt_unf_sf int, total_bsmt_sf int, "
    "bsmt_full_bath int, bsmt_half_bath int"
)
T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2020, 2, 1)
ROWS = [
    (1, T0, 2207, "NA", 0, None, 1, 2, 3, 6, None, None),
    (1, T1, None, "", 300, "Attchd", 1, 2, 3, 6, 1, 0),
    (1, T1, None, "", 300, "Attchd", 1, 2, 3, 6, 1, 0),  # an exact repeat
    (2, T0, 1990, " Grvl", 250, "NA", 0, 0, 0, 0, None, 1),
    (3, T0, 2000, None, None, "", 5, None, 3, 8, None, None),
    (4, T0, 2207, "Pave", 0, "", 1, 1, 1, 4, None, None),
]


def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exclude_value_keeps_null_years(spark):
    out = C.exclude_value(frame(spark), "garage_yr_blt", 2207).select("order_no").collect()
    assert sorted(r[0] for r in out) == [1, 1, 2, 3]


def test_latest_records_keeps_one_row_per_sale(spark):
    out = latest_records(frame(spark), count_column="n").orderBy("order_no").collect()
    assert [(r.order_no, r.n) for r in out] == [(1, 3), (2, 1), (3, 1), (4, 1)]
    assert out[0].recorded_at == T1


def test_fill_constants_only_fills_missing_tokens(spark):
    out = C.fill_constants(frame(spark), {"alley": "No Alley"}).select("alley").collect()
    assert [r[0] for r in out] == ["No Alley", "No Alley", "No Alley", " Grvl", "No Alley", "Pave"]


def test_sum_identity_treats_missing_as_break(spark):
    v = Q.sum_identity_violations(frame(spark)).select("order_no", "difference").collect()
    assert sorted((r[0], r[1]) for r in v) == [(3, None), (4, -1)]
    check = Q.sum_identity_check(frame(spark)).first()
    assert (check.n_rows, check.n_violations, check.holds) == (6, 2, False)


def test_patch_only_where_no_basement(spark):
    out = C.patch_zero_basement_baths(frame(spark), flag="patched").orderBy("order_no", "recorded_at").collect()
    by_key = {(r.order_no, r.recorded_at): r for r in out}
    assert (by_key[(2, T0)].bsmt_full_bath, by_key[(2, T0)].patched) == (0, True)
    assert by_key[(3, T0)].bsmt_full_bath is None


def test_tokens_to_null_is_idempotent(spark):
    once = tokens_to_null(frame(spark))
    twice = tokens_to_null(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "order_no")
    a = df.select("order_no", split_label(F.col("order_no")).alias("s"))
    b = df.repartition(7).select("order_no", split_label(F.col("order_no")).alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("s = 'train'").count() / 5000
    assert 0.63 < share < 0.69


def test_drop_columns_checks_names(spark):
    import pytest

    from hedonic.operators.columns import drop_columns, keep_columns

    df = frame(spark)
    with pytest.warns(UserWarning):
        out = drop_columns(df, ["alley", "no_such_column"])
    assert "alley" not in out.columns and len(out.columns) == len(df.columns) - 1
    with pytest.raises(ValueError):
        drop_columns(df, ["no_such_column"], strict=True)
    assert keep_columns(df, ["garage_area", "order_no"], label="alley").columns == ["garage_area", "order_no", "alley"]
