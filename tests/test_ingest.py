"""Typed ingest with quarantine and partition-wise overwrite."""

import datetime as dt

from pyspark.sql import functions as F

from hedonic.sources import ingest as I

SCHEMA = "order_no bigint, alley string, sale_price bigint, mo_sold int, yr_sold int, year_built int, recorded_at timestamp"
T = dt.datetime(2020, 5, 1)
ROWS = [
    (1, "NA", 100, 5, 2020, 1990, T),
    (2, "", None, 5, 2020, 1990, T),  # no price
    (3, "Grvl", 0, 5, 2020, 1990, T),  # price not above 0
    (4, " Pave", 100, 13, 2020, 1990, T),  # month out of range
    (5, None, 100, 5, 2020, 2022, T),  # built after the sale
    (6, "None", 100, None, 2021, None, T),  # nulls do not reject
    (7, "None", 100, 0, 2021, 2030, T),  # first failed test is reported
]


def test_accepted_plus_rejected_equal_input(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    accepted, rejected = I.validate(df)
    assert sorted(r.order_no for r in accepted.collect()) == [1, 6]
    reasons = {r.order_no: r.reason for r in rejected.collect()}
    assert reasons == {
        2: "sale_price_missing_or_not_positive",
        3: "sale_price_missing_or_not_positive",
        4: "mo_sold_out_of_range",
        5: "year_built_after_sale",
        7: "mo_sold_out_of_range",
    }
    alleys = {r.order_no: r.alley for r in accepted.collect()}
    assert alleys == {1: None, 6: "None"}
    assert {r.order_no: r.alley for r in rejected.collect()}[2] == ""  # rejected rows stay as delivered


def test_load_replaces_only_loaded_years_and_is_rerunnable(spark, tmp_path):
    table, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    df = spark.createDataFrame(ROWS, SCHEMA)
    I.load(df, table, quarantine)
    stored = spark.read.parquet(table).select(*df.columns)
    again, rejected = I.validate(stored)
    assert rejected.count() == 0
    assert sorted(again.collect()) == sorted(stored.collect())
    # a new load of 2021 leaves 2020 in place
    I.load(df.where(F.col("order_no") == 6).withColumn("order_no", F.lit(60).cast("long")), table, quarantine)
    got = sorted(r.order_no for r in spark.read.parquet(table).collect())
    assert got == [1, 60]


def test_reloading_a_repaired_year_leaves_no_stale_row(spark, tmp_path):
    table, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    df = spark.createDataFrame(ROWS, SCHEMA)
    I.load(df, table, quarantine)
    repaired = df.where("yr_sold = 2021").withColumns({"mo_sold": F.lit(6), "year_built": F.lit(2000)})
    I.load(repaired, table, quarantine)
    assert sorted(r.order_no for r in spark.read.parquet(table).collect()) == [1, 6, 7]
    assert sorted(r.order_no for r in spark.read.parquet(quarantine).collect()) == [2, 3, 4, 5]
    # and back: a year whose rows all fail empties its accepted partition
    I.load(repaired.withColumn("sale_price", F.lit(0).cast("long")), table, quarantine)
    assert sorted(r.order_no for r in spark.read.parquet(table).collect()) == [1]
    assert sorted(r.order_no for r in spark.read.parquet(quarantine).collect()) == [2, 3, 4, 5, 6, 7]
