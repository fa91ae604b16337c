"""The latest delivery of every sale, without shuffling the sales that were delivered once."""

import pytest
from helpers import columns_entering
from pyspark.sql import functions as F

from hedonic.operators.cleaning import clean_table
from hedonic.operators.records import latest_records
from hedonic.plans.context import SaleData, latest_whole_records


@pytest.mark.parametrize("sent_keys", [100, 0])
def test_latest_whole_records_are_those_of_all_records(spark, sent_keys):
    rows = [(k, d, f"{k}-{d}") for k in range(60) for d in range(1 + (k % 7 == 0) * 3)]
    rows += [(7, 3, "7-3"), (None, 1, "older"), (None, 2, "newer")]  # a copy, and deliveries without a key
    sales = spark.createDataFrame(rows, "order_no long, recorded_at long, note string").repartition(5)
    got = latest_whole_records(sales, sent_keys)
    assert got.columns == sales.columns
    assert sorted(got.collect(), key=str) == sorted(latest_records(sales).collect(), key=str)
    assert got.count() == 61


def test_records_are_sorted_once_only(spark, capsys):
    latest_records(spark.createDataFrame([(1, 1)], "order_no long, recorded_at long")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort ") == 1 and "WindowGroupLimit" not in plan


def test_clean_sales_are_chosen_by_the_columns_in_use(spark, sf_tiny):
    clean = SaleData(spark, sf_tiny, reuse=False).clean.select("order_no", "gr_liv_area")
    assert set(columns_entering(clean, "Window")) == {"order_no", "recorded_at", "gr_liv_area", "_kept"}


def test_a_later_delivery_that_fails_a_rule_replaces_a_clean_one(spark, sf_tiny):
    d = SaleData(spark, sf_tiny, reuse=False)
    one = d.clean.limit(1).toPandas().order_no[0]
    sale = latest_records(d.sales.where(F.col("order_no") == int(one)))
    later = sale.withColumn("recorded_at", F.col("recorded_at") + F.expr("interval 1 day"))
    failing = F.lit(2207)
    assert clean_table(sale.union(later.withColumn("garage_yr_blt", failing)), d.roles).count() == 0
    assert clean_table(sale.withColumn("garage_yr_blt", failing).union(later), d.roles).count() == 1
