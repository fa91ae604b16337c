"""Edge cases of profiles and streaming tables, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from hedonic.operators.profiling import approx_level_cardinality
from hedonic.plans.profile_jobs import _correlation
from hedonic.streaming.jobs import BucketedTable


def test_correlation_of_a_constant_is_null(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (None, 9.0, 5.0)], "x double, y double, c double")
    got = rows.agg(_correlation(F.col("x"), F.col("y")).alias("xy"), _correlation(F.col("x"), F.col("c")).alias("xc")).first()
    assert got.xy == pytest.approx(1) and got.xc is None


def test_cardinality_has_one_path_for_few_and_many_levels(spark):
    rows = spark.range(20_000).select((F.col("id") % 7).cast("string").alias("few"), F.col("id").cast("string").alias("many"))
    got = {r.column_name: r.approx_distinct for r in approx_level_cardinality(rows, ["few", "many"]).collect()}
    assert got["few"] == 7 and got["many"] == pytest.approx(20_000, rel=0.03)


def test_an_unreadable_commit_log_stops_the_batch(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path))
    assert table._latest(None) == []
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        table._latest(None)
