"""Round trips through files, run folders and streaming restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hedonic.plans import io_jobs as IO
from hedonic.plans import quality_jobs as Q
from hedonic.plans.context import SaleData
from hedonic.sources import csv_io
from hedonic.streaming import jobs as SJ


def test_csv_round_trip_keeps_blanks_empty_strings_and_microseconds(spark, tmp_path):
    # made-up rows for the test: stray blanks, an empty string, a null, a big id
    rows = [
        (9007199254740993, " TA", "", dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
        (2, "Gd ", None, dt.datetime(2021, 6, 7, 8, 9, 10, 1)),
        (3, "None", "NA", dt.datetime(2019, 12, 31, 23, 59, 59, 999999)),
    ]
    schema = "id bigint, a string, b string, t timestamp"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "rt")
    csv_io.write_csv(df, path, header=True)
    back = csv_io.read_csv(spark, path, df.schema).orderBy("id").collect()
    # an empty field reads as missing, like the delivered files
    want = [tuple(None if v == "" else v for v in r) for r in sorted(rows, key=lambda r: r[0])]
    assert [tuple(r) for r in back] == want
    kept = csv_io.read_csv(spark, path, df.schema, empty_is_null=False).orderBy("id").collect()
    assert kept[2].b == ""


def test_texts_with_line_breaks_survive_csv(spark, tmp_path, monkeypatch):
    # made-up texts for the test: breaks of all kinds, alone and beside quotes and commas
    texts = ["two\nlines", "\n", 'a "quoted"\n, part', "dos\r\nbreak", "old\rbreak", "plain", ' "', "last\n"] * 5
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").coalesce(1)
    monkeypatch.setitem(csv_io.CSV_WRITE_OPTIONS, "maxRecordsPerFile", 7)
    path = tmp_path / "breaks"
    csv_io.write_csv(df, str(path), header=True)
    assert len(list(path.glob("*.csv"))) == 6
    for back in (csv_io.read_csv(spark, str(path), df.schema), csv_io.read_csv_inferred(spark, str(path))):
        assert [r.text for r in back.orderBy("id").collect()] == texts


def test_run_folder_refuses_overwrite(spark, tmp_path):
    table = spark.createDataFrame([("(intercept)", "", 1.5), ("x", "a", 0.0)], "variable string, level string, coefficient double")
    IO.write_run(table, str(tmp_path), "run_a")
    with pytest.raises(Exception):
        IO.write_run(table, str(tmp_path), "run_a")
    back = csv_io.read_run_parts(spark, str(tmp_path), IO.RUN_SCHEMA).collect()
    assert sorted(tuple(r) for r in back) == [("run_a", "(intercept)", "", 1.5), ("run_a", "x", "a", 0.0)]


def test_stream_ingest_equals_latest_and_survives_restart(spark, sf_tiny, tmp_path):
    root = str(tmp_path / "ingest")
    first = SJ.ingest_current_sales(spark, sf_tiny, root)
    again = SJ.ingest_current_sales(spark, sf_tiny, root)  # restart from the saved progress
    want = Q.latest_sale_records(spark, sf_tiny).select("order_no", "recorded_at", "sale_price")
    for got in (first, again):
        assert sorted(got.select("order_no", "recorded_at", "sale_price").collect()) == sorted(want.collect())


def test_corrections_apply_idempotently(spark, sf_small):
    from hedonic.operators import records as R

    d = SaleData(spark, sf_small, reuse=False)
    corrections = d.table("sale_corrections")
    once, _ = R.correct_sales(d.sales, corrections, d.attributes, d.roles)
    twice, _ = R.correct_sales(d.sales, corrections.unionByName(corrections), d.attributes, d.roles)
    cols = ["order_no", "sale_price", "garage_type", "total_bsmt_sf", "lot_frontage", "kitchen_qual", "n_corrections"]
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())
    assert once.count() == d.current.count()
    assert once.where(F.col("n_corrections") > 0).count() > 0


def _parts(spark, df, folder, n, seed):
    """Write ``df`` as ``n`` files in shuffled order, one file per folder write."""
    shuffled = df.orderBy(F.rand(seed)).withColumn("_part", (F.monotonically_increasing_id() % n).cast("int")).cache()
    for k in range(n):
        shuffled.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return shuffled.drop("_part")


def test_stream_ingest_any_batching_with_restart(spark, sf_tiny, tmp_path):
    sales = spark.read.parquet(f"{sf_tiny}/home_sales.parquet")
    feed = str(tmp_path / "feed")
    first, rest = sales.randomSplit([0.4, 0.6], seed=7)
    _parts(spark, first, feed, 2, seed=1)
    root = str(tmp_path / "state")

    def stream():
        return spark.readStream.schema(sales.schema).option("maxFilesPerTrigger", 1).parquet(feed)

    SJ.ingest_stream(spark, stream(), root)
    _parts(spark, rest, feed, 3, seed=2)  # more deliveries arrive after a stop
    got = SJ.ingest_stream(spark, stream(), root)
    want = Q.latest_sale_records(spark, sf_tiny)
    cols = ["order_no", "recorded_at", "sale_price", "garage_type", "pid"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_correction_stream_equals_batch_merge(spark, sf_small, tmp_path):
    from hedonic.operators import records as R

    d = SaleData(spark, sf_small, reuse=False)
    corrections = d.table("sale_corrections")
    feed = str(tmp_path / "corrections")
    # the feed arrives shuffled, in four files, with every message sent twice
    _parts(spark, corrections.unionByName(corrections), feed, 4, seed=3)
    stream = spark.readStream.schema(corrections.schema).option("maxFilesPerTrigger", 1).parquet(feed)
    current = d.current.cache()
    want, _ = R.correct_sales(d.sales, corrections, d.attributes, d.roles)
    cols = ["order_no", "sale_price", "garage_type", "total_bsmt_sf", "kitchen_qual", "n_corrections"]
    want = sorted(want.select(*cols).collect(), key=str)
    for _ in range(2):  # the second run finds nothing new and returns the stored table
        got = SJ.apply_correction_stream(spark, stream, current, d.attributes, str(tmp_path / "state"))
        assert sorted(got.select(*cols).collect(), key=str) == want


def test_buckets_split_as_the_table_grows(spark, tmp_path):
    table = SJ.BucketedTable(spark, str(tmp_path), rows_per_bucket=100)
    newest = lambda stored, new: (new if stored is None else stored.join(new, "order_no", "left_anti").unionByName(new))
    want = {}
    for version, keys in enumerate((range(50), range(40, 700), range(690, 695), range(0))):
        batch = spark.createDataFrame([(k, version) for k in keys], "order_no long, version_written int")
        table.upsert(batch, version, newest)
        if version == 1:  # the batch is run again after a crash
            table.upsert(batch, version, newest)
        want |= {k: version for k in keys}
        assert {r.order_no: r.version_written for r in table.read().collect()} == want
        stored = table.commits()
        assert sum(r.rows for r in stored) == len(want) and max(r.rows for r in stored) < 200
    # Five rows rewrite their own buckets only.
    assert 0 < sum(r.version == 2 for r in stored) <= 5 < len(stored)


def test_streamed_scores_equal_batch_scores(spark, sf_tiny):
    from hedonic.plans import final_model as FM

    batch = {r.listing_id: r.predicted_log_price for r in FM.score_pending_sales(spark, sf_tiny).collect()}
    streamed = {r.listing_id: r.predicted_log_price for r in SJ.stream_score_listings(spark, sf_tiny).collect()}
    assert batch.keys() == streamed.keys() and len(batch) > 0
    for k, v in batch.items():
        assert streamed[k] == pytest.approx(v, rel=1e-9)
