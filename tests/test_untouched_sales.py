"""Sales without a second delivery or a correction are neither shuffled nor rewritten; the rows are made up for the test."""

from datetime import datetime

from hedonic.plans import correction_jobs, feed_jobs
from hedonic.plans.context import SaleData
from hedonic.streaming import jobs as streams


def _tables(spark, folder):
    at = lambda day: datetime(2010, 1, day)
    sales = [(k, at(1), 1000 + k) for k in range(200)] + [(3, at(5), 9), (3, at(5), 9), (4, at(1), 1004)]
    spark.createDataFrame(sales, "order_no long, recorded_at timestamp, sale_price long").write.parquet(f"{folder}/home_sales.parquet")
    fixes = [(1, 7, "sale_price", "70", at(9)), (2, 8, "sale_price", "bad", at(9)), (3, 999, "sale_price", "5", at(9))]
    spark.createDataFrame(
        [(*f, "made up", "") for f in fixes], "correction_id long, order_no long, column_name string, new_value string, corrected_at timestamp, source string, note string"
    ).write.parquet(f"{folder}/sale_corrections.parquet")
    spark.createDataFrame(
        [(1, "order_no", "bigint", "dropped"), (2, "recorded_at", "timestamp", "dropped"), (3, "sale_price", "bigint", "label")],
        "position int, column_name string, value_type string, model_role string",
    ).selectExpr("*", "model_role profile_role", "string(null) absent_label", "string(null) structure", "string(null) size_column").write.parquet(
        f"{folder}/attributes.parquet"
    )
    return SaleData(spark, str(folder))


def test_history_shuffles_eventful_sales_only(spark, tmp_path, monkeypatch):
    data, stored = _tables(spark, tmp_path), {}
    keep = feed_jobs.materialize
    monkeypatch.setattr(feed_jobs, "materialize", lambda df, name: stored.setdefault(name, keep(df, name)))
    history = feed_jobs.sale_history(spark, str(tmp_path)).collect()
    assert {r.order_no for r in stored["eventful_sales"].collect()} == {3, 4, 7, 8}
    assert len(history) == 202
    assert [r.sale_price for r in sorted(history) if r.order_no in (3, 4, 7, 8)] == [1003, 9, 1004, 1007, 70, 1008]
    assert sum(r.valid_to is None for r in history) == len({r.order_no for r in history}) == 200


def test_corrections_rewrite_corrected_sales_only(spark, tmp_path):
    data = _tables(spark, tmp_path)
    got = {r.order_no: (r.sale_price, r.n_corrections) for r in streams.stream_apply_corrections(spark, str(tmp_path), str(tmp_path / "state")).collect()}
    assert got == {k: (1000 + k, 0) for k in range(200)} | {3: (9, 0), 7: (70, 1)}
    assert [r.order_no for r in streams.BucketedTable(spark, str(tmp_path / "state/corrected_sales")).read().collect()] == [7]
    assert {r.order_no: (r.sale_price, r.n_corrections) for r in correction_jobs.corrected_sales(data)[0].collect()} == got
