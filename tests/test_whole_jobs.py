"""Jobs made of several steps, against pandas or the single steps."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators import features, quality
from hedonic.plans import cleaning_jobs, column_jobs, correction_jobs, io_jobs, model_jobs, profile_jobs, selection_jobs
from hedonic.plans.context import SaleData
from hedonic.sources import csv_io


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _level(value):
    return "UNKNOWN" if value is None or value != value or value in ("NA", "") else str(value)


def test_price_quartiles_by_level_within_their_rank(spark, odd):
    d = SaleData(spark, odd)
    columns = d.roles.profile("categorical")
    rows = d.current.select("sale_price", *[F.col(c).cast("string") for c in columns]).toPandas()
    found = {(r.column_name, r.level): r for r in profile_jobs.approx_box_stats_by_level(spark, odd).collect()}
    levels = 0
    for c in columns:
        for level, part in rows.groupby(rows[c].map(_level)):
            levels += 1
            r, prices = found[c, level], np.sort(part.sale_price.dropna())
            assert r.n == len(part)
            for share, value in zip((0.25, 0.5, 0.75), (r.q1, r.median, r.q3)):
                if not len(prices):
                    assert value is None
                    continue
                ranks = np.searchsorted(prices, value, "left") + 1, np.searchsorted(prices, value, "right")
                reach = max(1, 0.001 * len(prices))
                assert value in prices and ranks[0] - reach <= share * len(prices) <= ranks[1] + reach
    assert levels == len(found)


def test_exploration_stacks_the_single_profiles(spark, odd):
    report = profile_jobs.explore_sales_profile(spark, odd).toPandas().set_index(["profile", "column_name", "level", "statistic"]).value
    assert report.index.is_unique
    sales = SaleData(spark, odd).current.toPandas()
    zoning = sales.ms_zoning.where(sales.ms_zoning.isin(["RL", "RM", "FV"]), "Other")
    for level, part in sales.groupby(zoning):
        assert report["levels", "ms_zoning", level, "n"] == len(part)
        assert report["label_by_level", "ms_zoning", level, "median"] == part.sale_price.median()
    assert report["numeric", "lot_area", "", "mean"] == pytest.approx(sales.lot_area.mean())


def test_schema_check_names_every_difference(spark, odd):
    d = SaleData(spark, odd)
    assert {r.status for r in quality.schema_check(d.sales.schema, d.attributes).collect()} == {"ok"}
    changed = d.sales.drop("alley").withColumn("lot_area", F.col("lot_area").cast("string")).withColumn("Pid", F.lit(1))
    status = {r.column_name: r.status for r in quality.schema_check(changed.schema, d.attributes).collect() if r.status != "ok"}
    # Spark takes Pid for pid and replaces it; the check compares names exactly.
    assert status == {"alley": "missing", "lot_area": "type_mismatch", "Pid": "extra", "pid": "missing"}


def test_clean_table_of_corrected_sales(spark, sf_tiny, tmp_path):
    """Without corrections it is the clean table; with them, the recipe of the corrected cells."""
    d = SaleData(spark, sf_tiny)
    for name in ("home_sales", "attributes"):
        d.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    d.table("sale_corrections").limit(0).write.parquet(f"{tmp_path}/sale_corrections.parquet")
    same = correction_jobs.clean_corrected_table(spark, str(tmp_path))
    assert same.count() == d.clean.count() and same.exceptAll(d.clean).isEmpty()

    corrected = correction_jobs.apply_sale_corrections(spark, sf_tiny).select(d.sales.columns)
    corrected.write.mode("overwrite").parquet(f"{tmp_path}/home_sales.parquet")
    want = cleaning_jobs.clean_table(spark, str(tmp_path))
    got = correction_jobs.clean_corrected_table(spark, sf_tiny)
    assert got.count() == want.count() and got.select(want.columns).exceptAll(want).isEmpty()


def _slots_of(d: SaleData, term: str) -> tuple[int, int]:
    train = d.frame.where("split = 'train'")
    dictionary = features.fit_level_dictionary(train, d.roles.model("categorical"))
    return features.build_design(d.roles, dictionary).offsets()[term]


def test_encoders_know_the_levels_of_training_only(spark, sf_tiny):
    d = SaleData(spark, sf_tiny)
    rows = d.frame.select("order_no", "split", "neighborhood").toPandas()
    counts = rows[rows.split == "train"].neighborhood.value_counts()
    levels = sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]
    start, width = _slots_of(d, "neighborhood")
    assert width == len(levels)
    coded = {r.order_no: r.features for r in column_jobs.encode_pipeline(spark, sf_tiny).collect()}
    assert len(coded) == len(rows)
    for r in rows.itertuples():
        assert list(coded[r.order_no][start : start + width]) == [float(r.neighborhood == v) for v in levels]


def test_penalised_run_is_stored_and_recorded_once(spark, sf_tiny, tmp_path):
    root = str(tmp_path)
    row = io_jobs.lasso_full_features(spark, sf_tiny, run="a", reg_param=1.3, root=root).first()
    lasso = model_jobs.fit_lasso(spark, sf_tiny).first()
    assert (row.run, row.reg_param, row.elastic_net_param) == ("a", 1.3, 1.0)
    assert [row[c] for c in lasso.asDict()] == pytest.approx(list(lasso), rel=1e-6)
    table = csv_io.read_csv(spark, f"{root}/runs/a", io_jobs.RUN_SCHEMA, header=False, empty_is_null=False)
    assert table.count() == model_jobs.coefficient_table(spark, sf_tiny).count()
    with pytest.raises(Exception):
        io_jobs.lasso_full_features(spark, sf_tiny, run="a", root=root)


def test_coefficients_of_the_selected_terms(spark, sf_tiny):
    terms = [r.term for r in selection_jobs.forward_select(spark, sf_tiny).collect()]
    rows = selection_jobs.selected_coefficients(spark, sf_tiny).collect()
    assert {r.variable for r in rows} - {"(intercept)"} <= set(terms)
    assert rows[0].variable == "(intercept)" and all(math.isfinite(r.coefficient) for r in rows)
