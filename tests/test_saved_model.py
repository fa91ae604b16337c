"""Pricing from a saved model, and streams that resume where they stopped."""

import pytest

from hedonic.operators.quality import null_profile
from hedonic.plans.context import SaleData
from hedonic.plans.feature_jobs import FINAL_PRODUCTS, SELECTED_ATTRIBUTES
from hedonic.plans.final_model import price_with_saved_model, saved_model, score_pending_sales
from hedonic.sources import tables as T
from hedonic.streaming import jobs as SJ


@pytest.fixture(scope="module")
def sales(spark, sf_tiny):
    return SaleData(spark, sf_tiny)


@pytest.fixture(scope="module")
def model_dir(sales):
    return saved_model(sales)


def test_listings_with_every_term_are_priced(spark, sales, model_dir):
    listings = sales.table(T.LISTINGS).toPandas()
    needed = [c for c in SELECTED_ATTRIBUTES if c in sales.roles.model("numeric")] + ["yr_sold"]
    complete = listings[needed].notna().all(axis=1)
    for _, coded in FINAL_PRODUCTS:
        complete &= listings[coded].isin(sales.dictionary[coded])
    priced = score_pending_sales(spark, sales.data_dir, model_dir).collect()
    assert sorted(r.listing_id for r in priced) == sorted(listings.listing_id[complete]) != []


def test_streamed_prices_resume(spark, sales, model_dir, tmp_path):
    want = sorted(score_pending_sales(spark, sales.data_dir, model_dir).collect())
    for _ in range(2):  # the second run starts from the kept progress
        assert sorted(SJ.stream_score_listings(spark, sales.data_dir, str(tmp_path), model_dir).collect()) == want


def test_streamed_null_profile_resumes(spark, sales, tmp_path):
    want = {r.column_name: r.n_missing for r in null_profile(sales.sales, only_missing=False).collect()}
    for _ in range(2):
        got = SJ.stream_null_profile(spark, sales.data_dir, str(tmp_path)).collect()
        assert {r.column_name: r.n_missing for r in got} == want


def test_every_listing_is_priced_or_marked(spark, sales, model_dir, tmp_path):
    rows = price_with_saved_model(spark, sales.data_dir, model_dir).collect()
    assert sorted(r.listing_id for r in rows) == sorted(r.listing_id for r in sales.table(T.LISTINGS).collect())
    priced = {r.listing_id: r.predicted_price for r in score_pending_sales(spark, sales.data_dir, model_dir).collect()}
    assert {r.listing_id: r.predicted_price for r in rows if r.scored} == priced
    assert all(r.predicted_price is None and r.predicted_log_price is None for r in rows if not r.scored)
    with pytest.raises(Exception):
        price_with_saved_model(spark, sales.data_dir, str(tmp_path / "none"))
