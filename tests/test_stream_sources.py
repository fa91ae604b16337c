"""Streams over tables that are stored as folders of several files."""

import pytest

from hedonic.plans import quality_jobs as Q
from hedonic.sources import tables as T
from hedonic.streaming import jobs as SJ


@pytest.fixture(scope="module")
def parted(spark, sf_tiny, tmp_path_factory) -> str:
    """The smallest data folder with every table in a folder of three files."""
    folder = str(tmp_path_factory.mktemp("parted"))
    for name in (T.SALES, T.LISTINGS, T.CORRECTIONS, T.ATTRIBUTES, T.LEVELS):
        T.read_table(spark, sf_tiny, name).repartition(3).write.parquet(T.table_path(folder, name))
    return folder


def test_deliveries_in_several_files_are_ingested(spark, sf_tiny, parted):
    columns = ["order_no", "recorded_at", "sale_price", "garage_type"]
    want = Q.latest_sale_records(spark, sf_tiny).select(*columns).collect()
    assert sorted(SJ.stream_ingest_sales(spark, parted).select(*columns).collect(), key=str) == sorted(want, key=str)


def test_missing_values_in_several_files_are_counted(spark, sf_tiny, parted):
    got = {r.column_name: (r.n_rows, r.n_missing) for r in SJ.stream_null_profile(spark, parted).collect()}
    rows = T.read_table(spark, sf_tiny, T.SALES).count()
    want = {r.column_name: r.n_missing for r in Q.null_profile(spark, sf_tiny).collect()}
    assert got == {c: (rows, want.get(c, 0)) for c in got} and want.keys() <= got.keys()


def test_listings_in_several_files_are_priced(spark, sf_tiny, parted):
    listings = {r.listing_id for r in T.read_table(spark, sf_tiny, T.LISTINGS).select("listing_id").collect()}
    assert {r.listing_id for r in SJ.stream_score_listings(spark, parted).collect()} == listings
