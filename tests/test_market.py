"""Comparable sales, delivery changes and listing drift against plain loops over the rows."""

import os

import pandas as pd
import pytest

from hedonic.plans import market_jobs as MK
from hedonic.plans.context import SaleData
from hedonic.sources import tables as T


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, data_root, request):
    return SaleData(spark, os.path.join(data_root, request.param))


def _text(v):
    return None if v is None or v in ("NA", "") else str(v)


def test_comparable_sales_match_a_search_of_all_sales(spark, data):
    columns = ["neighborhood", "overall_qual", "yr_sold", "mo_sold", "gr_liv_area"]
    sales = [r for r in data.current.select("order_no", "sale_price", *columns).collect() if (r.sale_price or 0) > 0]
    want = []
    for li in data.table(T.LISTINGS).select("listing_id", *columns).collect():
        near = [
            (abs(s.gr_liv_area - li.gr_liv_area), s.order_no, s.gr_liv_area - li.gr_liv_area, s.sale_price)
            for s in sales
            if None not in (s.gr_liv_area, li.gr_liv_area, s.overall_qual)
            and s.neighborhood.strip().lower() == li.neighborhood.strip().lower()
            and s.overall_qual == li.overall_qual
            and (s.yr_sold, s.mo_sold) < (li.yr_sold, li.mo_sold)
        ]
        want += [(li.listing_id, i + 1, *n[1:]) for i, n in enumerate(sorted(near)[:5])]
    assert sorted(map(tuple, MK.comparable_sales(spark, data.data_dir).collect())) == sorted(want) != []


def test_comparable_sales_break_ties_by_number(spark):
    schema = "order_no long, neighborhood string, overall_qual int, yr_sold int, mo_sold int, gr_liv_area int, sale_price long"
    sales = [(n, " Elm ", 5, 2020, 1, 100 + (10 if n % 2 else -10), n) for n in range(1, 15)]
    sales += [(0, "elm", 5, 2020, 2, 100, 7)]  # sold in the listing's own month
    listings = spark.createDataFrame([(1, "elm", 5, 2020, 2, 100), (2, "elm", 5, 2020, 2, 100), (3, "elm", 5, 2020, 1, 100)],
                                     "listing_id long, neighborhood string, overall_qual int, yr_sold int, mo_sold int, gr_liv_area int")
    got = MK.comparable(spark.createDataFrame(sales, schema), listings).collect()
    assert sorted((r.listing_id, r["rank"], r.order_no) for r in got) == [(i, n, n) for i in (1, 2) for n in range(1, 6)]


def test_changes_lead_from_first_to_latest_delivery(spark, data):
    rows = sorted(data.sales.collect(), key=lambda r: (r.order_no, r.recorded_at))
    state, want = {}, []
    for r in rows:
        old = state.get(r.order_no)
        new = {c: _text(v) for c, v in r.asDict().items() if c not in ("order_no", "recorded_at")}
        if old is not None:
            want += [(r.order_no, r.recorded_at, c, old[c], new[c]) for c in new if old[c] != new[c]]
        state[r.order_no] = new
    got = MK.delivery_changes(spark, data.data_dir).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want)) != []


def test_drift_matches_shares_of_values(spark, data):
    sales, listings = data.current.toPandas(), data.table(T.LISTINGS).toPandas()
    got = {r.column_name: r for r in MK.listing_drift(spark, data.data_dir).collect()}
    assert set(got) == set(data.roles.model("numeric", "categorical"))
    for c, r in got.items():
        a, b = (df[c].mask(df[c].isin(["NA", ""])) for df in (sales, listings))
        assert r.missing_share_sales == pytest.approx(a.isna().mean())
        assert r.missing_share_listings == pytest.approx(b.isna().mean())
        if r.role == "numeric":
            values = pd.concat([a, b]).dropna().unique()
            want = max(abs((a.dropna() <= v).mean() - (b.dropna() <= v).mean()) for v in values)
            assert r.n_new_levels is None
        else:
            shares = [s.astype(object).where(s.notna(), '(missing)').value_counts(normalize=True) for s in (a, b)]
            want = shares[0].sub(shares[1], fill_value=0).abs().sum() / 2
            assert r.n_new_levels == len(set(b.dropna()) - set(a.dropna()))
        assert r.distance == pytest.approx(want, abs=1e-12)
