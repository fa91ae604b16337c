"""Feed report, level repairs, record history and market report against plain loops over the rows."""

import datetime as dt
import os
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators import records as R
from hedonic.operators.profiling import spread_quantiles
from hedonic.plans import feed_jobs as FJ
from hedonic.plans import market_jobs as MK
from hedonic.plans.context import SaleData
from hedonic.sources import tables as T


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, data_root, request):
    return SaleData(spark, os.path.join(data_root, request.param))


def _missing(v):
    return v is None or v in ("NA", "")


def test_feed_report_counts_deliveries(spark, data):
    roles = {r.column_name: r for r in data.attributes.collect()}
    needed = [c for c, r in roles.items() if r.model_role in ("numeric", "categorical", "label") and r.absent_label is None]
    micros = F.unix_micros("recorded_at").alias("at")
    deliveries, copies = {}, defaultdict(int)
    for r in data.sales.select("*", micros).collect():
        deliveries[r.order_no, r["at"]] = r
        copies[r.order_no, r["at"]] += 1
    first = {}
    for order, at in deliveries:
        first[order] = min(at, first.get(order, at))
    want = defaultdict(lambda: [0] * 8)
    for (order, at), r in deliveries.items():
        arrived = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=at)
        delay = (arrived - dt.datetime(r.yr_sold, r.mo_sold, 1)).days if 1 <= r.mo_sold <= 12 else 0
        built_late = r.year_built is not None and r.year_built > r.yr_sold + 1
        rejected = r.sale_price is None or r.sale_price <= 0 or not 1 <= r.mo_sold <= 12 or built_late
        new = first[order] == at
        n = copies[order, at]
        found = [n, n - 1, new, not new, rejected, delay > 92, delay < 0, any(_missing(r[c]) for c in needed)]
        month = arrived.date().replace(day=1)
        want[month] = [a + int(b) for a, b in zip(want[month], found)]
    columns = ["month", "n_rows", "n_copies", "n_new", "n_resent", "n_rejected", "n_late", "n_early", "n_incomplete"]
    got = FJ.feed_report(spark, data.data_dir).select(columns).collect()
    assert sorted(map(tuple, got)) == sorted((m, *v) for m, v in want.items())


def test_repairs_applied_as_corrections_leave_nothing_to_repair(spark, data, tmp_path):
    path = str(tmp_path / "repairs")
    repairs = FJ.repair_levels(spark, data.data_dir, path).collect()
    levels = data.table(T.LEVELS).select("column_name", "level")
    known = {(r.column_name, r.level) for r in levels.collect()}
    assert repairs
    for r in repairs:
        assert (r.column_name, r.old_value) not in known and (r.column_name, r.new_value) in known
        assert r.old_value.strip().lower() == r.new_value.lower()
    feed = data.table(T.CORRECTIONS)
    feed = feed.unionByName(spark.read.parquet(path).select(feed.columns))
    corrected, _ = R.correct_sales(data.sales, feed, data.attributes, data.roles)
    assert FJ.misspelt_levels(corrected, data.table(T.LEVELS)).count() == 0
    cells = {(r.order_no, r.column_name): r.new_value for r in repairs}
    some = corrected.where(F.col("order_no").isin([order for order, _ in cells])).collect()
    assert all(r[c] == cells[r.order_no, c] for r in some for order, c in cells if order == r.order_no)


def test_history_replays_every_moment(spark, data):
    history = FJ.sale_history(spark, data.data_dir)
    columns = ["sale_price", "garage_type", "total_bsmt_sf", "kitchen_qual"]
    versions = defaultdict(list)
    for r in history.orderBy("valid_from").collect():
        versions[r.order_no].append(r)
    corrected, _ = R.correct_sales(data.sales, data.table(T.CORRECTIONS), data.attributes, data.roles)
    shared = [c for c in history.columns if c not in ("order_no", "valid_from", "valid_to")]
    for r in corrected.collect():
        assert [versions[r.order_no][-1][c] for c in shared] == [r[c] for c in shared]
    valid = R.classify_corrections(data.table(T.CORRECTIONS), data.current.select("order_no"), data.attributes).where("reason is null")
    fixes, deliveries = defaultdict(list), defaultdict(dict)
    for r in valid.collect():
        fixes[r.order_no].append(r)
    for r in data.sales.collect():
        deliveries[r.order_no][r.recorded_at] = r
    assert versions.keys() == deliveries.keys()
    for order, found in versions.items():
        assert found[-1].valid_to is None and found[0].valid_from == min(deliveries[order])
        for a, b in zip(found, found[1:]):
            assert a.valid_to == b.valid_from and [a[c] for c in shared] != [b[c] for c in shared]
        for t in [*deliveries[order], *(f.corrected_at for f in fixes[order])]:
            if t < found[0].valid_from:
                continue
            record = deliveries[order][max(at for at in deliveries[order] if at <= t)].asDict()
            for f in sorted(fixes[order], key=lambda f: (f.corrected_at, f.correction_id)):
                if f.corrected_at <= t and f.target in columns:
                    record[f.target] = int(f.value) if f.value and f.value_type != "string" else f.value
            now = next(v for v in reversed(found) if v.valid_from <= t)
            assert [now[c] for c in columns] == [record[c] for c in columns]


def test_market_report_matches_medians_of_the_rows(spark, data):
    sales, listings = defaultdict(list), defaultdict(int)

    def quarters(r):
        name = "UNKNOWN" if _missing(r.neighborhood) else r.neighborhood.strip().lower()
        return [(n, r.yr_sold, (r.mo_sold + 2) // 3) for n in (name, "ALL")] if 1 <= r.mo_sold <= 12 else []

    for r in data.current.collect():
        for key in quarters(r) if (r.sale_price or 0) > 0 else []:
            sales[key].append((r.sale_price, r.sale_price / r.gr_liv_area if (r.gr_liv_area or 0) > 0 else None))
    for r in data.table(T.LISTINGS).collect():
        for key in quarters(r):
            listings[key] += 1
    middle = lambda values: median(values) if values else None
    got = {tuple(r)[:3]: r for r in MK.market_report(spark, data.data_dir).collect()}
    assert got.keys() == sales.keys() | listings.keys()
    for key, r in got.items():
        prices, before = [p for p, _ in sales.get(key, [])], [p for p, _ in sales.get((key[0], key[1] - 1, key[2]), [])]
        assert (r.n_sales, r.n_listings, r.median_price) == (len(prices), listings.get(key, 0), middle(prices))
        assert r.median_price_per_sf == pytest.approx(middle([a for _, a in sales.get(key, []) if a is not None]))
        assert r.yearly_change == (pytest.approx(median(prices) / median(before) - 1) if prices and before else None)


def test_spread_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(6)
    groups = {"few": [3.0], "two": [1.0, 2.0], "ties": [5.0] * 900 + [7.0] * 100, "many": rng.lognormal(size=60_000).tolist(), "none": []}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None)]
    fractions = [0.0, 0.25, 0.5, 0.9999, 1.0]
    found = spread_quantiles(spark.createDataFrame(rows, "g string, value double").repartition(5), ["g"], fractions, accuracy=200)
    got = {r.g: r.quantiles for r in found.collect()}
    assert got.keys() == groups.keys() - {"none"}
    for g, q in got.items():
        assert q == pytest.approx(np.quantile(groups[g], fractions).tolist(), rel=1e-12)
    alone = spark.createDataFrame([(v,) for v in groups["many"]], "value double")
    assert spread_quantiles(alone, [], [0.3]).first().quantiles == pytest.approx([np.quantile(groups["many"], 0.3)], rel=1e-12)
    assert [r for r in spread_quantiles(alone.limit(0), [], [0.3]).collect() if r.quantiles] == []
