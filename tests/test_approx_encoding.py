"""Laws of the approximate profiles and of the listing encoder."""

import numpy as np
from pyspark.sql import functions as F

from hedonic.operators.cleaning import prepare_listings
from hedonic.operators.features import feature_array, with_ages
from hedonic.plans import profile_jobs as PJ
from hedonic.plans.context import SaleData


def test_approx_quartiles_within_rank_error(spark, data_root):
    d = SaleData(spark, f"{data_root}/odd", reuse=False)
    pdf = d.current.toPandas()
    for r in PJ.approx_quartiles(spark, d.data_dir).collect():
        x = np.sort(pdf[r.column_name].dropna().astype(float).to_numpy())
        assert r.n_present == len(x)
        if len(x) == 0:
            assert r.q1 is None
            continue
        assert r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in x
            ranks = np.flatnonzero(x == v) + 1
            assert np.min(np.abs(ranks - p * len(x))) <= max(1, 0.001 * len(x))


def test_approx_cardinality_exact_when_small(spark, data_root):
    d = SaleData(spark, f"{data_root}/odd", reuse=False)
    pdf = d.sales.toPandas()
    for r in PJ.approx_level_cardinality(spark, d.data_dir).collect():
        s = pdf[r.column_name].dropna().astype(str)
        exact = s[~s.isin(["NA", ""])].nunique()
        if exact <= 100:
            assert r.approx_distinct == exact
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_listing_encoder_equals_features_on_clean_rows(spark, sf_tiny):
    d = SaleData(spark, sf_tiny)
    clean = d.clean
    as_listings = with_ages(prepare_listings(clean, d.roles))
    a = with_ages(clean).select("order_no", feature_array(with_ages(clean), d.design).alias("f"))
    b = as_listings.select("order_no", feature_array(as_listings, d.design).alias("g"))
    joined = a.join(b, "order_no").where(F.col("f") != F.col("g"))
    assert joined.count() == 0
    width = a.select(F.size("f")).distinct().collect()
    assert [r[0] for r in width] == [d.design.width]
