"""Box-plot numbers against a NumPy brute force over the odd copy (nulls,
repeated rows, stray codes)."""

import numpy as np
import pytest

from hedonic.plans import profile_jobs as PJ
from hedonic.plans.context import SaleData


def _expected(x):
    q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
    lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return [q1, med, q3, min(x[x >= lf].min(), q1), max(x[x <= uf].max(), q3)], int(((x < lf) | (x > uf)).sum())


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = SaleData(spark, f"{data_root}/odd", reuse=False)
    return d, d.current.toPandas()


def test_box_stats_match_brute_force(spark, odd):
    d, pdf = odd
    got = {r.column_name: r for r in PJ.box_stats(spark, d.data_dir).collect()}
    for c in d.roles.profile("numeric") + ["sale_price"]:
        x = np.sort(pdf[c].dropna().astype(float).to_numpy())
        r = got[c]
        if len(x) == 0:
            assert r.q1 is None and r.n_outliers == 0
            continue
        want, n_out = _expected(x)
        np.testing.assert_allclose([r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker], want, rtol=1e-12)
        assert r.n_outliers == n_out


def test_box_stats_by_level_match_brute_force(spark, odd):
    d, pdf = odd
    got = {(r.column_name, r.level): r for r in PJ.box_stats_by_level(spark, d.data_dir).collect()}
    for c in ["neighborhood", "kitchen_qual", "alley", "misc_feature"]:
        level = pdf[c].where(~pdf[c].isin(["NA", ""]) & pdf[c].notna(), "UNKNOWN")
        for lv, grp in pdf.groupby(level):
            r = got[(c, lv)]
            assert r.n == len(grp)
            x = np.sort(grp["sale_price"].dropna().astype(float).to_numpy())
            if len(x) == 0:
                assert r.q1 is None
                continue
            want, n_out = _expected(x)
            np.testing.assert_allclose([r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker], want, rtol=1e-12)
            assert r.n_outliers == n_out


def test_outlier_rows_agree_with_counts(spark, odd):
    d, _ = odd
    rows = PJ.outlier_rows(spark, d.data_dir).groupBy("column_name").count().collect()
    counts = {r.column_name: r.n_outliers for r in PJ.box_stats(spark, d.data_dir).collect()}
    for r in rows:
        assert r["count"] == counts[r.column_name]
