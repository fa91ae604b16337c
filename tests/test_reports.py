"""Reports over the sale tables against pandas, on the odd copy and on clean rows."""

import numpy as np
import pytest
from helpers import columns_entering

from hedonic.operators import cleaning as C
from hedonic.plans import cleaning_jobs, feature_jobs, model_jobs, profile_jobs, quality_jobs
from hedonic.plans.context import SaleData
from hedonic.sources import csv_io


def absent(column):
    return column.isna() | column.isin(["NA", ""])


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = SaleData(spark, f"{data_root}/odd", reuse=False)
    return d, d.current.toPandas()


@pytest.fixture(scope="module")
def clean(spark, sf_tiny):
    d = SaleData(spark, sf_tiny)
    rows = d.frame.toPandas()
    return d, rows[rows.split == "train"], rows[rows.split == "holdout"]


def test_excluded_sales_are_those_failing_an_audit(spark, odd):
    d, current = odd
    flagged = {r.order_no for r in quality_jobs.structural_violations(spark, d.data_dir).collect()}
    flagged |= {r.order_no for r in quality_jobs.sum_identity_violations(spark, d.data_dir).collect()}
    kept = [r.order_no for r in cleaning_jobs.exclude_keys(spark, d.data_dir).collect()]
    assert flagged and sorted(kept) == sorted(set(current.order_no) - flagged)
    by_list = C.exclude_keys(d.current, spark.createDataFrame([(k,) for k in [*flagged, *flagged]], "order_no bigint"))
    assert sorted(r.order_no for r in by_list.collect()) == sorted(kept)


def test_numeric_summary(spark, odd):
    d, current = odd
    got = {r.column_name: r for r in profile_jobs.numeric_summary(spark, d.data_dir).collect()}
    assert set(got) == {*d.roles.profile("numeric"), "sale_price"}
    for name, r in got.items():
        x = current[name].dropna().astype(float)
        assert (r.n_present, r.n_missing) == (len(x), len(current) - len(x))
        want = [x.mean(), x.std(), x.min(), *x.quantile([0.25, 0.5, 0.75]), x.max()]
        found = [r["mean"], r["std"], r.min_value, r.q1, r.median, r.q3, r.max_value]
        np.testing.assert_allclose([np.nan if v is None else v for v in found], want, rtol=1e-9)


def test_prices_of_each_neighborhood(spark, odd):
    d, current = odd
    level = current.neighborhood.mask(absent(current.neighborhood), "UNKNOWN")
    want = {k: (sorted(int(p) for p in g.dropna()), len(g)) for k, g in current.sale_price.groupby(level)}
    got = {r.level: (r.prices, r.n_rows) for r in profile_jobs.label_values_by_level(spark, d.data_dir).collect()}
    assert got == want


def test_screened_attributes(spark, odd):
    d, current = odd
    want = set()
    for name in d.roles.profile("numeric", "categorical"):
        x = current[name]
        present = x[~absent(x)]
        if name in d.roles.profile("numeric") and len(present) and np.ptp(np.quantile(present.astype(float), [0.25, 0.75])) == 0:
            want.add((name, "flat_quartiles"))
        if len(present) and present.value_counts().iloc[0] / len(x) >= 0.95:
            want.add((name, "dominant_level"))
        if 1 - len(present) / len(x) >= 0.5:
            want.add((name, "mostly_missing"))
    got = [(r.column_name, r.reason) for r in profile_jobs.screen_attributes(spark, d.data_dir).collect()]
    assert sorted(got) == sorted(want)


def test_screening_goes_through_the_records_once(spark, odd):
    screened = profile_jobs.screen_attributes(spark, odd[0].data_dir)
    screened.collect()
    final = screened._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Window [") == 1


def test_structural_fill_labels_only_missing_descriptors(spark, odd):
    d, _ = odd
    sales = d.sales.toPandas()
    got = cleaning_jobs.fill_structural(spark, d.data_dir).toPandas()
    assert len(got) == len(sales)
    for structure, (_, columns) in d.roles.structures().items():
        for c in columns:
            want = sales[c].mask(absent(sales[c]), {"garage": "No Garage", "basement": "No Basement"}[structure])
            assert sorted(zip(got.order_no, got[c])) == sorted(zip(sales.order_no, want))


def test_column_roles_follow_the_file(spark, odd):
    d, _ = odd
    roles = {r.column_name: r.model_role for r in d.attributes.collect()}
    known = ("dropped", "numeric", "label", "meta")
    want = [(i, c, roles.get(c) if roles.get(c) in known else "categorical") for i, c in enumerate(d.sales.columns, 1)]
    got = quality_jobs.column_roles(spark, d.data_dir).collect()
    assert sorted((r.position, r.column_name, r.role) for r in got) == want


def test_gram_matrix(spark, clean):
    d, train, holdout = clean
    names = ["one", *d.roles.model("numeric"), "sale_price"]
    got = {(r.split, r.term_i, r.term_j): r.value for r in feature_jobs.gram_matrix_by_split(spark, d.data_dir).collect()}
    assert len(got) == 2 * len(names) ** 2
    for split, rows in (("train", train), ("holdout", holdout)):
        z = rows.assign(one=1)[names].to_numpy(float)
        np.testing.assert_allclose([[got[split, a, b] for b in names] for a in names], z.T @ z, rtol=1e-9)


def test_one_hot_and_products_follow_the_level_index(spark, clean):
    d, train, holdout = clean
    index = {(r.column_name, r.level): r for r in d.level_index.collect()}
    rows = {r.order_no: r for part in (train, holdout) for r in part.itertuples()}
    code = lambda row, name: index[name, str(getattr(row, name))]
    slots = {(r.order_no, r.column_name): r.slot for r in feature_jobs.one_hot(spark, d.data_dir).collect()}
    want = {(k, c): code(r, c)["index"] for k, r in rows.items() for c in d.roles.model("categorical") if not code(r, c).is_baseline}
    assert slots == want
    categorical = set(d.roles.model("categorical"))
    value = lambda row, name: float(code(row, name)["index"] if name in categorical else getattr(row, name))
    terms = feature_jobs.SELECTED_ATTRIBUTES
    products = {(r.order_no, r["product"]): r.value for r in feature_jobs.pairwise_products(spark, d.data_dir).collect()}
    assert products == {
        (k, f"{a}*{b}"): value(r, a) * value(r, b) for k, r in rows.items() for i, a in enumerate(terms) for b in terms[i + 1 :]
    }


def test_products_are_formed_as_they_become_rows(spark, sf_tiny):
    columns = columns_entering(feature_jobs.pairwise_products(spark, sf_tiny), "Generate")
    assert len(columns) <= 1 + len(feature_jobs.SELECTED_ATTRIBUTES)


def test_intercept_only_scores_the_training_mean(spark, clean):
    d, train, holdout = clean
    r = model_jobs.fit_intercept_only(spark, d.data_dir).first()
    mean, y = train.sale_price.mean(), holdout.sale_price
    mse = ((y - mean) ** 2).mean()
    assert r.n_train == len(train)
    np.testing.assert_allclose([r.intercept, r.mse_holdout, r.r2_holdout], [mean, mse, 1 - mse / y.var(ddof=0)], rtol=1e-9)


def test_clean_table_is_stored_with_a_header(spark, clean, tmp_path):
    d, *_ = clean
    path = str(tmp_path / "clean")
    for _ in range(2):  # the second run replaces the first
        rows = cleaning_jobs.clean_table(spark, d.data_dir, path)
    stored = csv_io.read_csv(spark, path, csv_io.declared_schema(d.roles, rows.columns))
    assert sorted(stored.select("order_no", "sale_price", "alley").collect()) == sorted(rows.select("order_no", "sale_price", "alley").collect())
