"""Properties: results do not depend on partitioning or row order, cleaning
is idempotent on its own output, and selection scores rise step by step."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hedonic.operators.cleaning import clean_table
from hedonic.plans import selection_jobs as SJ
from hedonic.plans.context import SaleData


@pytest.fixture(scope="module")
def tiny(spark, sf_tiny):
    d = SaleData(spark, sf_tiny, reuse=False)
    cols = ["order_no", "recorded_at", "sale_price", "garage_type", "bsmt_qual", "total_bsmt_sf"]
    return d, sorted(d.clean.select(*cols).collect()), cols


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=1000))
def test_clean_table_ignores_partitioning_and_order(tiny, parts, seed):
    d, want, cols = tiny
    shuffled = d.sales.orderBy(F.rand(seed)).repartition(parts)
    got = sorted(clean_table(shuffled, d.roles).select(*cols).collect())
    assert got == want


def test_cleaning_its_own_output_changes_nothing(tiny):
    d, want, cols = tiny
    again = clean_table(d.clean, d.roles)
    assert sorted(again.select(*cols).collect()) == want


def test_selection_scores_rise(spark, sf_small):
    steps = SJ.forward_select(spark, sf_small).orderBy("step").collect()
    assert steps, "at least one attribute is selected"
    for a, b in zip(steps, steps[1:]):
        assert b.r2_before == pytest.approx(a.r2_after)
    for s in steps:
        assert s.r2_after - s.r2_before > 0.001
