"""Jobs compared with SQL statements of their results, run by DuckDB over
the same tables."""

import pytest

from hedonic.plans import cleaning_jobs as C
from hedonic.plans import column_jobs as CO
from hedonic.plans import feature_jobs as FJ
from hedonic.plans import profile_jobs as PJ
from hedonic.plans import profile_sql as PS
from hedonic.plans import quality_jobs as Q

from helpers import assert_rows_equal, duck

CASES = [
    (Q.latest_sale_records, Q.LATEST_SALE_RECORDS_SQL, ["order_no", "pid", "recorded_at", "sale_price", "garage_type", "total_bsmt_sf", "n_deliveries"]),
    (Q.late_sale_records, Q.LATE_SALE_RECORDS_SQL, None),
    (Q.audit_absent_is_null, Q.AUDIT_ABSENT_IS_NULL_SQL, None),
    (Q.audit_null_is_absent, Q.AUDIT_NULL_IS_ABSENT_SQL, None),
    (Q.structural_violations, Q.STRUCTURAL_VIOLATIONS_SQL, None),
    (Q.sum_identity_check, Q.SUM_IDENTITY_CHECK_SQL, None),
    (Q.sum_identity_violations, Q.SUM_IDENTITY_VIOLATIONS_SQL, None),
    (Q.table_shape, Q.TABLE_SHAPE_SQL, None),
    (C.exclude_value, C.EXCLUDE_VALUE_SQL, ["order_no", "recorded_at", "garage_yr_blt", "garage_area"]),
    (C.fill_constants, C.FILL_CONSTANTS_SQL, None),
    (C.fill_from_column, C.FILL_FROM_COLUMN_SQL, None),
    (C.patch_cells, C.PATCH_CELLS_SQL, None),
    (C.collapse_levels, C.COLLAPSE_LEVELS_SQL, None),
    (C.clean_table, C.CLEAN_TABLE_SQL, ["order_no", "recorded_at", "alley", "fireplace_qu", "garage_type", "bsmt_qual",
                                        "bsmt_full_bath", "total_bsmt_sf", "garage_yr_blt", "sale_price", "misc_feature"]),
    (C.null_profile_by_stage, C.NULL_PROFILE_BY_STAGE_SQL, None),
    (FJ.train_test_split, FJ.TRAIN_TEST_SPLIT_SQL, None),
    (FJ.fold_assignment, FJ.FOLD_ASSIGNMENT_SQL, None),
    (FJ.years_to_age, FJ.YEARS_TO_AGE_SQL, None),
    (FJ.log_label, FJ.LOG_LABEL_SQL, None),
    (FJ.index_levels, FJ.INDEX_LEVELS_SQL, None),
    (PJ.level_label_means, FJ.LEVEL_LABEL_MEANS_SQL, None),
    (PJ.level_frequencies, PS.LEVEL_FREQUENCIES_SQL, None),
    (PJ.quartiles, PS.QUARTILES_SQL, None),
    (PJ.subset_aggregates, PS.SUBSET_AGGREGATES_SQL, None),
    (PJ.feature_label_points, PS.FEATURE_LABEL_POINTS_SQL, None),
    (Q.null_profile, PS.NULL_PROFILE_SQL, None),
    (Q.validate_levels, PS.VALIDATE_LEVELS_SQL, None),
    (C.drop_incomplete, PS.DROP_INCOMPLETE_SQL, ["order_no", "recorded_at", "sale_price", "fence"]),
    (C.fill_categoricals, PS.FILL_CATEGORICALS_SQL, None),
    (CO.drop_columns, CO.DROP_COLUMNS_SQL, ["order_no", "ms_zoning", "alley", "sale_price", "recorded_at"]),
    (CO.keep_columns, CO.KEEP_COLUMNS_SQL, None),
    (CO.filter_compare, CO.FILTER_COMPARE_SQL, ["order_no", "total_bsmt_sf", "recorded_at"]),
    (CO.filter_missing, CO.FILTER_MISSING_SQL, ["order_no", "garage_type", "garage_area"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, columns, folder):
    sf_dir = f"{data_root}/{folder}"
    df = job(spark, sf_dir)
    con = duck(sf_dir)
    rel = con.sql(sql)
    names = columns or rel.columns
    want = con.sql(f"SELECT {', '.join(names)} FROM ({sql})").fetchall()
    got = df.select(*names).collect()
    assert_rows_equal(got, want)
