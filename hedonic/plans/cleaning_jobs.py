"""Jobs that repair the sale records, rule by rule and as the full recipe.

Single rules run over every delivered row (repeats kept), as a data team
applies them while investigating; the recipe runs over the current
version of each sale.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import tokens_to_null
from hedonic.operators import cleaning as C
from hedonic.plans.context import SaleData, workspace
from hedonic.sources import csv_io


def exclude_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without the impossible garage year 2207; null years are kept."""
    sales = SaleData(spark, data_dir).sales
    return C.exclude_value(sales, "garage_yr_blt", C.IMPOSSIBLE_GARAGE_YEAR)


EXCLUDE_VALUE_SQL = """
SELECT order_no, recorded_at, garage_yr_blt, garage_area FROM home_sales
WHERE garage_yr_blt IS DISTINCT FROM 2207
"""


def exclude_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records without the sales flagged by the structure and sum audits."""
    d = SaleData(spark, data_dir)
    # A sale is one row here, so its key is flagged exactly when its own row fails an audit.
    fails = [~C.sum_identity_holds()]
    for size, descriptors in d.roles.structures().values():
        fails.append(F.coalesce(C.structure_violation(d.current, size, descriptors), F.lit(False)))
    return d.current.where(~reduce(lambda a, b: a | b, fails))


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alley, fence, fireplace and misc-feature absences labelled from their own column."""
    d = SaleData(spark, data_dir)
    labels = d.roles.absent_labels(structural=False)
    return C.fill_constants(d.sales, labels).select("order_no", "recorded_at", *labels)


FILL_CONSTANTS_SQL = """
SELECT order_no, recorded_at,
  CASE WHEN alley IS NULL OR alley IN ('NA', '') THEN 'No Alley' ELSE alley END AS alley,
  CASE WHEN fence IS NULL OR fence IN ('NA', '') THEN 'No Fence' ELSE fence END AS fence,
  CASE WHEN fireplace_qu IS NULL OR fireplace_qu IN ('NA', '') THEN 'No Fireplace' ELSE fireplace_qu END AS fireplace_qu,
  CASE WHEN misc_feature IS NULL OR misc_feature IN ('NA', '') THEN 'None' ELSE misc_feature END AS misc_feature
FROM home_sales
"""


def fill_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profiling categorical as text with UNKNOWN for missing."""
    d = SaleData(spark, data_dir)
    cols = d.roles.profile("categorical")
    return C.fill_categoricals(d.sales, cols).select("order_no", "recorded_at", *cols)


def fill_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """garage_year: the garage year, or the build year where it is missing."""
    sales = SaleData(spark, data_dir).sales
    return C.fill_from_column(sales, "garage_year", "garage_yr_blt", "year_built").select(
        "order_no", "recorded_at", F.col("garage_year").cast("int")
    )


FILL_FROM_COLUMN_SQL = """
SELECT order_no, recorded_at, CAST(coalesce(garage_yr_blt, year_built) AS INT) AS garage_year FROM home_sales
"""


def fill_structural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing garage / basement descriptors labelled No Garage / No Basement."""
    d = SaleData(spark, data_dir)
    cols = [c for _, (_, cs) in d.roles.structures().items() for c in cs]
    return C.fill_structural(d.sales, d.roles).select("order_no", "recorded_at", *cols)


def patch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing basement bath counts set to 0 where there is no basement."""
    sales = SaleData(spark, data_dir).sales
    return C.patch_zero_basement_baths(sales, flag="patched").select(
        "order_no", "recorded_at", "total_bsmt_sf", "bsmt_full_bath", "bsmt_half_bath", "patched"
    )


PATCH_CELLS_SQL = """
SELECT order_no, recorded_at, total_bsmt_sf,
  CASE WHEN total_bsmt_sf = 0 AND bsmt_full_bath IS NULL THEN 0 ELSE bsmt_full_bath END AS bsmt_full_bath,
  CASE WHEN total_bsmt_sf = 0 AND bsmt_half_bath IS NULL THEN 0 ELSE bsmt_half_bath END AS bsmt_half_bath,
  coalesce(total_bsmt_sf = 0 AND (bsmt_full_bath IS NULL OR bsmt_half_bath IS NULL), false) AS patched
FROM home_sales
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows with a value in every modelled column."""
    d = SaleData(spark, data_dir)
    return C.drop_incomplete(d.sales, d.roles.modelled)


def collapse_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine coded columns with rare levels grouped into a catch-all label."""
    sales = SaleData(spark, data_dir).sales
    out_cols = [out for _, (_, _, out) in C.COLLAPSE_RULES.items()]
    return C.collapse_levels(sales).select("order_no", "recorded_at", *out_cols)


COLLAPSE_LEVELS_SQL = """
SELECT order_no, recorded_at,
  CASE WHEN exterior_1st IN ('VinylSd', 'Wd Sdng', 'MetalSd', 'Plywood', 'HdBoard') THEN exterior_1st ELSE 'Other' END AS exterior_1st_grouped,
  CASE WHEN exterior_2nd IN ('VinylSd', 'Wd Sdng', 'MetalSd', 'Plywood', 'HdBoard') THEN exterior_2nd ELSE 'Other' END AS exterior_2nd_grouped,
  CASE WHEN electrical = 'SBrkr' THEN electrical ELSE 'Other' END AS electrical,
  CASE WHEN lot_shape = 'Reg' THEN lot_shape ELSE 'IR' END AS lot_shape,
  CASE WHEN ms_zoning IN ('RL', 'RM', 'FV') THEN ms_zoning ELSE 'Other' END AS ms_zoning,
  CASE WHEN paved_drive = 'Y' THEN paved_drive ELSE 'N/P' END AS paved_drive,
  CASE WHEN roof_style IN ('Gable', 'Hip') THEN roof_style ELSE 'Other' END AS roof_style,
  CASE WHEN sale_condition IN ('Normal', 'Partial', 'Abnorml') THEN sale_condition ELSE 'Other' END AS sale_condition,
  CASE WHEN sale_type = 'New' THEN sale_type ELSE 'Not New' END AS sale_type
FROM home_sales
"""


# The clean table as a DuckDB common table expression named clean_sales.
CLEAN_SALES_CTE = (Path(__file__).parent / "clean_sales_cte.sql").read_text()

CLEAN_TABLE_SQL = CLEAN_SALES_CTE + "SELECT * FROM clean_sales\n"


def clean_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The clean modelling table from the current records by the repair recipe.

    It is written as CSV with a header to ``path``, replacing the table there
    (by default to a new folder of the shared workspace)."""
    clean = SaleData(spark, data_dir).clean
    csv_io.write_csv(clean, path or workspace(spark, "clean_table"), header=True, mode="overwrite")
    return clean


def null_profile_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls per column after each step of the repair recipe, from one
    aggregation of the current records."""
    d = SaleData(spark, data_dir)
    return C.nulls_by_stage(tokens_to_null(d.current), C.repairs(d.roles))


def _stage_nulls_sql() -> str:
    stages = ["s0", "s1", "s2", "s3", "s4", "s5", "s6", "clean_sales"]
    profile = """SELECT {k} AS stage, column_name, (SELECT count(*) FROM {table}) AS n_rows, n_missing
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
"""
    return "UNION ALL\n".join(profile.format(k=k, table=table) for k, table in enumerate(stages))


NULL_PROFILE_BY_STAGE_SQL = CLEAN_SALES_CTE + _stage_nulls_sql()


def latest_tokens_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with NA and '' as null (stage 0 of the recipe)."""
    return tokens_to_null(SaleData(spark, data_dir).current)
