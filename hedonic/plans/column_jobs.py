"""Jobs that select columns and rows by name, and the encoder pipeline fitted
on one table and applied to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import columns as Co
from hedonic.operators.features import build_design, feature_array, fit_level_dictionary
from hedonic.plans.cleaning_jobs import CLEAN_SALES_CTE
from hedonic.plans.context import SaleData
from hedonic.plans.feature_jobs import SELECTED_ATTRIBUTES
from hedonic.plans.quality_jobs import CURRENT_SALES_SQL


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records without the columns whose modelling role is 'dropped',
    keeping the sale key."""
    d = SaleData(spark, data_dir)
    return Co.drop_columns(d.current, [c for c in d.roles.model("dropped") if c != "order_no"])


DROP_COLUMNS_SQL = (
    "WITH " + CURRENT_SALES_SQL
    + "SELECT * EXCLUDE (pid, lot_frontage, street, utilities, condition_2, roof_matl, heating, garage_yr_blt, pool_qc)"
    + " FROM current_sales\n"
)


def keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table cut to the key, the selected attributes and the price."""
    d = SaleData(spark, data_dir, reuse=False)
    return Co.keep_columns(d.clean, ["order_no", *SELECTED_ATTRIBUTES], label=d.roles.label)


KEEP_COLUMNS_SQL = CLEAN_SALES_CTE + f"SELECT order_no, {', '.join(SELECTED_ATTRIBUTES)}, sale_price FROM clean_sales\n"


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales that have a basement (total basement area above 0)."""
    d = SaleData(spark, data_dir)
    return Co.filter_compare(d.current, "total_bsmt_sf", ">", 0)


FILTER_COMPARE_SQL = "WITH " + CURRENT_SALES_SQL + "SELECT * FROM current_sales WHERE total_bsmt_sf > 0\n"


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales whose garage type is missing (null, NA or '')."""
    d = SaleData(spark, data_dir)
    return Co.filter_missing(d.current, "garage_type")


FILTER_MISSING_SQL = (
    "WITH " + CURRENT_SALES_SQL + "SELECT * FROM current_sales WHERE garage_type IS NULL OR garage_type IN ('NA', '')\n"
)


def encode_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoders fitted on the training rows only, applied to every clean row:
    a level never seen in training gives an all-zero block.  The feature
    layout is that of the full design with the training dictionary."""
    d = SaleData(spark, data_dir)
    train = d.frame.where(F.col("split") == "train")
    columns = d.roles.model("categorical")
    design = build_design(d.roles, fit_level_dictionary(train, columns))
    frame = d.frame
    return frame.select("order_no", "split", feature_array(frame, design).alias("features"))
