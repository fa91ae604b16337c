"""Feature jobs over the clean table: level dictionary, one-hot blocks,
feature vectors, ages, products, log label, split and folds, listing
encoding, and the moment matrices every least-squares fit needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import split_label
from hedonic.operators.cleaning import prepare_listings
from hedonic.operators.features import (
    design_frame,
    feature_array,
    index_levels as index_levels_of,
    join_level_index,
    log_label as add_log_label,
    one_hot_long,
    pairwise,
    product_name,
    with_ages,
)
from hedonic.operators.moments import moment_matrices
from hedonic.plans.cleaning_jobs import CLEAN_SALES_CTE
from hedonic.plans.context import SaleData, materialize
from hedonic.sources import tables as T

# The twenty attributes the attribute search selected, in selection order;
# their pairwise products are the candidates of the interaction search and
# they are the attribute terms of the final model.
SELECTED_ATTRIBUTES = [
    "overall_qual", "neighborhood", "gr_liv_area", "ms_subclass", "bsmt_full_bath",
    "exter_qual", "bsmt_exposure", "overall_cond", "garage_cars", "bsmt_qual",
    "fireplaces", "land_contour", "exterior_1st", "kitchen_qual", "garage_qual",
    "screen_porch", "year_built", "garage_cond", "condition_1", "bsmt_unf_sf",
]

# The two interaction terms of the final model: living area times the
# frequency index of land contour and of the first exterior.
FINAL_PRODUCTS = (("gr_liv_area", "land_contour"), ("gr_liv_area", "exterior_1st"))


def index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level dictionary of every modelled categorical over all clean rows."""
    return SaleData(spark, data_dir, reuse=False).level_index


# The modelled categorical columns of the clean table as text, in long form.
_CLEAN_LEVELS_SQL = (
    "UNPIVOT (SELECT sale_price, CAST(ms_subclass AS VARCHAR) AS ms_subclass, CAST(ms_zoning AS VARCHAR) AS ms_zoning, CAST(alley AS VARCHAR) AS alley, CAST(lot_shape AS VARCHAR) AS lot_shape, CAST(land_contour AS VARCHAR) AS land_contour, CAST(lot_config AS VARCHAR) AS lot_config, CAST(land_slope AS VARCHAR) AS land_slope, CAST(neighborhood AS VARCHAR) AS neighborhood, CAST(condition_1 AS VARCHAR) AS condition_1, CAST(bldg_type AS VARCHAR) AS bldg_type, CAST(house_style AS VARCHAR) AS house_style, CAST(roof_style AS VARCHAR) AS roof_style, CAST(exterior_1st AS VARCHAR) AS exterior_1st, CAST(exterior_2nd AS VARCHAR) AS exterior_2nd, CAST(mas_vnr_type AS VARCHAR) AS mas_vnr_type, CAST(exter_qual AS VARCHAR) AS exter_qual, CAST(exter_cond AS VARCHAR) AS exter_cond, CAST(foundation AS VARCHAR) AS foundation, CAST(bsmt_qual AS VARCHAR) AS bsmt_qual, CAST(bsmt_cond AS VARCHAR) AS bsmt_cond, CAST(bsmt_exposure AS VARCHAR) AS bsmt_exposure, CAST(bsmtfin_type_1 AS VARCHAR) AS bsmtfin_type_1, CAST(bsmtfin_type_2 AS VARCHAR) AS bsmtfin_type_2, CAST(heating_qc AS VARCHAR) AS heating_qc, CAST(central_air AS VARCHAR) AS central_air, CAST(electrical AS VARCHAR) AS electrical, CAST(kitchen_qual AS VARCHAR) AS kitchen_qual, CAST(functional AS VARCHAR) AS functional, CAST(fireplace_qu AS VARCHAR) AS fireplace_qu, CAST(garage_type AS VARCHAR) AS garage_type, CAST(garage_finish AS VARCHAR) AS garage_finish, CAST(garage_qual AS VARCHAR) AS garage_qual, CAST(garage_cond AS VARCHAR) AS garage_cond, CAST(paved_drive AS VARCHAR) AS paved_drive, CAST(fence AS VARCHAR) AS fence, CAST(misc_feature AS VARCHAR) AS misc_feature, CAST(mo_sold AS VARCHAR) AS mo_sold, CAST(yr_sold AS VARCHAR) AS yr_sold, CAST(sale_type AS VARCHAR) AS sale_type, CAST(sale_condition AS VARCHAR) AS sale_condition FROM clean_sales)\n"
    "ON ms_subclass, ms_zoning, alley, lot_shape, land_contour, lot_config, land_slope, neighborhood, condition_1, bldg_type, house_style, roof_style, exterior_1st, exterior_2nd, mas_vnr_type, exter_qual, exter_cond, foundation, bsmt_qual, bsmt_cond, bsmt_exposure, bsmtfin_type_1, bsmtfin_type_2, heating_qc, central_air, electrical, kitchen_qual, functional, fireplace_qu, garage_type, garage_finish, garage_qual, garage_cond, paved_drive, fence, misc_feature, mo_sold, yr_sold, sale_type, sale_condition\n"
    "INTO NAME column_name VALUE level"
)

INDEX_LEVELS_SQL = CLEAN_SALES_CTE + f"""
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1 AS INT) AS index, n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) = count(*) OVER (PARTITION BY column_name) AS is_baseline
FROM (SELECT column_name, level, CAST(count(*) AS BIGINT) AS n FROM ({_CLEAN_LEVELS_SQL}) GROUP BY 1, 2)
"""

LEVEL_LABEL_MEANS_SQL = CLEAN_SALES_CTE + f"""
SELECT column_name, level, n, mean_price, n / sum(n) OVER (PARTITION BY column_name) AS share
FROM (SELECT column_name, level, CAST(count(*) AS BIGINT) AS n, avg(sale_price) AS mean_price
      FROM ({_CLEAN_LEVELS_SQL}) GROUP BY 1, 2)
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set one-hot slots of every clean row, in long form."""
    d = SaleData(spark, data_dir)
    return one_hot_long(d.clean, materialize(d.level_index, "levels"), d.roles.model("categorical"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full feature vector of each clean sale: one-hot blocks then numerics."""
    d = SaleData(spark, data_dir)
    frame = with_ages(d.clean)
    return frame.select("order_no", feature_array(frame, d.design).alias("features"))


def encode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings encoded with the encoders fitted on the clean sales."""
    d = SaleData(spark, data_dir)
    listings = with_ages(prepare_listings(d.table(T.LISTINGS), d.roles))
    numeric = d.roles.model("numeric")
    complete = listings.where(~reduce(lambda a, b: a | b, [F.col(c).isNull() for c in numeric], F.lit(False)))
    return complete.select("listing_id", feature_array(complete, d.design).alias("features"))


def years_to_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and remodel years replaced by the years elapsed at sale."""
    d = SaleData(spark, data_dir, reuse=False)
    return with_ages(d.clean).select("order_no", "year_built", "year_remod_add")


def product_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Living area times the land-contour and first-exterior indexes."""
    d = SaleData(spark, data_dir)
    levels = materialize(index_levels_of(d.clean, [coded for _, coded in FINAL_PRODUCTS]), "levels")
    df = d.clean
    for _, coded in FINAL_PRODUCTS:
        df = join_level_index(df, levels, coded, f"_{coded}")
    products = [(F.col(a).cast("double") * F.col(f"_{b}")).alias(f"{a}_x_{b}") for a, b in FINAL_PRODUCTS]
    return df.select("order_no", *products)


def pairwise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 190 pairwise products of the selected attributes, in long form."""
    d = SaleData(spark, data_dir)
    frame = design_frame(with_ages(d.clean), d.design_for(SELECTED_ATTRIBUTES), keep=["order_no"])
    terms = F.array(*[F.col(f"t{i}").cast("double") for i in range(len(SELECTED_ATTRIBUTES))])
    # The pairs are one constant list, so a sale's 190 products needn't all be held before they become rows.
    place = SELECTED_ATTRIBUTES.index
    pairs = F.array(*[
        F.struct(F.lit(product_name(a, b)).alias("product"), F.lit(place(a)).alias("a"), F.lit(place(b)).alias("b"))
        for a, b in pairwise(SELECTED_ATTRIBUTES)
    ])
    return frame.select("order_no", terms.alias("terms"), F.inline(pairs)).select(
        "order_no", "product", (F.get("terms", F.col("a")) * F.get("terms", F.col("b"))).alias("value")
    )


def log_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of the sale price, null when the price is not above 0."""
    d = SaleData(spark, data_dir, reuse=False)
    return add_log_label(d.clean, d.roles.label).select("order_no", d.roles.label, "log_price")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or holdout by the stable hash of the sale key."""
    d = SaleData(spark, data_dir, reuse=False)
    return d.clean.select("order_no", split_label(F.col("order_no")).alias("split"))


SPLIT_SQL_EXPR = (
    "CASE WHEN ('0x' || substr(md5('961228:' || CAST(order_no AS VARCHAR)), 1, 8))::BIGINT % 10000 < 6600 "
    "THEN 'train' ELSE 'holdout' END"
)

TRAIN_TEST_SPLIT_SQL = CLEAN_SALES_CTE + f"SELECT order_no, {SPLIT_SQL_EXPR} AS split FROM clean_sales\n"

FOLD_ASSIGNMENT_SQL = CLEAN_SALES_CTE + f"""
SELECT order_no,
       CAST((('0x' || substr(md5('961228:fold:' || CAST(order_no AS VARCHAR)), 1, 8))::BIGINT % 10000) % 2 AS INT) AS fold
FROM clean_sales WHERE {SPLIT_SQL_EXPR} = 'train'
"""

YEARS_TO_AGE_SQL = CLEAN_SALES_CTE + """
SELECT order_no, CAST(yr_sold - year_built AS INT) AS year_built, CAST(yr_sold - year_remod_add AS INT) AS year_remod_add
FROM clean_sales
"""

LOG_LABEL_SQL = CLEAN_SALES_CTE + """
SELECT order_no, sale_price, CASE WHEN sale_price > 0 THEN ln(sale_price) END AS log_price FROM clean_sales
"""


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two cross-validation folds of the training rows, by a salted key hash."""
    d = SaleData(spark, data_dir, reuse=False)
    return d.training_folds().select("order_no", "fold")


def gram_matrix_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-product sums of 'one', the modelled numerics and the price per split."""
    d = SaleData(spark, data_dir)
    numeric = d.roles.model("numeric")
    design = d.design_for(numeric)
    moments = moment_matrices(d.frame, design, d.roles.label, "split")
    names = ["one", *numeric, d.roles.label]
    rows = []
    for split in ("train", "holdout"):
        if split not in moments:
            continue
        g = moments[split].gram
        for i, a in enumerate(names):
            for j, b in enumerate(names):
                rows.append((split, a, b, float(g[i, j])))
    return spark.createDataFrame(rows, "split string, term_i string, term_j string, value double")
