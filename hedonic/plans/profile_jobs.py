"""Profiling jobs over the current sale records (and the clean table where
stated): level counts, quartiles, box-plot numbers, outliers, scatter
points, screening flags, approximate sketches, group means and
correlations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import nan_to_null, safe_ln
from hedonic.operators import profiling as P
from hedonic.operators.cleaning import collapse_levels
from hedonic.operators.features import with_ages
from hedonic.plans.context import SaleData


def _numeric_profile_columns(d: SaleData) -> list[str]:
    return d.roles.profile("numeric") + [d.roles.label]


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per level of every categorical, missing as UNKNOWN."""
    d = SaleData(spark, data_dir)
    return P.level_frequencies(d.current, d.roles.profile("categorical"))


def label_values_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted sale prices of each neighborhood."""
    d = SaleData(spark, data_dir)
    return P.label_values_by_level(d.current, "neighborhood", d.roles.label)


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of each numeric column and the price."""
    d = SaleData(spark, data_dir)
    return P.quartiles(P.numeric_long(d.current, _numeric_profile_columns(d)))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean, deviation, extremes and quartiles per numeric column."""
    d = SaleData(spark, data_dir)
    return P.numeric_summary(P.numeric_long(d.current, _numeric_profile_columns(d)))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of each numeric column and the price."""
    d = SaleData(spark, data_dir)
    return P.box_stats(P.numeric_long(d.current, _numeric_profile_columns(d))).drop("n")


def box_stats_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the price within each level of every categorical."""
    d = SaleData(spark, data_dir)
    long = P.level_long(d.current, d.roles.profile("categorical"), extra=(F.col(d.roles.label).cast("double").alias("value"),))
    return P.box_stats(long, keys=("column_name", "level")).select(
        "column_name", "level", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond their column's box-plot fences."""
    d = SaleData(spark, data_dir)
    return P.outlier_rows(P.numeric_long(d.current, _numeric_profile_columns(d), ids=("order_no",)))


def feature_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (value, price) points per numeric column with counts."""
    d = SaleData(spark, data_dir)
    return P.feature_label_points(d.current, d.roles.profile("numeric"), d.roles.label)


def screen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat, dominated or mostly missing columns."""
    d = SaleData(spark, data_dir)
    return P.screen_attributes(d.current, d.roles.profile("numeric"), d.roles.profile("categorical"))


def subset_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing count, sum and max of each numeric over sales with no basement."""
    d = SaleData(spark, data_dir)
    flagged = d.current.withColumn("_in", F.coalesce(F.col("total_bsmt_sf") == 0, F.lit(False)))
    long = P.numeric_long(flagged, _numeric_profile_columns(d), ids=("_in",))
    v = F.when(F.col("_in"), F.col("value"))
    return long.groupBy("column_name").agg(
        F.count(v).cast("long").alias("n_present"),
        F.coalesce(F.sum(v.cast("long")), F.lit(0)).cast("long").alias("total"),
        F.max(v).cast("long").alias("max_value"),
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles within a 0.01% rank error, with exact present counts."""
    d = SaleData(spark, data_dir)
    long = P.numeric_long(d.current, _numeric_profile_columns(d))
    return long.groupBy("column_name").agg(
        F.count("value").cast("long").alias("n_present"),
        F.percentile_approx("value", P.QUARTILES, 10000).alias("_q"),
    ).select(
        "column_name",
        "n_present",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_box_stats_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles per categorical level within a 0.01% rank error."""
    d = SaleData(spark, data_dir)
    long = P.level_long(d.current, d.roles.profile("categorical"), extra=(F.col(d.roles.label).cast("double").alias("value"),))
    return long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("value", P.QUARTILES, 10000).alias("_q"),
    ).select(
        "column_name", "level", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def approx_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct present values of each categorical over all deliveries."""
    d = SaleData(spark, data_dir)
    return P.approx_level_cardinality(d.sales, d.roles.profile("categorical"))


def level_label_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean price and share per level of every modelled categorical, clean rows."""
    d = SaleData(spark, data_dir, reuse=False)
    return P.level_label_means(d.clean, d.roles.model("categorical"), d.roles.label)


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over the rows that have both values; null when one of them doesn't vary."""
    both = x.isNotNull() & y.isNotNull()
    spread = F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y))
    return F.try_divide(F.covar_pop(x, y), spread)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each modelled numeric with the price and its log, null where either is constant."""
    d = SaleData(spark, data_dir, reuse=False)
    label = d.roles.label
    rows = with_ages(d.clean).where(F.col(label) > 0)
    cols = d.roles.model("numeric")
    y = F.col(label).cast("double")
    ly = safe_ln(F.col(label))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [_correlation(x, y).alias(f"{i}__p"), _correlation(x, ly).alias(f"{i}__l"), F.count(x).alias(f"{i}__n")]
    wide = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{i}__n").cast("long").alias("n"),
            nan_to_null(F.col(f"{i}__p")).alias("corr_price"),
            nan_to_null(F.col(f"{i}__l")).alias("corr_log_price"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def explore_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration job end to end, as one long report.

    Roles come from the spec; nine coded columns are collapsed; then level
    counts of every categorical (collapsed where a rule applies), the
    numeric summary, and price box-plot numbers per level are stacked as
    (profile, column_name, level, statistic, value).
    """
    d = SaleData(spark, data_dir)
    collapsed = collapse_levels(d.current)
    categorical = d.roles.profile("categorical") + ["exterior_1st_grouped", "exterior_2nd_grouped"]
    levels = P.level_frequencies(collapsed, categorical).select(
        F.lit("levels").alias("profile"), "column_name", "level", F.lit("n").alias("statistic"), F.col("n").cast("double").alias("value")
    )
    summary = P.numeric_summary(P.numeric_long(collapsed, _numeric_profile_columns(d)))
    stat_names = ["n_present", "n_missing", "mean", "std", "min_value", "q1", "median", "q3", "max_value"]
    numeric = summary.select(
        F.lit("numeric").alias("profile"),
        "column_name",
        F.lit("").alias("level"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stat_names])).alias("_s"),
    ).select("profile", "column_name", "level", "_s.*")
    long = P.level_long(collapsed, categorical, extra=(F.col(d.roles.label).cast("double").alias("value"),))
    box = P.box_stats(long, keys=("column_name", "level"))
    box_names = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]
    boxes = box.select(
        F.lit("label_by_level").alias("profile"),
        "column_name",
        "level",
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in box_names])).alias("_s"),
    ).select("profile", "column_name", "level", "_s.*")
    return reduce(DataFrame.unionByName, [levels, numeric, boxes])
