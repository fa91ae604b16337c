"""Profiles of numeric and categorical columns.

Wide tables are unpivoted into a long ``(column_name, value)`` stream so
one grouped aggregation covers every column: the number of scans does not
grow with the number of columns, and the final merge runs one task per
column instead of one task for all.

Exact quartiles first count rows per (group, value) with a map-side
combine and then run ``percentile`` weighted by those counts: the work and
memory of a group are bounded by its number of distinct values, not by its
row count, so a hot level (one neighborhood holding a third of the rows)
costs no more than a small one.  ``approx_*`` variants use
``percentile_approx`` / HyperLogLog for unbounded value domains.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import level_text, missing, nan_to_null

QUARTILES = [0.25, 0.5, 0.75]
WHISKER_RANGE = 1.5


def numeric_long(df: DataFrame, columns: list[str], ids: tuple[str, ...] = ()) -> DataFrame:
    """(ids..., column_name, value double), one row per input row and column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ]
    return df.select(*ids, F.explode(F.array(*structs)).alias("_v")).select(*ids, "_v.*")


def level_long(df: DataFrame, columns: list[str], extra: tuple[Column, ...] = (), unknown: str | None = "UNKNOWN") -> DataFrame:
    """(extra..., column_name, level text), missing as ``unknown``."""
    structs = [F.struct(F.lit(c).alias("column_name"), level_text(df, c, unknown).alias("level")) for c in columns]
    return df.select(*extra, F.explode(F.array(*structs)).alias("_v")).select(
        *[e for e in df.select(*extra).columns], "_v.*"
    )


def level_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, level, n): rows per present level of each column.

    Tasks count whole Arrow columns, so a row isn't turned into one row per column."""

    def count(batches):
        for batch in batches:
            counted = [column.drop_null().value_counts() for column in batch.columns]
            names = pa.array([c for c, found in zip(columns, counted) for _ in range(len(found))], pa.string())
            levels, n = (pa.concat_arrays([found.field(k) for found in counted]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([names, levels, n], ["column_name", "level", "n"])

    texts = df.select(*[level_text(df, c, None).alias(c) for c in columns])
    partial = texts.mapInArrow(count, "column_name string, level string, n bigint")
    return partial.groupBy("column_name", "level").agg(F.sum("n").alias("n"))


def _quartile_cols(value: str = "value", exact: bool = True, accuracy: int = 10000):
    if exact:
        q = F.percentile(F.col(value), QUARTILES)
    else:
        q = F.percentile_approx(F.col(value), QUARTILES, accuracy)
    return q


def value_counts(long: DataFrame, keys=("column_name",)) -> DataFrame:
    """(keys..., value, n): rows per distinct value of each group, nulls
    kept as their own row.  A hash aggregate with a map-side combine, so a
    hot group leaves each task as one row per distinct value."""
    return long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))


def quartiles(long: DataFrame, keys=("column_name",), exact: bool = True, counted: bool = False) -> DataFrame:
    """q1, median, q3 per group; linear interpolation when exact.

    The exact path weights each distinct value by its count, which gives
    the same interpolated quantiles as the raw rows.  ``counted`` says that
    ``long`` holds such counts already, as ``n``."""
    if exact:
        counts = long if counted else value_counts(long, keys)
        q = counts.groupBy(*keys).agg(F.percentile(F.col("value"), QUARTILES, F.col("n")).alias("_q"))
    else:
        q = long.groupBy(*keys).agg(_quartile_cols(exact=False).alias("_q"))
    return q.select(
        *keys,
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def spread_quantiles(long: DataFrame, keys: list[str], fractions: list[float], accuracy: int = 10000) -> DataFrame:
    """Exact interpolated quantiles of values that are nearly all distinct: keys and an
    array ``quantiles``; groups without a value are left out.

    A sketch brackets each quantile to a few ten-thousandths of the rows.  A second pass
    counts the rows on either side and orders only those within, so no task holds or
    sorts a group."""
    long = long.where(F.col("value").isNotNull())
    near = 2 / accuracy
    ends = [max(f - near, 0.0) for f in fractions] + [min(f + near, 1.0) for f in fractions]
    sketch = long.groupBy(*keys).agg(F.count("*").alias("rows"), F.percentile_approx("value", ends, accuracy).alias("ends"))
    if keys:
        placed, rows, ends = long.join(sketch, keys), F.col("rows"), F.col("ends")
    else:
        found = sketch.first()
        placed, rows, ends = long, F.lit(found.rows), F.array(*map(F.lit, found.ends or [None] * len(ends)))
    brackets = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(f).alias("fraction"), ends[i].alias("low"), ends[i + len(fractions)].alias("high"))
        for i, f in enumerate(fractions)
    ])
    placed = placed.select(*keys, rows.alias("rows"), "value", F.inline(brackets))
    # -1 below the bracket, 1 above; rows within it keep their value.
    side = F.when(F.col("value") < F.col("low"), -1).when(F.col("value") > F.col("high"), 1).otherwise(0)
    group = [*keys, "rows", "i", "fraction"]
    counted = placed.groupBy(*group, side.alias("side"), F.when(side == 0, F.col("value")).alias("within")).agg(
        F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")
    )
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy("side", "within"))
    position = F.col("fraction") * (F.col("rows") - 1)
    # The sketch's error is smaller than the bracket, so a value sought outside is next to it.
    value = F.when(F.col("side") < 0, F.col("most")).otherwise(F.col("least"))
    at = lambda rank: F.max(F.when((rank >= F.col("up_to") - F.col("n")) & (rank < F.col("up_to")), value))
    found = counted.withColumn("up_to", up_to).groupBy(*group).agg(at(F.floor(position)).alias("lower"), at(F.ceil(position)).alias("upper"))
    quantile = F.col("lower") + (F.col("upper") - F.col("lower")) * (position - F.floor(position))
    ordered = F.array_sort(F.collect_list(F.struct("i", quantile.alias("quantile"))))
    return found.groupBy(*keys).agg(ordered["quantile"].alias("quantiles"))


def numeric_summary(long: DataFrame) -> DataFrame:
    """Counts, mean, sample deviation, extremes and exact quartiles per column.

    Moments and extremes are fixed-size partial aggregates over the rows;
    the quartiles come from per-value counts (see ``quartiles``)."""
    s = long.groupBy("column_name").agg(
        F.count("value").alias("n_present"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return s.join(quartiles(long), "column_name", "left").select(
        "column_name",
        F.col("n_present").cast("long"),
        F.col("n_missing").cast("long"),
        "mean",
        nan_to_null(F.col("std")).alias("std"),
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def with_fences(q: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower_fence", F.col("q1") - WHISKER_RANGE * iqr).withColumn(
        "upper_fence", F.col("q3") + WHISKER_RANGE * iqr
    )


def box_stats(long: DataFrame, keys=("column_name",)) -> DataFrame:
    """Rows, quartiles, fences, whiskers and outlier count per group.

    Values are counted per (group, value) once; the fences are then set
    beside each group's counts by a window, so the rows are read a single
    time and the last aggregation needs no shuffle of its own.  A group with
    no value has null statistics and no outliers.
    """
    quartile = F.percentile(F.col("value"), QUARTILES, F.col("n")).over(Window.partitionBy(*keys))
    counted = value_counts(long, keys).withColumn("_q", quartile)
    fenced = with_fences(
        counted.select(*keys, "value", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )
    v, low, high = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    stats = ("q1", "median", "q3", "lower_fence", "upper_fence")
    return fenced.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n"),
        *[F.max(s).alias(s) for s in stats],
        F.min(F.when(v >= low, v)).alias("_lo"),
        F.max(F.when(v <= high, v)).alias("_hi"),
        F.sum(F.when((v < low) | (v > high), F.col("n")).otherwise(F.lit(0))).cast("long").alias("n_outliers"),
    ).select(
        *keys,
        "n",
        *stats,
        F.least("_lo", "q1").alias("lower_whisker"),
        F.greatest("_hi", "q3").alias("upper_whisker"),
        "n_outliers",
    )


def outlier_rows(long: DataFrame, key: str = "order_no") -> DataFrame:
    """Values strictly outside their column's fences."""
    fences = with_fences(quartiles(long)).select("column_name", "lower_fence", "upper_fence")
    v = F.col("value")
    return (
        long.join(F.broadcast(fences), "column_name")
        .where((v < F.col("lower_fence")) | (v > F.col("upper_fence")))
        .select(key, "column_name", "value", "lower_fence", "upper_fence")
    )


def level_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, level) with missing values as UNKNOWN."""
    return level_long(df, columns).groupBy("column_name", "level").agg(F.count(F.lit(1)).cast("long").alias("n"))


def label_values_by_level(df: DataFrame, column: str, label: str) -> DataFrame:
    """All label values of each level, ascending, duplicates kept.

    Values are first counted per (level, value) with a map-side combine, so
    a hot level carries one entry per distinct value into its group, and the
    sorted array is expanded from those counts.
    """
    keyed = df.select(level_text(df, column).alias("level"), F.col(label).alias("_y"))
    per_value = keyed.groupBy("level", "_y").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_value.groupBy("level").agg(
        F.sort_array(F.collect_list(F.when(F.col("_y").isNotNull(), F.struct("_y", "_n")))).alias("_vals"),
        F.sum("_n").cast("long").alias("n_rows"),
    )
    expanded = F.flatten(F.transform(F.col("_vals"), lambda s: F.array_repeat(s["_y"], s["_n"].cast("int"))))
    return grouped.select("level", F.coalesce(expanded, F.array().cast("array<bigint>")).alias("prices"), "n_rows")


def feature_label_points(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Distinct (x, y) points per column with multiplicity."""
    long = numeric_long(df, columns, ids=(label,))
    return (
        long.where(F.col("value").isNotNull() & F.col(label).isNotNull())
        .groupBy("column_name", F.col("value").alias("x"), F.col(label).cast("double").alias("y"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def screen_attributes(
    df: DataFrame,
    numeric: list[str],
    categorical: list[str],
    dominant_share: float = 0.95,
    missing_share: float = 0.5,
) -> DataFrame:
    """Flag flat, dominated or mostly missing columns.

    Shares and quartiles come from the same counts per value, so the latest records
    are found and unfolded once."""
    columns = numeric + categorical
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(~missing(df, c), F.col(c).cast("string")).alias("text"),
            F.col(c).cast("double").alias("value") if c in numeric else F.lit(None).cast("double").alias("value"),
        )
        for c in columns
    ]
    long = df.select(F.explode(F.array(*structs)).alias("_v")).select("_v.*")
    # A text has one value, so counting by both forms the same groups as by text.
    counts = value_counts(long, ("column_name", "text"))
    per_column = counts.groupBy("column_name").agg(
        F.sum("n").alias("_rows"),
        F.sum(F.when(F.col("text").isNull(), F.col("n")).otherwise(0)).alias("_missing"),
        F.max(F.when(F.col("text").isNotNull(), F.col("n"))).alias("_top"),
    )
    flat = quartiles(counts, counted=True)
    roles = F.create_map(
        *[x for c in columns for x in (F.lit(c), F.lit("numeric" if c in numeric else "categorical"))]
    )
    joined = per_column.join(flat, "column_name", "left").select(
        "column_name",
        F.element_at(roles, F.col("column_name")).alias("role"),
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("_rows")).alias("top_share"),
        (F.col("_missing") / F.col("_rows")).alias("missing_share"),
        F.coalesce(F.col("q1") == F.col("q3"), F.lit(False)).alias("_flat"),
    )
    reasons = F.array(
        F.when(F.col("_flat"), F.lit("flat_quartiles")),
        F.when(F.col("top_share") >= dominant_share, F.lit("dominant_level")),
        F.when(F.col("missing_share") >= missing_share, F.lit("mostly_missing")),
    )
    return (
        joined.select("*", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("column_name", "reason", "role", "top_share", "missing_share")
    )


def approx_level_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct present values per column, estimated by HyperLogLog sketches
    of 2^14 registers: exact in effect for small columns, within about 1% for
    large ones."""
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.when(~missing(df, c), F.col(c).cast("string")).alias("v"))
                    for c in columns
                ]
            )
        ).alias("_v")
    ).select("_v.*")
    return long.groupBy("column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("v", F.lit(14))).alias("approx_distinct")
    )


def level_label_means(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Rows, mean label and share of rows per (column, level)."""
    long = level_long(df, columns, extra=(F.col(label).alias("_y"),), unknown=None)
    g = long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("_y").alias("mean_price")
    )
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return g.withColumn("share", F.col("n") / total)
