"""Jobs that watch the sale feed, repair codes and keep the records' history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import MISSING_TOKENS, missing
from hedonic.operators import records as R
from hedonic.plans.context import SaleData, apart, materialize, repeated_sales, workspace
from hedonic.plans.correction_jobs import corrected_sales
from hedonic.sources import tables
from hedonic.sources.ingest import reject_reason


def feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the feed delivered in each calendar month (UTC), and what was wrong with it.

    Copies of a delivery count once but for ``n_rows`` and ``n_copies``."""
    d = SaleData(spark, data_dir)
    sales, absent = d.sales, d.roles.absent_labels()
    needed = [c for c in d.roles.model("numeric", "categorical", "label") if c not in absent]
    incomplete = F.lit(False)
    for c in needed:
        incomplete |= missing(sales, c)
    status = R.arrival_status()
    flags = {
        "n_rejected": reject_reason().isNotNull(), "n_late": status == "late", "n_early": status == "early", "n_incomplete": incomplete,
    }
    marked = sales.select(R.KEY, R.ARRIVAL, *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()])
    deliveries = marked.groupBy(R.KEY, R.ARRIVAL).agg(F.count("*").alias("rows"), *[F.max(name).alias(name) for name in flags])
    first = F.col(R.ARRIVAL) == F.min(R.ARRIVAL).over(Window.partitionBy(R.KEY))
    day = F.date_from_unix_date(F.floor(F.unix_micros(R.ARRIVAL) / 86_400_000_000).cast("int"))
    return (
        deliveries.withColumn("first", first)
        .groupBy(F.trunc(day, "month").alias("month"))
        .agg(
            F.sum("rows").alias("n_rows"), (F.sum("rows") - F.count("*")).alias("n_copies"),
            F.count_if("first").alias("n_new"), F.count_if(~F.col("first")).alias("n_resent"),
            *[F.count_if(name).alias(name) for name in flags],
        )
    )


def misspelt_levels(records: DataFrame, levels: DataFrame) -> DataFrame:
    """Cells that differ from exactly one level of their column, and only in case or
    surrounding white space: order_no, column_name, old_value and new_value, the level."""
    columns = [r.column_name for r in levels.select("column_name").distinct().collect()]
    coded = [c for c in columns if c in records.columns and isinstance(records.schema[c].dataType, T.StringType)]
    plain = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    cells = records.select(
        R.KEY, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value")) for c in coded]))
    ).where(F.col("old_value").isNotNull() & ~F.col("old_value").isin(*MISSING_TOKENS)) if coded else records.select(
        R.KEY, F.lit("").alias("column_name"), F.lit("").alias("old_value")
    ).limit(0)
    levels = levels.select("column_name", "level").distinct()
    known = levels.withColumn("plain", plain(F.col("level"))).groupBy("column_name", "plain").agg(
        F.min("level").alias("new_value"), F.collect_set("level").alias("spelt")
    )
    found = cells.withColumn("plain", plain(F.col("old_value"))).join(known, ["column_name", "plain"])
    return found.where((F.size("spelt") == 1) & (F.col("old_value") != F.col("new_value"))).select(R.KEY, "column_name", "old_value", "new_value")


def as_corrections(repairs: DataFrame, corrections: DataFrame, attributes: DataFrame) -> DataFrame:
    """Repairs in the form of the correction feed, later than all it holds."""
    last = corrections.agg(F.max("correction_id").alias("id"), F.max("corrected_at").alias("at")).first()
    numbered = repairs.join(attributes.select("column_name", "position"), "column_name")
    after = F.lit(last.at) + F.expr("INTERVAL 1 SECOND") if last.at else F.current_timestamp()
    return numbered.select(
        # A number for each sale and column, above those in use.
        (F.lit((last.id or 0) + 1) + F.col(R.KEY) * 1000 + F.col("position")).cast("long").alias("correction_id"), R.KEY, "column_name", "new_value",
        after.alias("corrected_at"), F.lit("audit").alias("source"), F.concat(F.lit("was "), "old_value").alias("note"),
    )


def repair_levels(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Codes of the corrected records that differ from a valid level only in case or
    white space.  The repairs are also written to the new folder ``path`` in the
    form of the correction feed, so that the merge of corrections can apply them."""
    d = SaleData(spark, data_dir)
    repairs = misspelt_levels(corrected_sales(d)[0], d.table(tables.LEVELS))
    path = path or workspace(spark, "level_repairs")
    as_corrections(repairs, d.table(tables.CORRECTIONS), d.attributes).write.parquet(path)
    return spark.read.parquet(path).select(
        R.KEY, "column_name", F.substring("note", F.lit(5), F.length("note")).alias("old_value"), "new_value"
    )


def record_versions(sales: DataFrame, corrections: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every state a sale record has had, with the time from which and until which it held.

    A delivery replaces the record, but a column once corrected keeps the value of
    the newest correction.  Corrections older than the first delivery hold from
    there on.  A sale has a handful of events, which meet in one window.  Sales
    with one delivery and no correction have one state, and aren't shuffled."""
    columns = [c for c in sales.columns if c not in (R.KEY, R.ARRIVAL)]
    eventful = materialize(repeated_sales(sales).union(corrections.select(R.KEY)).distinct(), "eventful")
    sales, single = apart(sales, eventful)
    sales = materialize(sales, "eventful_sales")
    unchanged = single.select(R.KEY, F.col(R.ARRIVAL).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), *columns)
    deliveries = sales.dropDuplicates([R.KEY, R.ARRIVAL])
    first = deliveries.groupBy(R.KEY).agg(F.min(R.ARRIVAL).alias("first"))
    valid = R.classify_corrections(corrections, first, attributes).where("reason is null")
    at = F.greatest("corrected_at", "first").alias("at")
    fixes = (
        valid.join(first, R.KEY)
        .groupBy(R.KEY, at, "target")
        .agg(F.max(F.struct("corrected_at", "correction_id", "value")).alias("newest"))
        .groupBy(R.KEY, "at")
        .agg(F.map_from_entries(F.collect_list(F.struct("target", "newest.value"))).alias("fixes"))
    )
    events = deliveries.select(R.KEY, F.col(R.ARRIVAL).alias("at"), F.struct(*columns).alias("delivered")).join(fixes, [R.KEY, "at"], "full")
    so_far = Window.partitionBy(R.KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    merged = events.select(R.KEY, "at", F.last("delivered", ignorenulls=True).over(so_far).alias("delivered"), F.collect_list("fixes").over(so_far).alias("fixes"))
    # The newest correction of a column is the last map that has it.
    merged = merged.withColumn("fixes", F.aggregate("fixes", F.create_map().cast("map<string,string>"), lambda old, new: F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(new, k)), new)))

    def value(field: T.StructField):
        fixed = F.element_at("fixes", F.lit(field.name)).cast(field.dataType)
        return F.when(F.map_contains_key("fixes", F.lit(field.name)), fixed).otherwise(F.col(f"delivered.{field.name}")).alias(field.name)

    states = merged.select(R.KEY, "at", F.struct(*[value(sales.schema[c]) for c in columns]).alias("state"))
    by_time = Window.partitionBy(R.KEY).orderBy("at")
    before = F.lag(F.struct("state")).over(by_time)
    changed = states.withColumn("same", F.coalesce(before["state"].eqNullSafe(F.col("state")) & before.isNotNull(), F.lit(False))).where("not same")
    versions = changed.select(R.KEY, F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"), "state.*")
    return unchanged.unionByName(versions)


def sale_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every state each sale record has had, from deliveries and corrections
    together, stored in the new folder ``path``."""
    d = SaleData(spark, data_dir)
    path = path or workspace(spark, "sale_history")
    record_versions(d.sales, d.table(tables.CORRECTIONS), d.attributes).write.parquet(path)
    return spark.read.parquet(path)
