"""Structured Streaming jobs over the sale feeds.

Every job reads its feed as a file stream with a declared schema and keeps
its progress in a checkpoint folder, so a stop and restart resumes where
it stopped.  Sinks are written by ``foreachBatch`` as idempotent steps:

* a keyed table is stored in hash buckets of its key, each bucket as
  versions ``v=<batch>/bucket=<b>``; batch k merges its rows into the
  newest versions committed before k of only the buckets its keys fall in,
  writes version k of those buckets (overwriting a half-written attempt),
  then records them in a commit log.  Replaying a batch after a
  restart rewrites the same version from the same inputs, so no delivery is
  applied twice in effect, and a micro-batch costs its own rows plus the
  buckets it touches, not the whole table.  When buckets would outgrow
  ``ROWS_PER_BUCKET``, the batch deals the table to twice as many or more;
* appended outputs are written per batch to ``batch=<k>`` with overwrite.

No watermark is set: a delivery is never dropped for being late, however
late its ``recorded_at``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import missing
from hedonic.operators import records as R
from hedonic.plans.context import SaleData, apart, materialize, workspace
from hedonic.plans.final_model import saved_model, scored_listings
from hedonic.sources import tables as T
from hedonic.sources.model_folder import load_model


#: Rows of a stored bucket, on average, from which a table gets more buckets.
ROWS_PER_BUCKET = 500_000


def _committed(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit log at ``path``; None if nothing is committed yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Only a missing or empty log means that nothing is committed; any other failure must stop the batch.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class BucketedTable:
    """A keyed table stored as per-bucket committed versions under one folder."""

    def __init__(self, spark: SparkSession, path: str, key: str = "order_no", rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.rows_per_bucket = rows_per_bucket

    def _bucketed(self, df: DataFrame, buckets: int) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(self.key)), F.lit(buckets)).cast("int"))

    def _latest(self, before: int | None) -> list[Row]:
        """The newest version of every bucket of every deal, as in ``commits``."""
        log = _committed(self.spark, f"{self.path}/_commits")
        if log is None:
            return []
        if before is not None:
            log = log.where(F.col("version") < before)
        return log.groupBy("buckets", "bucket").agg(F.max("version").alias("version"), F.max_by("rows", "version").alias("rows")).collect()

    def commits(self, before: int | None = None) -> list[Row]:
        """The stored buckets (buckets, bucket, version, rows): newest versions of the widest deal.

        One row per bucket, whose number is that of the rows by ``rows_per_bucket``."""
        newest = self._latest(before)
        widest = max((r.buckets for r in newest), default=0)
        return [r for r in newest if r.buckets == widest]

    def _rows(self, stored: list[Row]) -> DataFrame | None:
        paths = [f"{self.path}/v={r.version}/bucket={r.bucket}" for r in stored]
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop("v", "bucket") if paths else None

    def read(self) -> DataFrame | None:
        """The whole table as stored; None before the first commit."""
        return self._rows(self.commits())

    def upsert(self, batch: DataFrame, version: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the buckets that ``batch`` touches by ``merge`` of their stored
        rows (None if there are none) and the batch."""
        stored = self.commits(before=version)
        buckets = was = stored[0].buckets if stored else 1
        rows = sum(r.rows for r in stored) + batch.count()
        while rows > buckets * self.rows_per_bucket:
            buckets *= 2
        if buckets == was:
            touched = {r.bucket for r in self._bucketed(batch, buckets).select("bucket").distinct().collect()}
            stored = [r for r in stored if r.bucket in touched]
            if not touched:
                return
        merged = self._bucketed(merge(self._rows(stored), batch), buckets).repartition(buckets, "bucket")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/v={version}")
        written = self.spark.read.parquet(f"{self.path}/v={version}").groupBy("bucket").agg(F.count("*").alias("rows"))
        log = written.select(F.lit(version).cast("long").alias("version"), F.lit(buckets).alias("buckets"), F.col("bucket").cast("int"), "rows")
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")


def stream_source(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table of ``data_dir``, a file or a folder of files, with its stored schema."""
    reader = spark.readStream.schema(T.read_table(spark, data_dir, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only from a path with a pattern, here one that fits just this table.
    return reader.parquet(T.table_path(data_dir, name).removesuffix("t") + "[t]")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def ingest_stream(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame | None:
    """Run a delivery stream into the current-sale table under ``root``
    (latest per order_no) and return the table after all available input."""
    table = BucketedTable(spark, f"{root}/current_sales")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, lambda stored, new: R.latest_records(new if stored is None else stored.unionByName(new)))

    _run(deliveries.writeStream.foreachBatch(upsert), f"{root}/_checkpoint")
    return table.read()


def ingest_current_sales(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Stream the delivered sale file of ``data_dir`` into the current-sale table."""
    return ingest_stream(spark, stream_source(spark, data_dir, T.SALES), root)


def stream_ingest_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the current-sale table under ``root`` up to date as deliveries
    stream in; a run on the same folder resumes there."""
    return ingest_current_sales(spark, data_dir, root or workspace(spark, "stream_ingest"))


def stream_null_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running row and missing-value counts per column of the delivery stream,
    kept under ``root``; a run on the same folder resumes there."""
    root = root or workspace(spark, "stream_null_profile")
    stream = stream_source(spark, data_dir, T.SALES)
    names = stream.columns
    counts = stream.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(missing(stream, c).cast("long")).alias(f"m{i}") for i, c in enumerate(names)],
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/profile")

    _run(counts.writeStream.outputMode("complete").foreachBatch(store), f"{root}/_checkpoint")
    wide = spark.read.parquet(f"{root}/profile")
    structs = [
        F.struct(
            F.lit(i).alias("_order"),
            F.lit(c).alias("column_name"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("long").alias("n_missing"),
        )
        for i, c in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*").orderBy("_order").drop("_order")


def _with_corrections(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored sales with newer corrections of their cells.

    ``_cells`` keeps the time and number of each cell's winning correction, and
    ``_applied`` all that were ever applied, so older and repeated ones change nothing."""
    newest = F.max(F.struct("corrected_at", "correction_id", "value")).alias("fix")
    per_cell = valid.groupBy("order_no", "target").agg(newest, F.collect_set("correction_id").alias("ids"))
    fixes = per_cell.groupBy("order_no").agg(
        F.map_from_entries(F.collect_list(F.struct("target", "fix"))).alias("_fixes"), F.flatten(F.collect_list("ids")).alias("_ids")
    )
    newer = lambda target, fix: F.coalesce(F.struct(fix["corrected_at"], fix["correction_id"]) > F.element_at("_cells", target), F.lit(True))
    joined = stored.join(fixes, "order_no", "left").withColumn("_fixes", F.map_filter("_fixes", newer))
    out = []
    for field in stored.schema.fields:
        name, column = field.name, F.col(field.name)
        if name == "_cells":
            times = F.transform_values("_fixes", lambda _, fix: F.struct(fix["corrected_at"].alias("at"), fix["correction_id"].alias("id")))
            kept = F.map_filter("_cells", lambda target, _: ~F.map_contains_key("_fixes", target))
            column = F.when(F.col("_fixes").isNull(), column).otherwise(F.map_concat(kept, times))
        elif name == "_applied":
            column = F.array_union("_applied", F.coalesce("_ids", F.array().cast("array<bigint>")))
        elif name != "order_no":
            fixed = F.element_at("_fixes", F.lit(name))["value"].cast(field.dataType)
            column = F.when(F.coalesce(F.map_contains_key("_fixes", F.lit(name)), F.lit(False)), fixed).otherwise(column)
        out.append(column.alias(name))
    return joined.select(*out)


def apply_correction_stream(spark: SparkSession, corrections: DataFrame, current: DataFrame, attributes: DataFrame, root: str) -> DataFrame:
    """Run a correction stream into the sale table stored under ``root`` and
    return the table after all available input.

    The first run stores ``current`` (one row per sale) there.  Sales get a row in
    the bucketed table of corrected sales, which replaces their stored one, with their
    first correction; so a batch rewrites corrected sales only.  Per cell the
    valid correction with the greatest (corrected_at, correction_id) wins,
    whatever order and batching the feed arrives in; invalid ones go to ``rejects``."""
    table = BucketedTable(spark, f"{root}/corrected_sales")
    if _committed(spark, f"{root}/_stored") is None:
        current.write.mode("overwrite").parquet(f"{root}/sales")
        spark.range(1).write.mode("overwrite").parquet(f"{root}/_stored")
    sales = spark.read.parquet(f"{root}/sales")

    def correct(stored: DataFrame | None, valid: DataFrame) -> DataFrame:
        new = valid.select("order_no").distinct()
        if stored is not None:
            new = new.join(stored.select("order_no"), "order_no", "left_anti")
        added = apart(sales, materialize(new, "newly_corrected"))[0].withColumns({
            "_cells": F.create_map().cast("map<string,struct<at:timestamp,id:bigint>>"), "_applied": F.array().cast("array<bigint>"),
        })
        return _with_corrections(added if stored is None else stored.unionByName(added), valid)

    def merge(batch: DataFrame, batch_id: int) -> None:
        named = materialize(batch.select("order_no").distinct(), "named")
        known = apart(sales.select("order_no"), named)[0]
        classified = R.classify_corrections(batch, known, attributes).persist()
        classified.where(F.col("reason").isNotNull()).select(
            "correction_id", "order_no", "column_name", "new_value", "reason"
        ).write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        valid = classified.where(F.col("reason").isNull()).select("order_no", "target", "corrected_at", "correction_id", "value")
        table.upsert(valid, batch_id, correct)
        classified.unpersist()

    _run(corrections.writeStream.foreachBatch(merge), f"{root}/_checkpoint")
    corrected = table.read()
    if corrected is None:
        return sales.withColumn("n_corrections", F.lit(0).cast("long"))
    others = apart(sales, materialize(corrected.select("order_no"), "corrected"))[1]
    corrected = corrected.withColumn("n_corrections", F.size("_applied").cast("long")).drop("_cells", "_applied")
    return others.withColumn("n_corrections", F.lit(0).cast("long")).unionByName(corrected)


def stream_apply_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the current sale table corrected as corrections stream in; it is
    stored under ``root``, and a run on the same folder resumes there."""
    d = SaleData(spark, data_dir)
    root = root or workspace(spark, "stream_corrections")
    stream = stream_source(spark, data_dir, T.CORRECTIONS)
    return apply_correction_stream(spark, stream, d.current_whole, d.attributes, root)


def stream_score_listings(spark: SparkSession, data_dir: str, root: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Price listings as they stream in with the final model saved or in use in
    ``model_dir`` (fitted and saved first if none is given).  Scores and
    progress are kept under ``root``; a run on the same folder resumes there."""
    d = SaleData(spark, data_dir)
    root = root or workspace(spark, "stream_scores")
    model = load_model(spark, model_dir or saved_model(d))  # loaded once per run

    def score(batch: DataFrame, batch_id: int) -> None:
        scored_listings(model, batch).write.mode("overwrite").parquet(f"{root}/scores/batch={batch_id}")

    stream = stream_source(spark, data_dir, T.LISTINGS)
    _run(stream.writeStream.foreachBatch(score), f"{root}/_checkpoint")
    scores = spark.read.parquet(f"{root}/scores")
    return scores.dropDuplicates(["listing_id"]).select("listing_id", "predicted_log_price", "predicted_price")
