"""Shared inputs of the jobs: the tables of one data folder, the role spec,
the current records and the clean modelling table.

``SaleData`` builds each input lazily and once per job.  The clean table is
a projection of the feed that each pass of a job computes again: reading a
stored copy takes no less.  Only the few records that had to be shuffled to
find a sale's latest delivery are stored, as a Parquet table in the cluster's
shared checkpoint folder, so no later pass shuffles them again.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import fold_number, split_label
from hedonic.operators.cleaning import clean_stages, repair_stages
from hedonic.operators.features import (
    Design,
    build_design,
    index_levels,
    fit_level_dictionary,
    with_ages,
)
from hedonic.operators.moments import Moments, level_moments
from hedonic.operators.records import KEY, latest_records
from hedonic.session import keep_methods_compiled
from hedonic.sources import tables as T


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise the
    SparkContext's checkpoint folder.  A session on one machine may have
    neither and then uses a folder under its SQL warehouse; on a cluster that
    could lie on one machine's own disk, so there it is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_hedonic"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's outputs."""
    return "/".join([checkpoint_dir(spark).rstrip("/"), *parts, uuid.uuid4().hex])


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Cut the lineage of a reused input: write it as a Parquet table in the
    shared checkpoint folder and read it back.  Later passes then prune to
    the columns they use and survive the loss of any executor."""
    spark = df.sparkSession
    path = workspace(spark, "lineage", name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


#: Sales with several deliveries up to which their keys are sent to every task: about 100 MB.
SENT_KEYS = 5_000_000


def apart(df: DataFrame, keys: DataFrame, sent_keys: int = SENT_KEYS) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose sale is in the stored table ``keys`` (once each), and all others.

    Up to ``sent_keys`` keys are sent to every task, so no row is shuffled."""
    listed = keys.select(F.col(KEY).alias("_key"), F.lit(True).alias("_listed"))
    listed = F.broadcast(listed) if keys.count() <= sent_keys else listed
    marked = df.join(listed, F.col(KEY).eqNullSafe(F.col("_key")), "left")
    return marked.where("_listed").select(df.columns), marked.where("_listed is null").select(df.columns)


def repeated_sales(sales: DataFrame) -> DataFrame:
    """Keys of the sales that were delivered more than once."""
    return sales.groupBy(KEY).count().where("count > 1").select(KEY)


def latest_whole_records(sales: DataFrame, sent_keys: int = SENT_KEYS) -> DataFrame:
    """``latest_records`` for jobs that need all columns of a stored table.

    The keys alone tell which sales were delivered more than once.  Only their
    records are shuffled; all others are their sale's latest as they stand.  If more
    than ``sent_keys`` sales were delivered again, all records are shuffled.  What
    was shuffled is stored, so the result can be read several times."""
    repeated = materialize(repeated_sales(sales), "repeated")
    if repeated.count() > sent_keys:
        return materialize(latest_records(sales), "latest")
    again, once = apart(sales, repeated, sent_keys)
    return once.unionByName(materialize(latest_records(again), "again"))


class SaleData:
    """Inputs of the sale jobs for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, reuse: bool = True, clean: DataFrame | None = None):
        """``reuse`` stores what was shuffled for the clean table, for jobs that read
        it several times; ``clean`` supplies a stored clean table instead."""
        keep_methods_compiled(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.reuse = reuse
        self._clean = clean

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.data_dir, name)

    @cached_property
    def sales(self) -> DataFrame:
        return self.table(T.SALES)

    @cached_property
    def attributes(self) -> DataFrame:
        return self.table(T.ATTRIBUTES)

    @cached_property
    def roles(self) -> T.Roles:
        return T.read_roles(self.spark, self.data_dir)

    @cached_property
    def current(self) -> DataFrame:
        """Latest delivery per sale, values as delivered."""
        return latest_records(self.sales)

    @cached_property
    def current_whole(self) -> DataFrame:
        """``current`` for jobs that need most of its columns."""
        return latest_whole_records(self.sales)

    @cached_property
    def stages(self) -> list[DataFrame]:
        return repair_stages(self.current_whole, self.roles) if self.reuse else clean_stages(self.sales, self.roles)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean modelling table, all sale columns and types."""
        return self.stages[-1] if self._clean is None else self._clean

    @cached_property
    def frame(self) -> DataFrame:
        """Clean rows with ages and the stable train/holdout split."""
        return with_ages(self.clean).withColumn("split", split_label(F.col("order_no")))

    @cached_property
    def level_index(self) -> DataFrame:
        return index_levels(self.clean, self.roles.model("categorical"))

    @cached_property
    def dictionary(self) -> dict[str, tuple[str, ...]]:
        if "summed" in self.__dict__:
            return self.summed[0]
        return fit_level_dictionary(self.clean, self.roles.model("categorical"))

    @cached_property
    def summed(self) -> tuple[dict[str, tuple[str, ...]], dict[str, Moments]]:
        """The level dictionary and the moments of ``design`` for both folds of the
        training rows (``0`` and ``1``) and the ``holdout`` rows, from one pass."""
        part = F.when(F.col("split") == "train", fold_number(F.col("order_no")).cast("string")).otherwise("holdout")
        coded, numeric = self.roles.model("categorical"), self.roles.model("numeric")
        levels, found = level_moments(self.frame.withColumn("_part", part), coded, numeric, self.roles.label, "_part")
        empty = Moments.empty(build_design(self.roles, levels).width)
        return levels, {k: found.get(k, empty) for k in ("0", "1", "holdout")}

    @cached_property
    def moments(self) -> dict[str, Moments]:
        """Moments of the training and the holdout rows, with the slots of ``design``."""
        found = self.summed[1]
        return {"train": found["0"] + found["1"], "holdout": found["holdout"]}

    @cached_property
    def summed_design(self) -> Design:
        """``design`` for jobs that also use its moments, whose pass finds the levels."""
        return build_design(self.roles, self.summed[0])

    @cached_property
    def design(self) -> Design:
        return build_design(self.roles, self.dictionary)

    def design_for(self, terms: list[str], products=()) -> Design:
        return build_design(self.roles, self.dictionary, terms, tuple(products))

    def training_folds(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train").withColumn("fold", fold_number(F.col("order_no")))
