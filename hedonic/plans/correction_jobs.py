"""Jobs that merge the cell-correction feed into the current sale records.

The merge is a deterministic function of the current records and the
whole feed (latest valid correction per cell, repeats counted once), so
storing its result is an idempotent upsert: rerunning after a stop, or
applying the same feed twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import records as R
from hedonic.operators.cleaning import repair_stages
from hedonic.plans.context import SaleData, apart, materialize, workspace
from hedonic.sources import tables as T


def corrected_sales(d: SaleData) -> tuple[DataFrame, DataFrame]:
    """(corrected current records, rejected corrections); only sales that a correction names are shuffled."""
    corrections = d.table(T.CORRECTIONS)
    named, others = apart(d.current_whole, materialize(corrections.select(R.KEY).distinct(), "named"))
    corrected, rejects = R.correct_sales(materialize(named, "named_sales"), corrections, d.attributes, d.roles)
    return others.withColumn("n_corrections", F.lit(0).cast("long")).unionByName(corrected), rejects


def apply_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with each corrected cell at its latest valid value,
    stored by order_no with the rejected corrections beside it."""
    d = SaleData(spark, data_dir)
    corrected, rejects = corrected_sales(d)
    root = workspace(spark, "corrections")
    corrected.write.mode("overwrite").parquet(f"{root}/current_sales")
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    return spark.read.parquet(f"{root}/current_sales")


def correction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that cannot be applied, with the first reason that holds."""
    return corrected_sales(SaleData(spark, data_dir))[1]


def clean_corrected_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean modelling table rebuilt from the corrected current records,
    replacing the stored clean table."""
    d = SaleData(spark, data_dir)
    corrected, _ = corrected_sales(d)
    # The corrected table already holds one row per sale.
    clean = repair_stages(corrected.drop("n_corrections"), d.roles)[-1]
    path = workspace(spark, "clean_corrected")
    clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
