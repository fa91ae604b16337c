"""Loading delivered sale records into the typed sale table.

Rows are read with the declared schema, missing-value tokens become null,
and rows failing validation go to a quarantine table with the first
failed test.  The sale table is partitioned by sale year and written with
dynamic partition overwrite, so a load replaces only the years it brings
and a rerun of the same load changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import tokens_to_null

# Validation tests in the order they are reported.
REJECT_REASONS = (
    "sale_price_missing_or_not_positive",
    "mo_sold_out_of_range",
    "year_built_after_sale",
)


def reject_reason(label: str = "sale_price"):
    """The first failed test of a row, or null when it passes."""
    price = F.col(label)
    return (
        F.when(price.isNull() | (price <= 0), F.lit(REJECT_REASONS[0]))
        .when(~F.col("mo_sold").between(1, 12), F.lit(REJECT_REASONS[1]))
        .when(F.col("year_built") > F.col("yr_sold") + 1, F.lit(REJECT_REASONS[2]))
    )


def validate(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with NA and '' as null, rejected rows as delivered with
    a ``reason`` column).  The tests read only integer columns, so the
    missing-value tokens do not change a row's fate."""
    flagged = records.withColumn("_reason", reject_reason())
    accepted = tokens_to_null(flagged.where(F.col("_reason").isNull()).drop("_reason"))
    # rejected rows keep their input values, for fixing at the source
    rejected = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


def _partitions(table: DataFrame, partition: str) -> set:
    """The partition values of a table, bounded by its number of folders."""
    return {r[0] for r in table.select(partition).distinct().collect()}


def _replace_partitions(rows: DataFrame, path: str, partition: str, loaded: set) -> None:
    """Write ``rows`` over the ``loaded`` partitions of the table at ``path``.

    Dynamic overwrite replaces only partitions that ``rows`` has rows for; a
    stored partition that was loaded and has none left is overwritten as empty."""
    spark = rows.sparkSession
    try:
        stored = _partitions(spark.read.parquet(path), partition) & loaded
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        stored = set()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    if stored:
        empty = spark.createDataFrame([], rows.drop(partition).schema)
        for value in stored - _partitions(rows, partition):
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            empty.write.mode("overwrite").parquet(f"{path}/{partition}={folder}")


def load(records: DataFrame, sale_table: str, quarantine: str, partition: str = "yr_sold") -> None:
    """Write accepted rows into ``sale_table`` and rejected rows into
    ``quarantine``, replacing in both only the partitions that ``records``
    has rows of.  ``records`` must not be read from either table: Spark
    cannot overwrite files it is reading."""
    loaded = _partitions(records, partition)
    for rows, path in zip(validate(records), (sale_table, quarantine)):
        _replace_partitions(rows, path, partition, loaded)
