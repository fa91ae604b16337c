"""Spark session settings the jobs are written for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Bytes of a generated method up to which the JVM compiles it; a larger one runs interpreted, several times slower.
COMPILED_METHOD = 8000
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_methods_compiled(spark: SparkSession) -> None:
    """Let Spark evaluate steps over many columns one by one where their fused
    method would outgrow the compiler.  A limit that the session was given stays."""
    if spark.conf.get(METHOD_LIMIT) == "65535":
        spark.conf.set(METHOD_LIMIT, str(COMPILED_METHOD))


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Within the block, batches for Python tasks are bounded in rows only.

    A bound in bytes makes Spark add up the sizes of all columns after every row,
    which tells in tables of many short values.  For actions on such rows only, not
    on texts.  A bound that the session was given stays."""
    if BATCH_BYTES in spark.conf.getAll:
        yield
        return
    spark.conf.set(BATCH_BYTES, str(2**31 - 1))  # Spark's value for no bound
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


def build_session(master: str | None = None, app: str = "hedonic", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow transfer.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to
    the data (adaptive execution coalesces small partitions at run time).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
