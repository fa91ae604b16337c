"""Table access and lineage cuts shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.plans.context import materialize

__all__ = ["materialize", "read", "sent_if_small"]

#: Rows of ids up to which a table is sent to every task: a few dozen MB.
SENT_ROWS = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, through Spark's own reader."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sent_if_small(ids: DataFrame, name: str) -> DataFrame:
    """A stored table of a few numbers a row, marked for broadcasting if it has
    ``SENT_ROWS`` rows at most.  The side with the texts then isn't shuffled;
    a larger table is joined by shuffling both."""
    ids = materialize(ids, name)
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids
