"""A lasting folder of price models, one of which is in use.

Every candidate is saved whole in a subfolder of its own and never changed.
What was decided about it is then added to a record, one small file a time:
the newest adopted entry names the model in use.  As a file appears whole or
not at all, readers see the old model or the new one and nothing between, and
a run that dies earlier leaves only a subfolder that nothing names.  One job
at a time may renew a folder; any number may read it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "number bigint, version int, folder string, n_train bigint, n_test bigint, mse_candidate double, r2_candidate double, "
    "mse_in_use double, r2_in_use double, adopted boolean, version_in_use int"
)


class ModelFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def record(self) -> DataFrame:
        """What was decided about every candidate, one row each, numbered from 1."""
        try:
            return self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.path}/record")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RECORD_SCHEMA)

    def in_use(self) -> Row | None:
        """The entry of the model in use."""
        return self.record().where("adopted").orderBy(F.desc("number")).first()

    def load(self, folder: str) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/{folder}")

    def save(self, model: PipelineModel) -> str:
        """Save a candidate; returns its subfolder, which nothing uses until it is adopted."""
        folder = f"models/{uuid.uuid4().hex}"
        model.write().save(f"{self.path}/{folder}")
        return folder

    def decide(self, version: int, folder: str, adopted: bool, **figures: float | int | None) -> Row:
        """Add the entry of a saved candidate; if ``adopted``, it is in use from then on."""
        last, before = self.record().agg(F.max("number")).first()[0] or 0, self.in_use()
        in_use = version if adopted else before.version if before else None
        values = {"number": last + 1, "version": version, "folder": folder, "adopted": adopted, "version_in_use": in_use, **figures}
        columns = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        entry = self.spark.createDataFrame([tuple(values.get(c) for c in columns)], RECORD_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/record")
        return entry.first()


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model saved in ``path``, or the one in use if ``path`` is a folder of renewed models."""
    folder = ModelFolder(spark, path)
    entry = folder.in_use()
    return folder.load(entry.folder) if entry else PipelineModel.load(path)
