"""The lasting table of model runs: one row per run name, never rewritten."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

EXPERIMENT_SCHEMA = (
    "run string, reg_param double, elastic_net_param double, n_train bigint, n_holdout bigint, "
    "mse_train double, r2_train double, mse_holdout double, r2_holdout double"
)
_METRICS = ("n_train", "n_holdout", "mse_train", "r2_train", "mse_holdout", "r2_holdout")


def record_run(spark: SparkSession, path: str, run: str, reg_param: float, alpha: float, metrics: dict) -> None:
    """Add a run to the table at ``path``.

    Each name has a folder of its own, which must be new: a name already
    recorded is refused, and no other run is touched."""
    row = (run, float(reg_param), float(alpha), *[metrics[m] for m in _METRICS])
    folder = f"{path.rstrip('/')}/{hashlib.sha256(run.encode()).hexdigest()}"
    spark.createDataFrame([row], EXPERIMENT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(folder)


def recorded_runs(spark: SparkSession, path: str) -> DataFrame:
    """All runs recorded at ``path``."""
    return spark.read.schema(EXPERIMENT_SCHEMA).option("recursiveFileLookup", True).parquet(path)
