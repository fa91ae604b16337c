"""Jobs that move sale tables and run outputs through files: the clean
CSV, coefficient tables per run, the merge of run folders, the typed
ingest with quarantine, and the full-feature penalised run.

Outputs go to fresh folders under the shared checkpoint folder (see
``context.workspace``); each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import modeling as M
from hedonic.plans.context import SaleData, workspace
from hedonic.plans.model_jobs import PATH_REG_PARAMS, PriceModel
from hedonic.plans.selection_jobs import AttributeSearch
from hedonic.sources import csv_io
from hedonic.sources import ingest as I
from hedonic.sources import tables as TB
from hedonic.sources.experiments import record_run, recorded_runs

# (lambda, alpha) of the recorded penalised runs, in run order.
EXPERIMENTS = [
    (0.3, 0.8), (0.6, 1.0), (0.4, 0.9),
    (0.7, 1.0), (0.8, 1.0), (0.9, 1.0), (1.0, 1.0), (1.1, 1.0), (1.2, 1.0), (1.3, 1.0), (1.4, 1.0), (1.5, 1.0),
    (0.5, 1.0), (0.4, 1.0), (0.3, 1.0), (0.2, 1.0), (0.1, 1.0), (0.0, 1.0),
]

RUN_SCHEMA = csv_io.RUN_SCHEMA
write_run = csv_io.write_run


def csv_sink_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table as CSV with a header (replacing the folder's
    content) and read it back with the sale types."""
    d = SaleData(spark, data_dir)
    path = workspace(spark, "clean_csv")
    csv_io.write_csv(d.clean, path, header=True, mode="overwrite")
    return csv_io.read_csv(spark, path, csv_io.declared_schema(d.roles, d.clean.columns))


def csv_sink_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the least-squares coefficient table to a new run folder and read it back."""
    model = PriceModel(SaleData(spark, data_dir))
    table = M.coefficient_table(spark, model.design, model.ols)
    path = write_run(table, workspace(spark, "runs"), "run_ols")
    return csv_io.read_csv(spark, path, RUN_SCHEMA, header=False, empty_is_null=False)


def run_parts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each lasso-path run's coefficient table as several part files to
    'run_<lambda>' folders, then gather every part of every run, tagged by run."""
    model = PriceModel(SaleData(spark, data_dir))
    root = workspace(spark, "runs")
    warm = None
    for lam in sorted(PATH_REG_PARAMS, reverse=True):
        fit = model.fit(lam, 1.0, warm=warm)
        warm = fit if lam > 0 else warm
        write_run(M.coefficient_table(spark, model.design, fit), root, f"run_{lam}", parts=3)
    return csv_io.read_run_parts(spark, root, RUN_SCHEMA)


def ingest_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered records with the declared schema into a sale table
    partitioned by sale year, quarantining rows that fail validation; returns
    the accepted rows as stored."""
    d = SaleData(spark, data_dir)
    schema = csv_io.declared_schema(d.roles, d.sales.columns)
    records = spark.read.schema(schema).parquet(TB.table_path(data_dir, TB.SALES))
    root = workspace(spark, "ingest")
    I.load(records, f"{root}/sales", f"{root}/quarantine")
    stored = spark.read.parquet(f"{root}/sales")
    return stored.select(*[F.col(c).cast(schema[c].dataType) for c in schema.fieldNames()])


def lasso_full_features(spark: SparkSession, data_dir: str, run: str = "lasso_full_features",
                        reg_param: float = 0.0, alpha: float = 1.0, root: str | None = None) -> DataFrame:
    """The full-feature penalised run: the clean table is stored and read
    back with its declared schema, encoded, split and fitted; the named
    coefficient table goes to the run's folder and the metrics row to the
    experiment table, both under ``root``, where earlier runs stay."""
    d = SaleData(spark, data_dir)
    root = root or workspace(spark, "experiments")
    clean_path = workspace(spark, "clean")
    d.stages[-1].write.mode("errorifexists").parquet(clean_path)
    stored = spark.read.schema(csv_io.declared_schema(d.roles, d.stages[-1].columns)).parquet(clean_path)
    model = PriceModel(SaleData(spark, data_dir, clean=stored))
    fit = model.fit(reg_param, alpha)
    write_run(M.coefficient_table(spark, model.design, fit), f"{root}/runs", run)
    record_run(spark, f"{root}/experiments", run, reg_param, alpha, model.moment_metrics(fit))
    return recorded_runs(spark, f"{root}/experiments").where(F.col("run") == run)


def experiment_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Record the lasso runs and the model of the attribute search in the
    experiment table at ``path``, beside the runs it already holds."""
    d = SaleData(spark, data_dir)
    path = path or workspace(spark, "experiments")
    model = PriceModel(d)
    for i, (reg_param, alpha) in enumerate(EXPERIMENTS, start=1):
        record_run(spark, path, str(i), reg_param, alpha, model.moment_metrics(model.fit(reg_param, alpha)))
    search = AttributeSearch(d)
    search.run()
    record_run(spark, path, "selected", 0.0, 0.0, search.model_metrics())
    return recorded_runs(spark, path)
