"""hedonic: clean, profile and model wide sale tables on Spark.

The library takes delivered sale records (one wide row per delivery) to a
clean modelling table, profiles it, encodes features and fits, regularises
and selects linear price models.  Every data operation is a Spark
DataFrame job; only model-sized results (level dictionaries, moment
matrices, coefficients) reach the driver.

Layout:
  functions/  column expressions shared by all jobs
  sources/    table loading, the column-role spec, CSV and ingest I/O
  operators/  DataFrame -> DataFrame building blocks
  plans/      ready-made jobs taking (spark, data_dir)
  streaming/  Structured Streaming jobs over the same feeds
"""

__version__ = "0.1.0"
