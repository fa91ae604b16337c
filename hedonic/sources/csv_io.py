"""CSV and Parquet readers and writers for sale tables and run outputs.

CSV is written and read with explicit options so a round trip keeps every
value: leading and trailing blanks and line breaks within a text are
preserved and timestamps keep their microseconds.  A file whose records may
span lines can't be split, so one task reads it whole: written files are
bounded in rows, and a large delivered file known to hold one record a line
can be read in pieces (``spans_lines=False``).  A null is written as an empty field; delivered files use an
empty field for "missing", so the default reader returns it as null, and
tables without nulls can be read keeping empty text as ''.  Files are always read with a declared
schema built from the role spec; inference is only offered for files
whose schema is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import tokens_to_null
from hedonic.sources.tables import Roles

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
}

#: Rows of a written file, some 100 MB of sale records.
FILE_ROWS = 250_000

CSV_WRITE_OPTIONS = {
    "maxRecordsPerFile": FILE_ROWS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "escape": '"',
}
CSV_READ_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "true",
}


def declared_schema(roles: Roles, columns: list[str] | None = None) -> T.StructType:
    """Schema of the sale columns from their declared value types."""
    names = columns or [a.name for a in roles.attributes]
    return T.StructType([T.StructField(n, _TYPES[roles.value_type(n) or "string"], True) for n in names])


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write CSV parts; ``mode='errorifexists'`` refuses an existing folder."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", header).csv(path)


# Null token for tables that hold no nulls but may hold empty strings.
NEVER_NULL = "\\N"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             empty_is_null: bool = True, spans_lines: bool = True) -> DataFrame:
    """Read CSV with a declared schema.  By default an empty field is null
    (as delivered files spell a missing value); with ``empty_is_null`` off,
    empty text stays '' (for tables that hold no nulls, such as run
    coefficient tables)."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", spans_lines).option("header", header).schema(schema)
    if not empty_is_null:
        reader = reader.option("nullValue", NEVER_NULL)
    return reader.csv(path)


def read_delivered_csv(spark: SparkSession, path: str, roles: Roles, columns: list[str] | None = None,
                       spans_lines: bool = True) -> DataFrame:
    """A delivered sale file: declared types, and the missing tokens NA and
    '' (and empty fields) as null in string columns; other text unchanged."""
    return tokens_to_null(read_csv(spark, path, declared_schema(roles, columns), spans_lines=spans_lines))


def read_csv_inferred(spark: SparkSession, path: str, spans_lines: bool = True) -> DataFrame:
    """Header and inferred types, for files whose schema is not declared."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", spans_lines)
    return reader.option("header", True).option("inferSchema", True).csv(path)


def read_run_parts(spark: SparkSession, root: str, schema: T.StructType, pattern: str = "run_*") -> DataFrame:
    """Every part file of every run folder under ``root``, tagged with the
    run folder's name."""
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", False)
        .option("nullValue", NEVER_NULL)
        .schema(schema)
        .csv(f"{root.rstrip('/')}/{pattern}")
    )
    run = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.select(run.alias("run"), *schema.fieldNames())


RUN_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)


def write_run(table: DataFrame, root: str, run: str, parts: int | None = None) -> str:
    """Write a coefficient table's variable, level and coefficient without a
    header to ``root/run``; fails when the run folder exists."""
    out = table.select("variable", "level", "coefficient")
    if parts:
        out = out.repartition(parts)
    path = f"{root.rstrip('/')}/{run}"
    write_csv(out, path, header=False, mode="errorifexists")
    return path
