"""Data-quality audits: missing-value profiles, structure audits, the
basement sum identity, level validation and schema checks.

Each audit is a single aggregation over the table, however many columns it
covers: wide ``agg`` expressions (partial aggregation on the map side, one
tiny row per partition shuffled) followed by an unpivot of the one-row
result into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import missing
from hedonic.operators.cleaning import BASEMENT_PARTS, BASEMENT_TOTAL, sum_identity_holds
from hedonic.sources.tables import Roles


def _unpivot_one_row(wide: DataFrame, names: list[str], fields: list[str], id_col: str = "column_name") -> DataFrame:
    """Turn a one-row result with columns ``<i>__<field>`` into one row per
    name, keeping the names' order in a ``_order`` column."""
    structs = [
        F.struct(
            F.lit(i).alias("_order"),
            F.lit(n).alias(id_col),
            *[F.col(f"`{i}__{f}`").alias(f) for f in fields],
        )
        for i, n in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_profile(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Missing values per column (null, or NA / '' in string columns)."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(missing(df, c)).alias(f"{i}__n_missing") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i).alias("_order"),
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("n_rows"),
            F.col(f"`{i}__n_missing`").alias("n_missing"),
        )
        for i, c in enumerate(names)
    ]
    out = wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
    out = out.withColumn(
        "share", F.when(F.col("n_rows") > 0, F.col("n_missing") / F.col("n_rows"))
    )
    if only_missing:
        out = out.where(F.col("n_missing") > 0)
    return out


def audit_absent_is_null(current: DataFrame, roles: Roles) -> DataFrame:
    """Per descriptor: rows whose structure size is 0, and how many of them
    still carry the descriptor."""
    names, aggs, structures = [], [], []
    for structure, (size, cols) in roles.structures().items():
        absent = F.col(size) == 0
        for c in cols:
            i = len(names)
            names.append(c)
            structures.append(structure)
            aggs += [
                F.count_if(absent).alias(f"{i}__n_absent"),
                F.count_if(absent & ~missing(current, c)).alias(f"{i}__n_present_when_absent"),
            ]
    out = _unpivot_one_row(current.agg(*aggs), names, ["n_absent", "n_present_when_absent"])
    mapping = F.create_map(*[x for n, s in zip(names, structures) for x in (F.lit(n), F.lit(s))])
    return out.select(
        F.element_at(mapping, F.col("column_name")).alias("structure"),
        "column_name",
        F.col("n_absent").cast("long"),
        F.col("n_present_when_absent").cast("long"),
    )


def audit_null_is_absent(current: DataFrame, roles: Roles) -> DataFrame:
    """Per descriptor: rows missing it, the largest size among them and how
    many of them have a size above 0."""
    names, aggs, structures = [], [], []
    for structure, (size, cols) in roles.structures().items():
        for c in cols:
            i = len(names)
            names.append(c)
            structures.append(structure)
            m = missing(current, c)
            aggs += [
                F.count_if(m).alias(f"{i}__n_missing"),
                F.max(F.when(m, F.col(size))).cast("long").alias(f"{i}__max_size_when_missing"),
                F.count_if(m & (F.col(size) > 0)).alias(f"{i}__n_missing_with_size"),
            ]
    out = _unpivot_one_row(
        current.agg(*aggs), names, ["n_missing", "max_size_when_missing", "n_missing_with_size"]
    )
    mapping = F.create_map(*[x for n, s in zip(names, structures) for x in (F.lit(n), F.lit(s))])
    return out.select(
        F.element_at(mapping, F.col("column_name")).alias("structure"),
        "column_name",
        F.col("n_missing").cast("long"),
        "max_size_when_missing",
        F.col("n_missing_with_size").cast("long"),
    )


def structural_violations(current: DataFrame, roles: Roles, key: str = "order_no") -> DataFrame:
    """Sales that have a structure (size above 0) but miss a descriptor."""
    found = []
    for structure, (size, cols) in roles.structures().items():
        n_missing = reduce(lambda a, b: a + b, [missing(current, c).cast("int") for c in cols])
        found.append(F.struct(F.lit(structure).alias("structure"), F.col(size).cast("long").alias("size"), n_missing.alias("n_missing")))
    each = current.select(key, F.explode(F.array(*found)).alias("_s")).select(key, "_s.*")
    return each.where((F.col("size") > 0) & (F.col("n_missing") > 0))


def sum_identity_check(current: DataFrame) -> DataFrame:
    """One row: rows, rows breaking the basement sum identity, and whether it holds."""
    return current.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~sum_identity_holds()).alias("n_violations"),
    ).select(
        F.col("n_rows").cast("long"),
        F.col("n_violations").cast("long"),
        (F.col("n_violations") == 0).alias("holds"),
    )


def sum_identity_violations(current: DataFrame, key: str = "order_no") -> DataFrame:
    """Rows whose basement parts do not add up to the total, or miss one."""
    parts_sum = reduce(lambda a, b: a + b, [F.col(p).cast("long") for p in BASEMENT_PARTS])
    return current.where(~sum_identity_holds()).select(
        key,
        *BASEMENT_PARTS,
        BASEMENT_TOTAL,
        (parts_sum - F.col(BASEMENT_TOTAL).cast("long")).alias("difference"),
    )


def validate_levels(sales: DataFrame, levels: DataFrame) -> DataFrame:
    """Coded values that are not a level of their column, with counts and
    whether trimming and case-folding maps them to exactly one level."""
    coded = [
        r["column_name"]
        for r in levels.select("column_name").distinct().collect()
        if r["column_name"] in sales.columns
    ]
    coded.sort()
    long = sales.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in coded])
        ).alias("_v")
    ).select("_v.*")
    present_values = long.where(F.col("value").isNotNull() & ~F.col("value").isin("NA", ""))
    counts = present_values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    # The level dictionary is small; adaptive execution broadcasts it after
    # measuring its size at run time.
    exact = levels.select("column_name", F.col("level").alias("value")).distinct()
    unknown = counts.join(exact, ["column_name", "value"], "left_anti")
    folded = levels.select("column_name", F.lower(F.trim(F.col("level"))).alias("_fold"), "level").distinct()
    matches = (
        unknown.withColumn("_fold", F.lower(F.trim(F.col("value"))))
        .join(folded, ["column_name", "_fold"], "left")
        .groupBy("column_name", "value", "n_rows")
        .agg(F.count("level").alias("_n_levels"))
    )
    return matches.select(
        "column_name", "value", F.col("n_rows").cast("long"), (F.col("_n_levels") == 1).alias("fixable")
    )


def schema_check(schema: T.StructType, attributes: DataFrame) -> DataFrame:
    """Compare a stored schema with the declared value types, by exact name."""
    spark = attributes.sparkSession
    stored = spark.createDataFrame(
        [(f.name, f.dataType.simpleString().lower()) for f in schema.fields],
        "column_name string, file_type string",
    )
    declared = attributes.select("column_name", F.col("value_type").alias("declared_type"))
    both = stored.join(declared, "column_name", "full_outer")
    status = (
        F.when(F.col("file_type").isNull(), "missing")
        .when(F.col("declared_type").isNull(), "extra")
        .when(F.col("file_type") == F.col("declared_type"), "ok")
        .otherwise("type_mismatch")
    )
    return both.select("column_name", "file_type", "declared_type", status.alias("status"))


def column_roles(schema: T.StructType, attributes: DataFrame) -> DataFrame:
    """Each stored column with its modelling role; unlisted columns and any
    role outside dropped/numeric/label/meta are categorical."""
    spark = attributes.sparkSession
    stored = spark.createDataFrame(
        [(f.name, i + 1) for i, f in enumerate(schema.fields)], "column_name string, position int"
    )
    roles = attributes.select("column_name", "model_role")
    joined = stored.join(roles, "column_name", "left")
    role = F.when(
        F.col("model_role").isin("dropped", "numeric", "label", "meta"), F.col("model_role")
    ).otherwise(F.lit("categorical"))
    return joined.select("column_name", "position", role.alias("role"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and stored column count of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
