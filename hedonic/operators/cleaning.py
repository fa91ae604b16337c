"""Cleaning rules and the ordered repair recipe.

Each rule is a ``DataFrame -> DataFrame`` projection or filter, so the
recipe is one lazy Catalyst plan: Spark fuses the filters and projections
into a single pass.  Audits are ordinary
aggregates over the same plan (see ``quality``); they run before the fills
that would hide a violation.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import UNKNOWN_LEVEL, level_text, missing, tokens_to_null
from hedonic.operators.records import latest_records
from hedonic.sources.tables import Roles

# The impossible garage year the recipe removes.
IMPOSSIBLE_GARAGE_YEAR = 2207

# Basement area parts and their total.
BASEMENT_PARTS = ("bsmtfin_sf_1", "bsmtfin_sf_2", "bsmt_unf_sf")
BASEMENT_TOTAL = "total_bsmt_sf"

# Bath counts that are zero when there is no basement.
BASEMENT_BATHS = ("bsmt_full_bath", "bsmt_half_bath")

# Level collapsing used when profiling: column -> (kept levels, other label,
# output column).  Values are kept only when they equal a listed level.
COLLAPSE_RULES = {
    "exterior_1st": (("VinylSd", "Wd Sdng", "MetalSd", "Plywood", "HdBoard"), "Other", "exterior_1st_grouped"),
    "exterior_2nd": (("VinylSd", "Wd Sdng", "MetalSd", "Plywood", "HdBoard"), "Other", "exterior_2nd_grouped"),
    "electrical": (("SBrkr",), "Other", "electrical"),
    "lot_shape": (("Reg",), "IR", "lot_shape"),
    "ms_zoning": (("RL", "RM", "FV"), "Other", "ms_zoning"),
    "paved_drive": (("Y",), "N/P", "paved_drive"),
    "roof_style": (("Gable", "Hip"), "Other", "roof_style"),
    "sale_condition": (("Normal", "Partial", "Abnorml"), "Other", "sale_condition"),
    "sale_type": (("New",), "Not New", "sale_type"),
}


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; rows where the column is null are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def exclude_keys(df: DataFrame, keys: DataFrame, key: str = "order_no") -> DataFrame:
    """Drop rows whose key appears in ``keys`` (an anti join; repeats in the
    key list count once)."""
    return df.join(keys.select(key).distinct(), key, "left_anti")


def fill_constants(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Give each column's missing values (null, NA, '') its own label."""
    return df.withColumns(
        {c: F.when(missing(df, c), F.lit(v)).otherwise(F.col(c)) for c, v in labels.items()}
    )


def fill_categoricals(df: DataFrame, columns: list[str], unknown: str = UNKNOWN_LEVEL) -> DataFrame:
    """Every listed column as text, missing as ``unknown``."""
    return df.withColumns({c: level_text(df, c, unknown) for c in columns})


def fill_from_column(df: DataFrame, name: str, source: str, fallback: str) -> DataFrame:
    """``name`` = ``source`` where present, else ``fallback``: a deliberate
    cross-column fill; both inputs stay as they are."""
    return df.withColumn(name, F.coalesce(F.col(source), F.col(fallback)))


def fill_structural(df: DataFrame, roles: Roles) -> DataFrame:
    """Missing structure descriptors get the structure's absent label,
    whatever the size column says."""
    return fill_constants(df, roles.absent_labels(structural=True))


def patch_zero_basement_baths(df: DataFrame, flag: str | None = None) -> DataFrame:
    """Missing basement bath counts become 0 where the basement total is 0."""
    no_basement = F.col(BASEMENT_TOTAL) == 0
    out = df
    if flag:
        out = out.withColumn(
            flag,
            F.coalesce(no_basement & _any([F.col(c).isNull() for c in BASEMENT_BATHS]), F.lit(False)),
        )
    return out.withColumns(
        {c: F.when(no_basement & F.col(c).isNull(), F.lit(0)).otherwise(F.col(c)) for c in BASEMENT_BATHS}
    )


def sum_identity_holds(parts=BASEMENT_PARTS, total=BASEMENT_TOTAL) -> Column:
    """Parts add up to the total exactly; any missing operand is a break."""
    s = reduce(lambda a, b: a + b, [F.col(p).cast("long") for p in parts])
    return F.coalesce(s == F.col(total).cast("long"), F.lit(False))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows with a value in every listed column."""
    return df.where(~_any([missing(df, c) for c in columns]))


def collapse_levels(df: DataFrame, rules: dict = COLLAPSE_RULES) -> DataFrame:
    """Keep listed levels exactly; everything else, missing included, becomes
    the rule's catch-all label."""
    return df.withColumns(
        {
            out: F.when(F.col(c).isin(*keep), F.col(c)).otherwise(F.lit(other))
            for c, (keep, other, out) in rules.items()
        }
    )


def structure_violation(df: DataFrame, size: str, descriptors: list[str]) -> Column:
    """The structure is present (size above 0) but a descriptor is missing."""
    return (F.col(size) > 0) & _any([missing(df, c) for c in descriptors])


def _any_null(columns) -> Column:
    return _any([F.col(c).isNull() for c in columns])


@dataclass(frozen=True)
class Repair:
    """One step of the repair recipe: rows that stay, then values for nulls."""

    keep: Column | None = None
    fills: dict[str, Column] = field(default_factory=dict)


def _labels(labels: dict[str, str]) -> dict[str, Column]:
    return {c: F.lit(v) for c, v in labels.items()}


def repairs(roles: Roles) -> list[Repair]:
    """The repair recipe, step by step:
      1 drop the impossible garage year (null years kept)
      2 label simple absences (alley, fence, fireplace, misc feature)
      3 drop garages with a missing descriptor, then label 'No Garage'
      4 drop rows whose basement parts do not add up to the total
      5 zero missing basement baths where there is no basement
      6 drop basements with a missing descriptor, then label 'No Basement'
      7 drop rows missing any modelled column

    The steps expect null as the only missing value, so each refers to a
    column once and the optimizer inlines them into one filter and
    projection without the expressions growing from step to step.
    """
    structures = roles.structures()
    garage_size, garage_cols = structures.get("garage", ("garage_area", []))
    basement_size, basement_cols = structures.get("basement", (BASEMENT_TOTAL, []))
    absent = roles.absent_labels()

    def complete(size: str, descriptors: list[str]) -> Column:
        return ~F.coalesce((F.col(size) > 0) & _any_null(descriptors), F.lit(False))

    no_basement = F.when(F.col(BASEMENT_TOTAL) == 0, F.lit(0))
    return [
        Repair(keep=~F.col("garage_yr_blt").eqNullSafe(F.lit(IMPOSSIBLE_GARAGE_YEAR))),
        Repair(fills=_labels(roles.absent_labels(structural=False))),
        Repair(complete(garage_size, garage_cols), _labels({c: absent[c] for c in garage_cols})),
        Repair(keep=sum_identity_holds()),
        Repair(fills={c: no_basement for c in BASEMENT_BATHS}),
        Repair(complete(basement_size, basement_cols), _labels({c: absent[c] for c in basement_cols})),
        Repair(keep=~_any_null(roles.modelled)),
    ]


def _fill(df: DataFrame, fills: dict[str, Column]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), v) for c, v in fills.items()}) if fills else df


def clean_stages(sales: DataFrame, roles: Roles) -> list[DataFrame]:
    """One DataFrame per stage: the latest delivery per sale with NA and ''
    as null, then the table after each of the ``repairs``.

    A repair looks at one record only, so every delivery is repaired and judged
    before the latest is chosen.  The shuffle then carries the columns that a job
    uses, not all those that the rules read.  A delivery that fails a rule takes part,
    as it may replace an earlier one that does not."""
    marked = repair_stages(sales, roles, mark="_kept")
    return [latest_records(stage).where("_kept").drop("_kept") for stage in marked]


def repair_stages(current: DataFrame, roles: Roles, mark: str | None = None) -> list[DataFrame]:
    """``clean_stages`` of records that are the latest of their sales already.

    With ``mark`` all records stay, and that column tells those that the steps keep."""
    start = tokens_to_null(current)
    stages = [start.withColumn(mark, F.lit(True)) if mark else start]
    for step in repairs(roles):
        kept = stages[-1]
        if step.keep is not None:
            kept = kept.withColumn(mark, F.col(mark) & step.keep) if mark else kept.where(step.keep)
        stages.append(_fill(kept, step.fills))
    return stages


def nulls_by_stage(df: DataFrame, steps: list[Repair]) -> DataFrame:
    """Rows and nulls per column before the first step and after each one.

    The rows are read once: each is marked with the last stage it reaches,
    and nulls are counted per mark, before and (for filled columns) after the
    step that fills them.  A stage holds the rows of all marks from its own on,
    so its counts are sums over those few result rows.  A column may be filled
    by one step only."""
    filled_at = {}
    for k, step in enumerate(steps, 1):
        for c in step.fills:
            if filled_at.setdefault(c, k) != k:
                raise ValueError(f"{c} is filled by steps {filled_at[c]} and {k}")
    names = df.columns
    before = {c: f"_null_{names.index(c)}" for c in filled_at}
    rows = df.withColumns({b: F.col(c).isNull() for c, b in before.items()}).withColumn("_reached", F.lit(0))
    for k, step in enumerate(steps, 1):
        stays = F.col("_reached") == k - 1
        if step.keep is not None:
            stays &= step.keep
        rows = _fill(rows.withColumn("_reached", F.when(stays, k).otherwise(F.col("_reached"))), step.fills)
    counted = [F.count_if(F.col(c).isNull()).alias(f"_after_{i}") for i, c in enumerate(names)]
    counted += [F.count_if(F.col(b)).alias(b) for b in before.values()]
    marks = rows.groupBy("_reached").agg(F.count(F.lit(1)).alias("_rows"), *counted)

    def nulls(i: int, c: str) -> Column:
        after = F.col(f"_after_{i}")
        return F.when(F.col("stage") < filled_at[c], F.col(before[c])).otherwise(after) if c in before else after

    profile = F.array(*[F.struct(F.lit(c).alias("column_name"), nulls(i, c).alias("n")) for i, c in enumerate(names)])
    # A mark counts for every stage up to it; the stages that no row reaches still get their zeros.
    stages = df.sparkSession.range(len(steps) + 1).select(F.col("id").cast("int").alias("stage"))
    of_stage = F.broadcast(stages).join(marks, F.col("_reached") >= F.col("stage"), "left")
    return (
        of_stage.select("stage", F.coalesce("_rows", F.lit(0)).alias("_rows"), F.inline(profile))
        .groupBy("stage", "column_name")
        .agg(F.sum("_rows").alias("n_rows"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_missing"))
    )


def clean_table(sales: DataFrame, roles: Roles) -> DataFrame:
    """The clean modelling table: all sale columns and types, surviving rows."""
    return clean_stages(sales, roles)[-1]


def prepare_listings(listings: DataFrame, roles: Roles) -> DataFrame:
    """Listings awaiting a price, repaired the way the clean table is but
    without dropping rows: tokens to null and absent labels filled."""
    return fill_constants(tokens_to_null(listings), roles.absent_labels())
