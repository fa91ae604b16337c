"""Delivery-level operators: current version of each sale, late deliveries,
and the merge of the cell-correction feed.

All of them partition by the sale key ``order_no``.  A sale has a handful
of deliveries and corrections at most, so these shuffles are free of hot
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import MISSING_TOKENS
from hedonic.sources.tables import Roles

KEY = "order_no"
ARRIVAL = "recorded_at"

# Columns a correction may not set: the keys and the arrival time.
PROTECTED_COLUMNS = ("order_no", "pid", "recorded_at")

# A digit run with optional thousands separators, e.g. 1234 or 1,234,567.
INTEGER_TEXT = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"


def latest_records(sales: DataFrame, count_column: str | None = None) -> DataFrame:
    """One row per sale: the delivery with the greatest ``recorded_at``.

    Rows equal in key and arrival time are copies, so ties need no rule.
    With ``count_column`` the number of deliveries of the sale is added.

    The newest one is told by having none before it.  A limit on the row number
    would also make every task sort its whole records before the shuffle, and spill
    them, though few deliveries of a sale meet there.
    """
    by_key = Window.partitionBy(KEY)
    newest_first = by_key.orderBy(F.col(ARRIVAL).desc())
    marked = sales.withColumn("_newer", F.lag(F.lit(True)).over(newest_first))
    if count_column:
        marked = marked.withColumn(count_column, F.count(F.lit(1)).over(by_key))
    return marked.where(F.col("_newer").isNull()).drop("_newer")


def _delay_days() -> Column:
    """Whole days from the start of a delivery's sale month to its arrival; null without a valid month."""
    month = F.when(F.col("mo_sold").between(1, 12), F.col("mo_sold"))
    start = F.make_timestamp(F.col("yr_sold"), month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    micros = F.unix_micros(F.col(ARRIVAL)) - F.unix_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def arrival_status(late_after_days: int = 92) -> Column:
    """``early`` for a delivery before its sale month began, ``late`` for one more
    than ``late_after_days`` after that; null for others."""
    return F.when(_delay_days() < 0, "early").when(_delay_days() > late_after_days, "late")


def late_records(sales: DataFrame, late_after_days: int = 92) -> DataFrame:
    """Deliveries that arrived more than ``late_after_days`` after the start of
    their sale month, or before it began."""
    flagged = sales.select(
        KEY, ARRIVAL, "yr_sold", "mo_sold", _delay_days().alias("delay_days"), arrival_status(late_after_days).alias("status")
    ).where("status is not null")
    # Copies share key and arrival time; dedupe after the filter so only the
    # few flagged rows are shuffled.
    return flagged.dropDuplicates([KEY, ARRIVAL])


def _normalised_name(c):
    return F.regexp_replace(F.lower(F.trim(c)), " ", "_")


def classify_corrections(
    corrections: DataFrame, sale_keys: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Every distinct correction with its target column, parsed value and
    validity.

    ``sale_keys`` holds the distinct ``order_no`` of the current records;
    ``attributes`` is the role table.  Output columns: correction_id,
    order_no, column_name, new_value (as delivered), target, value_type,
    value (normalised text, null meaning "set missing"), corrected_at and
    reason (null when valid, else unknown_sale, unknown_column or
    bad_value, the first that holds).
    """
    messages = corrections.dropDuplicates(["correction_id"])
    allowed = (
        attributes.where(~F.col("column_name").isin(*PROTECTED_COLUMNS))
        .select(F.col("column_name").alias("target"), "value_type")
    )
    keys = sale_keys.select(F.col(KEY).alias("_sale")).distinct()
    with_target = (
        messages.withColumn("_norm", _normalised_name(F.col("column_name")))
        .join(allowed, F.col("_norm") == F.col("target"), "left")
        .join(keys, F.col(KEY) == F.col("_sale"), "left")
    )
    raw = F.col("new_value")
    is_null_token = raw.isNull() | raw.isin(*MISSING_TOKENS)
    trimmed = F.trim(raw)
    is_integer_type = F.col("value_type").isin("int", "bigint")
    integer_text = F.regexp_replace(trimmed, ",", "")
    integer_value = F.when(trimmed.rlike(INTEGER_TEXT), integer_text)
    parsed_integer = F.when(
        F.col("value_type") == "int", F.expr("try_cast(_int_text AS INT)").cast("string")
    ).otherwise(F.expr("try_cast(_int_text AS BIGINT)").cast("string"))
    staged = with_target.withColumn("_int_text", integer_value)
    value = (
        F.when(is_null_token, F.lit(None).cast("string"))
        .when(is_integer_type, parsed_integer)
        .otherwise(raw)
    )
    parses = is_null_token | ~is_integer_type | parsed_integer.isNotNull()
    reason = (
        F.when(F.col("_sale").isNull(), "unknown_sale")
        .when(F.col("target").isNull(), "unknown_column")
        .when(~parses, "bad_value")
    )
    return staged.select(
        "correction_id",
        KEY,
        "column_name",
        "new_value",
        "target",
        "value_type",
        value.alias("value"),
        "corrected_at",
        reason.alias("reason"),
    )


def winning_corrections(classified: DataFrame) -> DataFrame:
    """Per (order_no, target) the valid correction with the greatest
    corrected_at, ties by the greater correction_id."""
    valid = classified.where(F.col("reason").isNull())
    return valid.groupBy(KEY, "target").agg(
        F.max(F.struct("corrected_at", "correction_id", "value")).alias("_win")
    ).select(
        KEY,
        "target",
        F.col("_win.corrected_at").alias("corrected_at"),
        F.col("_win.correction_id").alias("correction_id"),
        F.col("_win.value").alias("value"),
    )


def apply_corrections(
    current: DataFrame, winners: DataFrame, classified: DataFrame, roles: Roles
) -> DataFrame:
    """Overwrite each corrected cell of ``current`` with its winning value and
    add ``n_corrections`` (distinct valid corrections of the sale)."""
    per_sale = winners.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("target", "value"))).alias("_fix")
    )
    counts = (
        classified.where(F.col("reason").isNull())
        .groupBy(KEY)
        .agg(F.countDistinct("correction_id").alias("n_corrections"))
    )
    joined = current.join(per_sale, KEY, "left").join(counts, KEY, "left")
    exprs = []
    for field in current.schema.fields:
        name = field.name
        if name in PROTECTED_COLUMNS or roles.value_type(name) is None:
            exprs.append(F.col(name))
            continue
        fixed = F.element_at(F.col("_fix"), F.lit(name)).cast(field.dataType)
        has_fix = F.coalesce(F.map_contains_key(F.col("_fix"), F.lit(name)), F.lit(False))
        exprs.append(F.when(has_fix, fixed).otherwise(F.col(name)).alias(name))
    exprs.append(F.coalesce(F.col("n_corrections"), F.lit(0)).cast("long").alias("n_corrections"))
    return joined.select(*exprs)


def correct_sales(
    sales: DataFrame, corrections: DataFrame, attributes: DataFrame, roles: Roles
) -> tuple[DataFrame, DataFrame]:
    """(corrected current records, rejected corrections)."""
    current = latest_records(sales)
    classified = classify_corrections(corrections, current.select(KEY), attributes)
    winners = winning_corrections(classified)
    corrected = apply_corrections(current, winners, classified, roles)
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "correction_id", KEY, "column_name", "new_value", "reason"
    )
    return corrected, rejects
