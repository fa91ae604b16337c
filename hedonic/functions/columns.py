"""Column expressions shared by every job.

Delivered records spell a missing value three ways: null, the text ``NA``
and the empty string.  These helpers give one definition of "missing",
of a categorical value as text, and of the stable key hash used for the
train/holdout split and the cross-validation folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that mean "missing" in delivered string columns (compared exactly).
MISSING_TOKENS = ("NA", "")

# Label given to a missing categorical value when profiling.
UNKNOWN_LEVEL = "UNKNOWN"

# Seed text and training share of the holdout split (66 / 34 with seed 961228).
SPLIT_SEED = "961228"
TRAIN_SHARE = 0.66
HASH_BUCKETS = 10000


def is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is null or, for a string column, exactly NA or ''."""
    c = F.col(name)
    if is_string_column(df, name):
        return c.isNull() | c.isin(*MISSING_TOKENS)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def tokens_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the missing tokens of string columns into nulls; other values stay."""
    targets = set(columns) if columns is not None else set(df.columns)
    exprs = []
    for field in df.schema.fields:
        name = field.name
        if name in targets and isinstance(field.dataType, T.StringType):
            c = F.col(name)
            exprs.append(F.when(c.isin(*MISSING_TOKENS), F.lit(None)).otherwise(c).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def level_text(df: DataFrame, name: str, unknown: str | None = UNKNOWN_LEVEL) -> Column:
    """A categorical value as text (integer codes in decimal).

    With ``unknown`` set, a missing value becomes that label; otherwise it
    stays null.
    """
    text = F.col(name).cast("string")
    if unknown is None:
        return F.when(missing(df, name), F.lit(None).cast("string")).otherwise(text)
    return F.when(missing(df, name), F.lit(unknown)).otherwise(text)


def key_hash_bucket(key: Column, seed: str, buckets: int = HASH_BUCKETS) -> Column:
    """Bucket in [0, buckets) from the first 8 hex digits of md5('<seed>:<key>').

    A fixed function of the key alone, so membership does not depend on
    partitioning, row order or other rows.
    """
    digest = F.md5(F.concat(F.lit(seed + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)


def split_label(key: Column, seed: str = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' or 'holdout' by the stable key hash."""
    threshold = int(round(train_share * HASH_BUCKETS))
    return F.when(key_hash_bucket(key, seed) < threshold, F.lit("train")).otherwise(F.lit("holdout"))


def fold_number(key: Column, n_folds: int = 2, seed: str = SPLIT_SEED + ":fold") -> Column:
    """Cross-validation fold from a key hash salted apart from the split hash."""
    return (key_hash_bucket(key, seed) % F.lit(n_folds)).cast("int")


def safe_ln(c: Column) -> Column:
    """Natural log of a positive value; null for null, zero or negative."""
    x = c.cast("double")
    return F.when(x > 0, F.log(x))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
