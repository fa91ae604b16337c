"""Fingerprints of texts by winnowing.

Of the hashes of all runs of ``GRAM`` words, each window of ``WINDOW`` keeps
its smallest, the rightmost among equals, with its position.  Two texts that
share GRAM + WINDOW - 1 words in a row share a kept hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.arrays import indexes, let
from hedonic.llm.tables import read

GRAM = 3
#: A power of two: the minimum over a window comes from doubling.
WINDOW = 8
#: A kept value is hash * 2^POSITION_BITS + (largest position - position): the smallest is the rightmost of equal hashes.
POSITION_BITS = 24


def winnow(text: Column) -> Column:
    """Kept values of a text, by position.  A text with fewer than ``GRAM`` words is one gram; one without words has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    limit = 1 << POSITION_BITS

    def grams(hashes: Column) -> Column:
        mixed = lambda at: F.xxhash64(*[F.get(hashes, at + i) for i in range(GRAM)])
        # Positions repeat beyond 2^POSITION_BITS words; only ties between equal hashes feel it.
        value = lambda at: F.shiftrightunsigned(mixed(at), POSITION_BITS + 1) * limit + (limit - 1 - at % limit)
        return F.transform(indexes(F.when(F.size(hashes) > 0, F.greatest(F.size(hashes) - GRAM + 1, F.lit(1)))), value)

    def widened(step: int):
        """Minima over windows twice as wide; what fits in no full window is one window."""
        full = lambda values: F.transform(indexes(F.size(values) - step), lambda at: F.least(F.get(values, at), F.get(values, at + step)))
        return lambda values: F.when((F.size(values) > step) | (F.size(values) == 0), full(values)).otherwise(F.array(F.array_min(values)))

    least = let(F.transform(words, lambda w: F.xxhash64(w)), grams)
    for power in range(int(math.log2(WINDOW))):
        least = let(least, widened(1 << power))
    return F.array_distinct(least)


def kept_hashes(kept: Column) -> Column:
    """The distinct hashes of kept values."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, POSITION_BITS)))


def kept_text(kept: Column) -> Column:
    """Kept values as hash:position, comma-joined, hashes in hexadecimal."""
    limit = 1 << POSITION_BITS
    return F.array_join(
        F.transform(kept, lambda v: F.concat(F.lower(F.hex(F.shiftright(v, POSITION_BITS))), F.lit(":"), (limit - 1 - v % limit).cast("string"))), ","
    )


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes among all hashes of two sets; 1 for two empty sets."""
    shared = F.size(F.array_intersect(one, other))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(
        shared / F.greatest(F.size(one) + F.size(other) - shared, F.lit(1))
    ).cast("double")


def fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with n_chars, the kept values and their hashes.

    A null text is empty; equal texts have equal fingerprints.  Rows repeat as
    they do in ``docs``; other columns are ignored.
    """
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id", "text", F.length("text").cast("long").alias("n_chars"), winnow(F.col("text")).alias("kept")
    )


def with_next(prints: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of :func:`fingerprint` with next_text and next_kept of the row that follows by doc_id and text.

    The first row follows the last; a null doc_id comes first.  ``docs`` is
    what ``prints`` was made of.  Rows are cut into about as many ranges of
    doc_id as a range has rows, so neither a range nor the list of first rows
    grows with the whole table.
    """
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("rows")).first()
    width = max(1, math.ceil((int(ends.high or 0) - int(ends.low or 0) + 1) / math.sqrt(max(ends.rows, 1))))
    part = F.coalesce(F.floor((F.col("doc_id") - F.lit(ends.low)) / width), F.lit(-1)).alias("range")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    # One task orders the numbers of the ranges; texts join afterwards.
    by_range = Window.orderBy("range")
    order = docs.select(part).distinct().select("range", F.coalesce(F.lead("range").over(by_range), F.first("range").over(by_range)).alias("later"))
    following = (
        docs.select(part.alias("later"), "doc_id", text)
        .groupBy("later")
        .agg(F.min(F.struct("doc_id", "text"))["text"].alias("later_text"))
        .join(order, "later")
        .select("range", "later_text", winnow(F.col("later_text")).alias("later_kept"))
    )
    in_range = Window.partitionBy("range").orderBy("doc_id", "text")
    return (
        prints.select("*", part)
        .withColumns({"next_text": F.lead("text").over(in_range), "next_kept": F.lead("kept").over(in_range)})
        .join(following, "range")
        .withColumns({"next_text": F.coalesce("next_text", "later_text"), "next_kept": F.coalesce("next_kept", "later_kept")})
        .drop("range", "later_text", "later_kept")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their texts after an edit.

    The edit replaces the last quarter of a text by the beginning of the next
    document, which shows how far a fingerprint follows a partial change.
    """
    docs = read(spark, data_dir, "documents")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring(F.col("next_text"), F.lit(1), quarter)
    )
    return (
        with_next(fingerprint(docs), docs)
        .select("doc_id", "n_chars", "kept", "next_kept", edited.alias("edited"))
        .select("*", winnow(F.col("edited")).alias("edited_kept"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            kept_text(F.col("kept")).alias("fingerprint"),
            kept_text(F.col("edited_kept")).alias("edited_fingerprint"),
            likeness(kept_hashes(F.col("kept")), kept_hashes(F.col("edited_kept"))).alias("near_edited"),
            likeness(kept_hashes(F.col("kept")), kept_hashes(F.col("next_kept"))).alias("near_next"),
        )
    )
