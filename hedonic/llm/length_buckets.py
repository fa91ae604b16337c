"""Training batches of texts of like length.

The global histogram of lengths decides the bucket bounds: dynamic programming
finds those with the least padding.  Inside a bucket, texts are numbered in
parallel and cut into batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.tables import materialize, read

#: A token: a run of letters and digits, or one other sign.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
#: Longest sequence; longer texts are cut into several.
MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536
#: Sequences that one task numbers, on average.
NUMBERED_ROWS = 100_000


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def best_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``counts[n]`` is the number of sequences of length n.  A bucket costs its
    bound times its sequences, so only lengths that occur can be bounds.  Of
    equally good choices the one with shorter last buckets is taken.
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return []
    below = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(float)
    cost = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    choices = []
    for _ in range(min(buckets, len(lengths))):
        after, choice = np.full(len(cost), np.inf), np.zeros(len(cost), int)
        after[0] = 0
        for end in range(1, len(cost)):
            total = cost[:end] + lengths[end - 1] * (below[end] - below[:end])
            choice[end] = end - 1 - np.argmin(total[::-1])
            after[end] = total[choice[end]]
        cost = after
        choices.append(choice)
    bounds, end = [], len(lengths)
    for choice in reversed(choices):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = choice[end]
    return bounds[::-1]


def pack_by_length(
    docs: DataFrame,
    length: Column | None = None,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Batches for every row of ``docs`` (doc_id, text).

    Returns a row per sequence: doc_id, piece (0, 1, ... for texts cut at
    ``max_length``), n_tokens, bucket_length (what it is padded to) and batch
    (a number within the bucket).  All batches but a bucket's last hold
    batch_tokens // bucket_length sequences, one at least.  ``length`` counts a
    row's tokens, by default :func:`token_count`.  A null or empty text has
    one row with n_tokens 0 and neither bucket nor batch.  Repeated rows are
    sequences of their own, a null doc_id is kept; other columns are ignored.
    """
    length = token_count(F.col("text").cast("string")) if length is None else length
    whole = docs.select(F.col("doc_id"), length.cast("long").alias("whole"))
    pieces = materialize(
        whole.select(
            "doc_id",
            "whole",
            F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("whole") / max_length) - 1, F.lit(0).cast("long")))).alias("piece"),
        ).select("doc_id", "piece", F.least(F.lit(max_length), F.col("whole") - F.col("piece") * max_length).alias("n_tokens")),
        "sequence_lengths",
    )
    # One row per length, at most max_length of them.
    counts = np.zeros(max_length + 1, np.int64)
    for row in pieces.groupBy("n_tokens").count().collect():
        counts[row.n_tokens] = row["count"]
    bounds = best_bounds(counts, buckets)
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= b, F.lit(b)) for b in bounds], F.lit(None).cast("int"))
    groups = int(counts.sum() // NUMBERED_ROWS) + 1
    pieces = pieces.select(
        "doc_id",
        "piece",
        "n_tokens",
        F.when(F.col("n_tokens") > 0, bucket).alias("bucket_length"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("dealt"),
    )
    group = ["bucket_length", "dealt"]
    before = (
        pieces.where("n_tokens > 0")
        .groupBy(*group)
        .agg(F.count("*").alias("rows"))
        .withColumn("before", F.sum("rows").over(Window.partitionBy("bucket_length").orderBy("dealt")) - F.col("rows"))
        .drop("rows")
    )
    number = F.row_number().over(Window.partitionBy(*group).orderBy("doc_id", "piece")) - 1 + F.col("before")
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    batched = (
        pieces.where("n_tokens > 0")
        .join(before, group)
        .select("doc_id", "piece", "n_tokens", "bucket_length", F.floor(number / per_batch).cast("long").alias("batch"))
    )
    empty = pieces.where("n_tokens = 0").select("doc_id", "piece", "n_tokens", "bucket_length", F.lit(None).cast("long").alias("batch"))
    return batched.unionByName(empty)


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length buckets and batches of all documents."""
    return pack_by_length(read(spark, data_dir, "documents"))
