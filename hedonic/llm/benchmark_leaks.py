"""Benchmark passages inside documents, found by spaced seeds.

A seed is a window of words of which a mask ignores some, so a passage with
single words replaced still shares seeds with the original.  Documents and
benchmark items are joined on the hashes of their seeds; each hit fixes how an
item lies over a document.  The words there are compared one by one, and those
that inserted or missing words have moved are found by runs of three nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.arrays import indexes, let
from hedonic.llm.tables import read

#: Words at a 0 may differ.
MASKS = ("110110101", "101011011")
SPAN = 9
#: Words in a row that count as the item's own where they stand near their places.
RUN = 3
#: Words of an item that a document may quote in one passage; a word that differs inside it takes away four.
PASSAGE = 13
MISSING = 4
#: Words from which an item shorter than a seed can leak inside a text; a shorter one must be the whole text.
QUOTABLE = 4
#: Letters of scripts written without blanks: each counts as a word.  All stand from U+0E00 on; the
#: range comes first, as looking up a letter's script is slow.
UNSPACED = r"[\x{0E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
#: Seeds of the benchmark up to which they are sent to every task; more are joined by shuffling.
BROADCAST_SEEDS = 2_000_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; single letters of scripts without blanks."""
    text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    text = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seed_rows(table: DataFrame, key: str, at: str) -> DataFrame:
    """Every seed of each text (key, at, seed), one row per first word and mask.

    Words are exploded before their hashes are put together, so that this and
    the search for the seeds run as generated code."""
    hashes = F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w))
    starts = table.select(key, hashes.alias("words")).select(key, "words", F.explode(indexes(F.size("words") - SPAN + 1)).alias(at))
    seeds = [F.xxhash64(F.lit(mask), *[F.get("words", F.col(at) + i) for i, bit in enumerate(mask) if bit == "1"]) for mask in MASKS]
    return starts.select(key, at, F.explode(F.array(*seeds)).alias("seed"))


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Places (doc_id, item_id, start_word) of items too short for a seed, which must
    stand there word for word; None without such items."""
    short = items.select("item_id", plain_words(F.col("text")).alias("words")).where(f"size(words) between 1 and {SPAN - 1}")
    lengths = [r[0] for r in short.select(F.size("words")).distinct().collect()]
    if not lengths:
        return None

    def passages(words: Column, n: int) -> Column:
        starts = indexes(F.when((F.size(words) == n) | F.lit(n >= QUOTABLE), F.size(words) - n + 1).otherwise(0))
        return F.transform(starts, lambda at: F.struct(at.alias("start_word"), F.xxhash64(F.slice(words, at + 1, n)).alias("whole")))

    short = short.select("item_id", F.xxhash64("words").alias("whole"))
    if short.count() <= BROADCAST_SEEDS:
        short = F.broadcast(short)
    every = let(plain_words(F.col("text")), lambda words: F.flatten(F.array(*[passages(words, n) for n in lengths])))
    return docs.select("doc_id", F.inline(every)).join(short, "whole").select("doc_id", "item_id", "start_word")


def _runs(words: Column) -> Column:
    """Hashes of every ``RUN`` words in a row."""
    return let(
        words, lambda of: F.transform(indexes(F.size(of) - RUN + 1), lambda at: F.xxhash64(*[F.get(of, at + i) for i in range(RUN)]))
    )


def _agreement(place: Column, words: Column) -> Column:
    """How an item agrees with a document around a place: (overlap, in_place, passage).

    A word agrees if it stands in its place, or in a run of three that stands
    up to a quarter of the item away.  ``passage`` counts the agreeing words
    of the best passage, less ``MISSING`` for each other word in it.
    """
    item, start = place["item_words"], place["start_word"]
    n = F.size(item)
    near = F.ceil(n / 4).cast("int")
    first = F.greatest(start - near, F.lit(0))
    around = F.slice(words, first + 1, F.greatest(start + n + near - first, F.lit(0)))
    in_place = F.transform(item, lambda word, i: F.coalesce(word == F.get(words, start + i), F.lit(False)))
    moved = let(_runs(around), lambda there: F.transform(_runs(item), lambda run: F.array_contains(there, run)))

    def judged(sides: Column) -> Column:
        in_run = lambda i: F.coalesce(*[F.when(F.get(sides["moved"], i - back), True) for back in range(RUN)], F.lit(False))
        agrees = F.transform(sides["in_place"], lambda same, i: same | in_run(i))
        return let(
            agrees,
            lambda flags: F.struct(
                (F.size(F.filter(flags, lambda f: f)) / n).alias("overlap"),
                F.size(F.filter(sides["in_place"], lambda f: f)).alias("in_place"),
                _best_passage(flags).alias("passage"),
            ),
        )

    return let(F.struct(in_place.alias("in_place"), moved.alias("moved")), judged)


def _best_passage(agrees: Column) -> Column:
    def add(state: Column, same: Column) -> Column:
        return let(
            F.greatest(state["now"] + F.when(same, 1).otherwise(-MISSING), F.lit(0)),
            lambda now: F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best")),
        )

    return F.aggregate(agrees, F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), add)["best"]


def leaked_items(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain: (doc_id, item_id, start_word, n_words, overlap).

    An item is found where one seed is whole and around it the document holds
    at least ``overlap`` of its words, single words inserted or missing
    included, or a passage of at least ``PASSAGE`` of them.  The best place is
    given, with the share of the item's words found there.
    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Items of
    fewer than nine words have no seed and are found where they stand word for
    word; with fewer than ``QUOTABLE`` words, only as a whole text.  Null and
    empty texts hold nothing; rows without doc_id or item_id are left out;
    repeated rows change nothing.  Other columns are ignored.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    item_seeds = _seed_rows(items, "item_id", "item_at").distinct()
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    places = (
        _seed_rows(docs, "doc_id", "doc_at")
        .join(item_seeds, "seed")
        .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("start_word"))
    )
    whole = _whole_items(docs, items)
    places = (places if whole is None else places.unionByName(whole)).distinct()
    # Only documents with a hit are read for their words.
    of_item = items.select("item_id", plain_words(F.col("text")).alias("item_words"))
    aligned = (
        places.join(of_item, "item_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "start_word", "item_words")).alias("places"))
        .join(docs, "doc_id")
        .select("doc_id", plain_words(F.col("text")).alias("words"), "places")
    )
    best = F.max(F.struct("overlap", "in_place", F.negative("start_word").alias("before"), "n_words"))
    return (
        aligned.select(
            "doc_id",
            F.explode(
                F.transform(
                    "places",
                    lambda p: F.struct(p["item_id"], p["start_word"], F.size(p["item_words"]).alias("n_words"), _agreement(p, F.col("words")).alias("found")),
                )
            ).alias("place"),
        )
        .select("doc_id", "place.*")
        .toDF("doc_id", "item_id", "start_word", "n_words", "found")
        .select("doc_id", "item_id", "start_word", "n_words", "found.*")
        .where((F.col("overlap") >= overlap) | (F.col("passage") >= PASSAGE))
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", F.negative("best.before").alias("start_word"), "best.n_words", "best.overlap")
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside all documents."""
    return leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
