"""Removal of lines that repeat across documents.

Every line gets a key.  Keys are dealt out by range and sorted with the
largest document first, so one stream over a partition sees the first
occurrence of a key before its repeats and keeps no more than two documents'
lines of it in memory.  The result is a compressed bitmap of kept lines per
document; texts are only touched when the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tables import materialize, read

BLANKS = b" \t\n\x0b\x0c\r"

_LINES = pa.schema(
    [("key_high", pa.int64()), ("key_low", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("line", pa.int32())]
)
_SEEN = _LINES.append(pa.field("open", pa.bool_()))


def _line_keys(min_chars: int):
    """Rows of ``_LINES`` for every line whose key has ``min_chars`` code points or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, texts, lines = [], [], [], []
            for doc, text_key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text"))):
                for number, line in enumerate((text or "").encode().lower().split(b"\n")):
                    key = line.strip(BLANKS)
                    if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key))
                        docs.append(doc)
                        texts.append(text_key)
                        lines.append(number)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *map(pa.array, (docs, texts, lines), _LINES.types[2:])],
                schema=_LINES,
            )

    return run


def _repeats(min_docs: int):
    """Lines to drop, from a partition sorted by key, then doc_id descending.

    A key that began in this partition is settled here.  The first key may
    have begun earlier and the last may go on: their lines, or the first
    ``min_docs`` documents that hold them, come out as open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first_key, held, docs, last_doc = None, None, [], [], None
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:2] != key:
                    key, held, docs, last_doc = row[:2], [], [], None
                    first_key = first_key or key
                if key == first_key:
                    out.append((*row, True))
                    continue
                if row[2] != last_doc:
                    last_doc = row[2]
                    if len(docs) < min_docs:
                        docs.append(last_doc)
                if len(docs) < min_docs:
                    held.append(row)
                else:
                    out += [(*r, False) for r in held if r[2] != docs[0]]
                    held = []
                    if row[2] != docs[0]:
                        out.append((*row, False))
            yield _rows(out)
        if key is not None and key != first_key:
            yield _rows([(*r, True) for r in held] or [(*key, doc, None, None, True) for doc in docs])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, _SEEN.types)], schema=_SEEN)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of dropped lines as compressed bitmaps: bit i is set where line i stays; lines beyond the end stay."""
    for batch in batches:
        packed = []
        for dropped in batch.column("dropped").to_pylist():
            keep = np.ones(-(-(max(dropped) + 1) // 8) * 8, np.uint8)
            keep[dropped] = 0
            packed.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array([len(d) for d in batch.column("dropped").to_pylist()], pa.int64()), pa.array(packed, pa.binary())],
            ["doc_id", "text_key", "n_dropped", "keep"],
        )


def keep_bitmaps(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Which lines of each document stay, as rows (doc_id, text_key, n_dropped, keep).

    A line's key is the line without ASCII blanks at its ends, A-Z
    lower-cased.  A key of at least ``min_chars`` code points that at least
    ``min_docs`` documents hold keeps its lines in the largest doc_id only.
    Documents that keep all lines have no row.  ``text_key`` (xxhash64 of the
    text) tells texts apart that share a doc_id; they count as one document.
    Rows without doc_id are kept whole and count nowhere.
    """
    lines = (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
        .mapInArrow(_line_keys(min_chars), "key_high long, key_low long, doc_id long, text_key long, line int")
    )
    order = ["key_high", "key_low", F.desc("doc_id"), "text_key", "line"]
    seen = materialize(
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_repeats(min_docs), "key_high long, key_low long, doc_id long, text_key long, line int, open boolean"),
        "repeated_lines",
    )
    key = ["key_high", "key_low"]
    # A partition has two open keys at most, so this side is small at any size of input.
    spread = (
        seen.where("open").groupBy(*key).agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("largest"))
    ).where(F.col("docs") >= min_docs)
    late = seen.where("open and line is not null").join(F.broadcast(spread), key).where("doc_id <> largest")
    dropped = seen.where("not open").select("doc_id", "text_key", "line").unionByName(late.select("doc_id", "text_key", "line"))
    return (
        dropped.groupBy("doc_id", "text_key")
        .agg(F.collect_set("line").alias("dropped"))
        .mapInArrow(_bitmaps, "doc_id long, text_key long, n_dropped long, keep binary")
    )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
                lines = text.split("\n")
                text = "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), batch.column("n_lines"), batch.column("n_dropped")],
            ["row", "text", "n_lines", "n_dropped"],
        )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Every row of ``docs`` with its repeated lines gone.

    Returns (row, text, n_lines, n_dropped): ``row`` holds the columns of
    ``docs`` but text, ``n_lines`` counts lines before dropping.  A null text
    stays null and counts as one empty line; a text whose lines all go
    becomes empty.  See :func:`keep_bitmaps` for the rule.
    """
    bitmaps = keep_bitmaps(docs, min_docs, min_chars)
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]).alias("row"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("text_key"),
        F.col("doc_id").cast("long").alias("doc_id"),
    )
    return (
        whole.join(bitmaps, ["doc_id", "text_key"], "left")
        .select(
            "row",
            "text",
            (F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))), F.lit(0)) + 1).cast("long").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
            "keep",
        )
        .mapInArrow(_kept, whole.select("row", "text").schema.add("n_lines", "long").add("n_dropped", "long"))
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    return drop_repeated_lines(read(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
