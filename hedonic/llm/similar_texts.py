"""Near-duplicate texts: an exact n-gram Jaccard join by PartEnum signatures.

Two texts link when the Jaccard similarity of their shingle sets reaches the
threshold.  Sets are put in size bands.  Within a band a link allows at most k
differing shingles, so the hashed shingle domain is cut into more parts than k
can spoil: some part holds one difference at most, and leaving out one of its
three cells gives a projection on which both sets agree.  The hash of every
such projection is a signature; linked sets share at least one.

Sets with a shared signature are first compared by small histograms of their
shingles, whose distance never exceeds the sets' own, so passing it loses no
link.  Sets that pass, directly or through others, form a candidate cluster;
each cluster is compared exactly, in blocks of bounded size, by
counting common shingles.  Blocks of a large cluster meet only as far as their
texts aren't linked yet, so many near copies of one text take work in
proportion to their number.  Equal sets are one node, so copies aren't compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.components import connected_components
from hedonic.llm.tables import materialize, read, sent_if_small
from hedonic.llm.words import mix, shingle_sets

#: Cells of a part; a signature leaves out one of them.
CELLS = 3
#: Projections with fewer shingles than this say little; they are left out where the guarantee allows.
THIN = 2
#: Sets that share a signature up to which their histograms are compared; more are taken as candidates without.
COMPARED_SETS = 20_000
#: Shingles of the texts compared in one piece of work, on average.
BLOCK_SHINGLES = 1_000_000
#: Texts of a block, on average: two blocks are compared in a matrix of a few hundred MB at most.
BLOCK_TEXTS = 2_500
#: One of so many texts of a block stands in all blocks of its cluster.
ALL_BLOCKS_SHARE = 16
#: Rows of that matrix that are judged at once.
JUDGED_ROWS = 256


@lru_cache(maxsize=None)
def band_floor(band: int) -> int:
    """Smallest set size of a size band; each band starts at 1.3 times the one before."""
    if band <= 0:
        return 1
    low = band_floor(band - 1)
    return max(low + 1, -(-low * 13 // 10))


def band_of(size: int) -> int:
    band = 0
    while band_floor(band + 1) <= size:
        band += 1
    return band


def band_parts(band: int, percent: int) -> tuple[int, int]:
    """Parts that a band's domain is cut into, and how many of them are spare.

    The larger set of a linked pair lies in the band, so the pair differs in
    at most k = 2 * largest * (1 - t) / (1 + t) shingles, and at most k // 2
    parts hold two differences or more.
    """
    differing = 2 * (band_floor(band + 1) - 1) * (100 - percent) // (100 + percent)
    needed = differing // 2 + 1
    spare = needed // 9
    return needed + spare, spare


def set_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set for its own size band and, where a linked set may lie there, the next.

    A band's thin projections are dropped when the set has no more parts with
    one than the band has spare parts: then an agreeing part without a thin
    projection remains for every linked set.  A set too small to link with any
    but its equals needs no empty projection, which unrelated sets would share.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    own, found = band_of(size), []
    for band in (own, own + 1):
        if band > own and 100 * size < percent * band_floor(band):
            break
        parts, spare = band_parts(band, percent)
        cell = (shingles % np.uint64(parts * CELLS)).astype(np.int64)
        number = np.bincount(cell, minlength=parts * CELLS).reshape(parts, CELLS)
        # Sums of the two halves stay exact in doubles.
        low = np.bincount(cell, shingles & np.uint64(0xFFFFFFFF), parts * CELLS).astype(np.uint64)
        high = np.bincount(cell, shingles >> np.uint64(32), parts * CELLS).astype(np.uint64)
        sums = (low + (high << np.uint64(32))).reshape(parts, CELLS)
        left = number.sum(axis=1, keepdims=True) - number
        name = np.arange(parts * CELLS, dtype=np.uint64).reshape(parts, CELLS) + np.uint64((band + 1) << 40)
        signature = mix(sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums + mix(name))
        thin = left < THIN
        if thin.any(axis=1).sum() <= spare:
            signature = signature[~thin]
        elif 100 * size < percent * (size + 1):
            signature = signature[left > 0]
        found.append(signature.ravel())
    return np.concatenate(found)


def histogram(shingles: np.ndarray) -> bytes:
    """Shingles per hash range, 255 at most, with about four to eight in a range."""
    ranges = 1 << max(5, len(shingles).bit_length() - 3)
    return np.minimum(np.bincount((shingles >> np.uint64(24)).astype(np.int64) & (ranges - 1), minlength=ranges), 255).astype(np.uint8).tobytes()


def possible_links(sizes: np.ndarray, histograms: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets whose histograms leave a link possible.

    Sets of other sizes have longer histograms; these are folded to the
    shortest length, which only brings them nearer.
    """
    ranges = min(map(len, histograms))
    rows = np.array([np.frombuffer(h, np.uint8).reshape(-1, ranges).sum(axis=0) for h in histograms], np.int32)
    left, pairs = np.arange(len(rows)), []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            one = front.pop()
            apart = np.abs(rows[left] - rows[one]).sum(axis=1)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[left] + sizes[one])
            front.extend(left[near])
            pairs.extend((int(x), int(one)) for x in left[near])
            left = left[~near]
    return pairs


def _candidates(percent: int):
    """Candidate edges (a, b) among rows (signature, set_low, n_shingles, histogram) sorted by signature."""

    def edges(rows: list[tuple[int, int, bytes]]) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        names, sizes, histograms = zip(*rows)
        return [(names[x], names[y]) for x, y in possible_links(np.array(sizes), histograms, percent)]

    def batch_of(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*pairs) if pairs else ([], []))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, first, many = None, [], None, False
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for signature, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if signature != current:
                    found.update(edges(rows))
                    current, rows, first, many = signature, [], row[0], False
                if many:
                    found.add((row[0], first))
                    continue
                rows.append(row)
                if len(rows) > COMPARED_SETS:
                    found.update((r[0], first) for r in rows)
                    rows, many = [], True
            yield batch_of(found)
        yield batch_of(set(edges(rows)))

    return run


def _sums(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def _describe(size: int):
    """Size, 128-bit identity and histogram of each text's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                sets = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(_sums(sets)), pa.array(_sums([mix(~s) for s in sets])), pa.array(map(histogram, sets), pa.binary())],
                    ["doc_id", "n_shingles", "set_low", "set_high", "histogram"],
                )

    return run


def _sign(size: int, percent: int):
    """Rows (signature, set_low); a set that repeats within the task is signed once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                sets = shingle_sets(batch.column("text").slice(at, 2000), size)
                signatures, names = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for shingles, name in zip(sets, _sums(sets)):
                    if int(name) not in seen:
                        seen.add(int(name))
                        signatures.append(set_signatures(shingles, percent))
                        names.append(np.full(len(signatures[-1]), name))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.concatenate(names))], ["signature", "set_low"]
                )

    return run


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group, linked directly or through others."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = shared[code] > 1
    owner, code = owner[keep], code[keep]
    common = np.zeros((len(sets), len(sets)), np.float32)
    if len(code):
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], np.unique(code[order], return_inverse=True)[1]
        width = 4096
        edges = np.searchsorted(code, np.arange(0, code[-1] + 1 + width, width))
        for block, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
            holds = np.zeros((len(sets), min(width, int(code[-1]) + 1 - block * width)), np.float32)
            holds[owner[start:end], code[start:end] - block * width] = 1
            common += holds @ holds.T
    linked = np.empty(common.shape, bool)
    parts = [slice(at, at + JUDGED_ROWS) for at in range(0, len(sets), JUDGED_ROWS)]
    for part in parts:
        both = common[part].astype(np.int64)
        linked[part] = 100 * both >= percent * (sizes[part, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        lower = np.concatenate([np.where(linked[part], root[None, :], len(sets)).min(axis=1) for part in parts])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(size: int, percent: int):
    """Links inside each work group; the rows come sorted by group, then doc_id."""

    def links(ids: list[int], sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
        if len(ids) < 2:
            return [], []
        root = links_within(sets, percent)
        moved = [i for i, r in enumerate(root.tolist()) if i != r]
        return [ids[i] for i in moved], [ids[root[i]] for i in moved]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []
        for batch in batches:
            found: tuple[list[int], list[int]] = ([], [])
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                rows = zip(part.column("work").to_pylist(), part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), size))
                for work, doc, shingles in rows:
                    if work != current:
                        for side, more in zip(found, links(ids, sets)):
                            side.extend(more)
                        current, ids, sets = work, [], []
                    ids.append(doc)
                    sets.append(shingles)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links(ids, sets)], ["a", "b"])

    return run


def similar_text_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text).

    Texts link when 100 * common shingles >= percent * shingles in either.
    Returns (doc_id, n_shingles, component_id), where component_id is the
    smallest doc_id reachable by links, the row's own included.  A null text
    or one without words links with nothing.  Rows that repeat a doc_id count
    as one document with several texts.  A row without doc_id takes no part
    and has a null component_id.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = materialize(
        docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_low long, set_high long, histogram binary"), "shingle_sets"
    )
    same_set = ["n_shingles", "set_low", "set_high"]
    known = features.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy(*same_set).agg(F.min("doc_id").alias("node"))

    bucket = Window.partitionBy("signature").orderBy("set_low")
    shared = (
        docs.where("doc_id is not null")
        .select("text")
        .mapInArrow(_sign(shingle_words, percent), "signature long, set_low long")
        .withColumns({"before": F.lag("set_low").over(bucket), "after": F.lead("set_low").over(bucket)})
        # A signature of one set only links nothing; a set signed in several tasks has one row or two left.
        .where("before <> set_low or after <> set_low")
    )
    candidates = (
        shared.join(known.groupBy("set_low").agg(F.first("n_shingles").alias("n_shingles"), F.first("histogram").alias("histogram")), "set_low")
        .select("signature", "set_low", "n_shingles", "histogram")
        .repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(_candidates(percent), "a long, b long")
    )
    clusters = connected_components(candidates)
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = clusters.withColumnRenamed("node", "set_low").join(classes, "set_low").select("node", "root", "n_shingles")
    links = _verified_links(docs, members, shingle_words, percent)
    copies = known.join(classes.select(*same_set, "node"), same_set).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    roots = connected_components(links.unionByName(copies))
    return features.join(roots, features.doc_id == roots.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def _blocks(counted: Column) -> Column:
    """Blocks that the ``counted`` texts of a cluster fill."""
    shingles = F.coalesce(F.sum(F.when(counted, F.col("n_shingles"))), F.lit(0))
    return F.greatest(F.ceil(shingles / BLOCK_SHINGLES), F.ceil(F.count_if(counted) / BLOCK_TEXTS))


def first_pieces_of_work(members: DataFrame) -> DataFrame:
    """Pieces of work (doc_id, work, blocks) in which every text of ``members`` (node, root, n_shingles) stands about once.

    A cluster is one piece while its texts and their shingles fit in a block.
    A larger one is dealt into blocks.  A few of its texts, a small part of a
    block, join every block: near copies of one text are linked through them.
    """
    dealt = members.join(members.groupBy("root").agg(_blocks(F.lit(True)).alias("blocks")), "root")
    in_all = F.pmod(F.xxhash64("node", F.lit("in all")), F.col("blocks") * ALL_BLOCKS_SHARE) == 0
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    block = F.when(in_all & (F.col("blocks") > 1), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own)
    return dealt.select("node", "root", "blocks", F.explode(block).alias("block")).select(
        F.col("node").alias("doc_id"), F.concat_ws(":", "root", "block").alias("work"), "blocks"
    )


def pieces_of_work(members: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The pieces of work (doc_id, work) that compare all texts of the clusters ``members`` (node, root, n_shingles).

    A cluster is dealt into blocks, and every two blocks meet in one piece of
    work, so no link is lost and no task holds more than two blocks.  With
    ``groups`` (node, group) of texts already linked, those in a cluster's
    largest group don't meet each other again, only all others.
    """
    settled = F.lit(False)
    if groups is not None:
        members = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        largest = members.groupBy("root", "group").count().groupBy("root").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
        members, settled = members.join(largest, "root"), F.col("group") == F.col("largest")
    members = members.select("node", "root", "n_shingles", settled.alias("settled"))
    totals = members.groupBy("root").agg(_blocks(~F.col("settled")).alias("open"), _blocks(F.col("settled")).alias("closed"))
    of = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(F.col(blocks), F.lit(1)))
    return (
        members.join(totals.where("open > 0"), "root")
        .withColumn("block", F.when(F.col("settled"), F.col("open") + of("closed")).otherwise(of("open")))
        .withColumn("last", F.when(F.col("settled"), F.col("open") - 1).otherwise(F.col("open") + F.col("closed") - 1))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
        .where("open + closed = 1 or other <> block")
        .select(
            F.col("node").alias("doc_id"),
            F.concat_ws(":", "root", F.least("block", "other"), F.greatest("block", "other")).alias("work"),
        )
        .distinct()
    )


def _verified_links(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Exact links (a, b) inside the candidate clusters, given as ``members`` (node, root, n_shingles).

    They connect all texts that link, directly or through others.  Clusters
    of several blocks are compared in two steps, the second without the texts
    that the first has linked to most others.
    """

    def compared(work: DataFrame) -> DataFrame:
        return (
            docs.join(work, "doc_id")
            .repartition("work")
            .sortWithinPartitions("work", "doc_id")
            .mapInArrow(_compare(shingle_words, percent), "a long, b long")
        )

    members = materialize(members, "candidate_clusters")
    first = sent_if_small(first_pieces_of_work(members), "compared_texts")
    dealt = first.where("blocks > 1").select(F.col("doc_id").alias("node")).distinct()
    links = compared(first.select("doc_id", "work"))
    if dealt.isEmpty():
        return links
    links = materialize(links, "first_links")
    groups = connected_components(links.join(dealt, links.a == dealt.node, "left_semi")).withColumnRenamed("root", "group")
    rest = pieces_of_work(members.join(dealt, "node", "left_semi"), groups)
    return links.unionByName(compared(sent_if_small(rest, "compared_again")))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_text_groups(read(spark, data_dir, "documents"), shingle_words=3, percent=90)
