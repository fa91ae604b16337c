"""Nearest neighbours of embeddings by walking a graph of near vectors.

The graph is built by NN-descent: a neighbour of a neighbour is likely to be a
neighbour, so in every round each node brings those around it together, which
compare distances and keep the nearest they have met.  The first neighbours
come from blocks of vectors on the same side of a few planes.  A search starts
at the query's own node and always goes on from the nearest nodes found, until
none of those has neighbours that it hasn't seen.

The graph holds each distinct vector once, in one byte an entry; the distances
returned come from the vectors as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.tables import materialize, read
from hedonic.llm.vectors import as_matrix, usable_vectors
from hedonic.plans.context import workspace

#: Neighbours that a node keeps, and nodes having it as neighbour that it also links to.
LINKS = 32
#: Vectors of a block that are all compared for the first neighbours, and how many times blocks are dealt.
BLOCK, DEALS = 2048, 3
#: Planes that deal the blocks; each lies between two vectors of a sample of twice as many.
PLANES = 24
#: Rounds go on while more than this part of all links is new.
STILL_NEW = 0.15
#: Nearest nodes from which a search goes on.
BEAM = 200

_LINK = "id long, near long, distance float"


def _pack(vectors: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Vectors as a scale and a byte an entry."""
    scale = np.abs(vectors).max(axis=1) / 127
    return scale, [row.tobytes() for row in np.rint(vectors / scale[:, None]).astype(np.int8)]


def _unpack(scale: pa.Array, code: pa.Array) -> np.ndarray:
    """The packed vectors of a batch as a matrix."""
    code = code.combine_chunks() if isinstance(code, pa.ChunkedArray) else code
    start, *_, end = np.frombuffer(code.buffers()[1], np.int32)[[code.offset, code.offset + len(code)]]
    entries = np.frombuffer(code.buffers()[2], np.int8)[start:end].reshape(len(code), -1)
    return entries * scale.to_numpy(zero_copy_only=False).astype(np.float32)[:, None]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices, or of two stacks of them."""
    squares = lambda m: np.einsum("...ij,...ij->...i", m, m)
    return np.maximum(squares(a)[..., :, None] + squares(b)[..., None, :] - 2 * (a @ np.swapaxes(b, -1, -2)), 0)


def _links(ids: np.ndarray, near: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near), pa.array(distance.astype(np.float32))], ["id", "near", "distance"])


def _nearest(links: DataFrame, of: str, to: str, most: int) -> DataFrame:
    """The ``most`` rows of each ``of`` with the smallest distance."""
    place = F.row_number().over(Window.partitionBy(of).orderBy("distance", to))
    return links.withColumn("place", place).where(F.col("place") <= most).drop("place")


def _deal(points: DataFrame, size: int) -> DataFrame:
    """The points with ``DEALS`` numbers each that are equal for vectors on the same side of all planes.

    The planes halve the way between two vectors of a sample, the
    ``2 * PLANES`` points first by a hash of their id and of the deal.
    """
    planes = []
    for deal in range(DEALS):
        sample = points.orderBy(F.xxhash64(F.lit(deal), "id"), "id").limit(2 * PLANES).select("scale", "code").toArrow()
        found = _unpack(sample["scale"].combine_chunks(), sample["code"]) if len(sample) else np.zeros((0, size))
        one, other = found[: len(found) // 2], found[len(found) // 2 : len(found) // 2 * 2]
        planes.append((one - other, ((one - other) * (one + other) / 2).sum(axis=1)))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpack(batch["scale"], batch["code"])
            dealt = [pa.array(((vectors @ across.T > half) @ (1 << np.arange(len(half), dtype=np.int64)[::-1])).astype(np.int64)) for across, half in planes]
            yield pa.RecordBatch.from_arrays([*batch.columns, *dealt], [*batch.schema.names, *(f"side{d}" for d in range(DEALS))])

    columns = ", ".join(f"side{d} long" for d in range(DEALS))
    return points.select("id", "scale", "code").mapInArrow(sides, f"id long, scale float, code binary, {columns}")


def _first_links(points: DataFrame, size: int) -> DataFrame:
    """The nearest of each point among about ``BLOCK`` points on the same side of the first planes.

    As many planes count as it takes for blocks of that size on average; a side
    with more points is dealt further by a hash of their ids.
    """

    def compare(block: pa.Table) -> pa.Table:
        ids, vectors = block["id"].to_numpy(), _unpack(block["scale"].combine_chunks(), block["code"])
        distance = _distances(vectors, vectors)
        np.fill_diagonal(distance, np.inf)
        most = min(LINKS, len(ids) - 1)
        near = np.argpartition(distance, most - 1, axis=1)[:, :most] if most else np.zeros((len(ids), 0), int)
        return pa.Table.from_batches([_links(np.repeat(ids, most), ids[near].ravel(), np.take_along_axis(distance, near, axis=1).ravel())])

    dealt = materialize(_deal(points, size), "neighbour_sides")
    planes = min(PLANES, (dealt.count() // BLOCK).bit_length())
    sides = F.posexplode(F.array(*(F.shiftright(f"side{d}", PLANES - planes) for d in range(DEALS)))).alias("deal", "side")
    dealt = dealt.select("id", "scale", "code", sides)
    pieces = dealt.groupBy("deal", "side").agg(F.ceil(F.count("*") / BLOCK).alias("pieces"))
    dealt = dealt.join(pieces, ["deal", "side"]).withColumn("piece", F.expr("pmod(xxhash64(id), pieces)"))
    return dealt.groupBy("deal", "side", "piece").applyInArrow(compare, _LINK)


def _around(links: DataFrame, points: DataFrame) -> DataFrame:
    """For each node the points it links to and the nearest of those that link to it, ``LINKS`` of either at most.

    Each has its vector, whether the link is new, and its largest distance to a neighbour.
    """
    back = _nearest(links.select(F.col("near").alias("id"), F.col("id").alias("near"), "distance", "new"), "id", "near", LINKS)
    both = links.unionByName(back).groupBy("id", "near").agg(F.max("new").alias("new"))
    farthest = links.groupBy("id").agg(F.when(F.count("*") == LINKS, F.max("distance")).otherwise(float("inf")).cast("float").alias("farthest"))
    near = points.select("id", "scale", "code").join(farthest, "id").withColumnRenamed("id", "near")
    return both.join(near, "near").groupBy("id").agg(F.collect_list(F.struct("near", "new", "farthest", "scale", "code")).alias("around"))


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the points around each node that are nearer than what one of them has; old links meet new ones only."""
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            lists = whole["around"].slice(start, 500)
            counts, members = np.diff(lists.offsets.to_numpy()), lists.flatten()
            near, new, farthest, scale, code = members.flatten()
            at = np.repeat(np.arange(len(counts)), counts), np.arange(len(members)) - np.repeat(np.cumsum(counts) - counts, counts)
            vectors = _unpack(scale, code)

            def square(values: np.ndarray, blank: object = 0) -> np.ndarray:
                filled = np.full((len(counts), counts.max(), *values.shape[1:]), blank, values.dtype)
                filled[at] = values
                return filled

            ids, fresh, limit, stacked = square(near.to_numpy()), square(new.to_numpy(zero_copy_only=False)), square(farthest.to_numpy(), -1), square(vectors)
            there = square(np.ones(len(members), bool))
            distance = _distances(stacked, stacked)
            wanted = (fresh[:, :, None] | fresh[:, None, :]) & there[:, None, :] & (distance < limit[:, :, None]) & (ids[:, :, None] != ids[:, None, :])
            node, one, other = np.nonzero(wanted)
            yield _links(ids[node, one], ids[node, other], distance[node, one, other])


def neighbour_graph(points: DataFrame, size: int) -> DataFrame:
    """Links (id, near, distance, new) from each point to about its ``LINKS`` nearest; distances are squared.

    ``points`` has id, scale and code, see :func:`_pack`; ids are unique.
    """
    best = lambda links: materialize(
        _nearest(links.repartition("id").groupBy("id", "near").agg(F.min("distance").alias("distance"), F.min("new").alias("new")), "id", "near", LINKS), "neighbour_links"
    )
    links = best(_first_links(points, size).withColumn("new", F.lit(True)))
    while True:
        met = _around(links, points).mapInArrow(_introduce, _LINK).withColumn("new", F.lit(True))
        links = best(links.withColumn("new", F.lit(False)).unionByName(met))
        new, total = links.agg(F.count_if("new"), F.count("*")).first()
        if new <= STILL_NEW * total:
            return links


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances from queries to the points around a node, if among the nearest so far."""
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            lists = batch["around"]
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            near, _, _, scale, code = lists.flatten().flatten()
            away = _unpack(scale, code) - _unpack(batch["query_scale"], batch["query_code"])[row]
            distance = np.einsum("ij,ij->i", away, away)
            kept = distance < batch["limit"].to_numpy()[row]
            yield _links(batch["query"].to_numpy()[row][kept], near.to_numpy()[kept], distance[kept])


def walk(queries: DataFrame, links: DataFrame, points: DataFrame) -> DataFrame:
    """The nearest nodes (query, near, distance) that a search from each query's own node finds.

    The graph is stored by node once, so each step moves only the nodes to go on from.
    """
    spark = links.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"neighbour_graph_{uuid.uuid4().hex}"
    graph = _around(links, points).repartition(parts, "id")
    graph.write.bucketBy(parts, "id").option("path", workspace(spark, "lineage", "neighbour_graph")).saveAsTable(name)
    start = points.select(F.col("id").alias("query"), F.col("scale").alias("query_scale"), F.col("code").alias("query_code")).join(queries, "query")
    start = materialize(start, "neighbour_queries")
    found = start.select("query", F.col("query").alias("near"), F.lit(0.0).cast("float").alias("distance"), F.lit(False).alias("left"))
    while True:
        limits = found.groupBy("query").agg(F.when(F.count("*") == BEAM, F.max("distance")).otherwise(float("inf")).cast("float").alias("limit"))
        front = found.where("not left").select("query", F.col("near").alias("id")).join(start.join(limits, "query"), "query")
        met = spark.table(name).join(front, "id").select("query", "query_scale", "query_code", "limit", "around").mapInArrow(_visit, _LINK)
        every = found.withColumn("left", F.lit(True)).unionByName(met.select(F.col("id").alias("query"), "near", "distance", F.lit(False).alias("left")))
        best = every.repartition("query").groupBy("query", "near").agg(F.min("distance").alias("distance"), F.max("left").alias("left"))
        found = materialize(_nearest(best, "query", "near", BEAM), "neighbours_found")
        if found.where("not left").isEmpty():
            spark.sql(f"DROP TABLE {name}")
            return found.select("query", "near", "distance")


def nearest_neighbours(df: DataFrame, key: str, vector: str, queries: Column, most: int = 10) -> DataFrame:
    """The ``most`` nearest other rows of each row for which ``queries`` holds.

    ``key`` names a column of whole numbers; rows without one are left out, and
    of rows that share one the smallest vector counts.  Vectors of zeros and those
    that :func:`usable_vectors` leaves out take no part.  The search finds nearly
    all of the nearest rows, not surely every one; copies of a vector are all found.

    Returns query_id, rank from 1, the key and score, the Euclidean distance;
    of equally distant rows the smaller key comes first.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    rows, size = usable_vectors(rows.where("id is not null"), "vector")
    rows = rows.where(F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    rows = materialize(rows, "neighbour_rows")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scale, code = _pack(as_matrix(batch["vector"], size)) if batch.num_rows else (np.zeros(0), [])
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(scale, pa.float32()), pa.array(code, pa.binary())], ["id", "scale", "code"])

    # A vector is one node, named by its smallest key; more copies than the result can hold are never needed.
    nodes = materialize(rows.groupBy("vector").agg(F.min("id").alias("node")), "neighbour_nodes")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = rows.select("id", "vector", place.alias("place")).where(F.col("place") <= most + 1).join(nodes, "vector").select("node", "id", "vector")
    asked = materialize(rows.where("asked").join(nodes, "vector").select(F.col("id").alias("query_id"), "node", F.col("vector").alias("query_vector")), "neighbour_asked")
    points = materialize(nodes.select("node", "vector").mapInArrow(pack, "id long, scale float, code binary"), "neighbour_points")
    near = walk(asked.select(F.col("node").alias("query")).distinct(), neighbour_graph(points, size), points)

    # Twice as many nodes as needed, as packing may change their order.
    near = _nearest(near, "query", "near", 2 * most + 2).select(F.col("query").alias("from"), F.col("near").alias("node"))
    squares = F.aggregate(F.zip_with("vector", "query_vector", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    pairs = asked.withColumnRenamed("node", "from").join(near, "from").join(copies, "node").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return pairs.select("query_id", "id", F.sqrt(squares).alias("score")).select("query_id", rank.alias("rank"), F.col("id").alias(key), "score").where(F.col("rank") <= most)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
