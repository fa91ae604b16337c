"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.llm.tables import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest neighbour of a.  The minimum is
    combined before the shuffle, and a hub's rows may be split by the join."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as rows (node, root).

    ``edges`` has the columns a and b; self-loops and repeats are harmless.
    Only nodes with an edge to another node appear.  Alternates the
    large-star and small-star steps, which keep connectivity, until every
    node points at its root; each round's edges are a stored table, so a
    lost executor costs one round at most.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        small = _lowest(large)
        small = small.select("a", F.col("least").alias("b")).unionByName(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        edges = materialize(small.distinct(), "edges")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("try_mod(xxhash64(b, a), 1000003L)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
