"""The tree of shared beginnings of conversations, with totals per branch.

Two conversations share a node for every first d turns (role and text) that
they have in common, so a node tells how often the work on its text can be
reused.  Nodes are found from running hashes and never hold the texts.

Totals of branches are added up by centroid decomposition, which stays
balanced for a conversation of millions of turns as well as for a first turn
that most conversations share.  The centroid of a component is the deepest
node with at least half of its weight below it.  Taking it out leaves the
components under it and the one above it, none with more than half of the
weight; what the lower ones sum to is added along the path from the centroid
to the top.  Components too large for one task are split by joins, the others
by the same rule inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.tables import materialize

#: Turns under a component from which it is split by joins instead of in one task.
TASK_TURNS = 50_000
#: Turns of a conversation that are numbered or hashed together.
BLOCK_TURNS = 4096

_WORD = "[^ \\\\x09-\\\\x0D]+"


def _before_block(df: DataFrame, block: Column, totals: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with what the earlier blocks of its conversation come to.

    A long conversation is dealt out by block, and only one row a block meets
    in the window over the conversation.
    """
    df = df.withColumn("block", block)
    blocks = df.groupBy("conv_id", "block").agg(*totals)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.coalesce(total.over(earlier), F.lit(0)).alias(name) for name, total in sums.items()])
    return df.join(blocks.withColumnRenamed("conv_id", "c").withColumnRenamed("block", "b"), F.expr("conv_id = c and block <=> b")).drop("c", "b")


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, 1 for a conversation's first.

    Turns are ordered by turn, null first; ties by role, then text, null first.
    """
    df = _before_block(turns, F.expr(f"turn div {BLOCK_TURNS}"), [F.count("*").alias("rows")], {"before": F.sum("rows")})
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    return df.withColumn("place", F.row_number().over(within) + F.col("before")).drop("block", "before")


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each conversation and depth, with two 64-bit hashes of the turns so far.

    The hashes combine those of (place, role, text) by exclusive or, so that
    blocks of a long conversation can be hashed apart.
    """
    hashed = number_turns(turns).select(
        "conv_id",
        F.col("place").alias("depth"),
        F.xxhash64("place", "role", "text").alias("one"),
        F.xxhash64(F.lit("second"), "place", "role", "text").alias("two"),
        F.expr(f"regexp_count(text, '{_WORD}')").cast("long").alias("words"),
    )
    xor = lambda name: F.expr(f"bit_xor({name})")
    df = _before_block(
        hashed, F.expr(f"depth div {BLOCK_TURNS}"), [xor("one").alias("x"), xor("two").alias("y")], {"one_before": xor("x"), "two_before": xor("y")}
    )
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    return df.select(
        "conv_id", "depth", "words",
        xor("one").over(within).bitwiseXOR(F.col("one_before")).alias("one"),
        xor("two").over(within).bitwiseXOR(F.col("two_before")).alias("two"),
    )


def branch_totals(parents: list[int], weights: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parents`` holds the index of each node's parent, -1 for tops; ``weights``
    a positive size of each node's subtree, the node's own part included.
    Components halve from call to call, so the calls nest logarithmically.
    """
    children: list[set[int]] = [set() for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].add(node)
    weights, totals = list(weights), values.copy()

    def solve(top: int) -> None:
        half, path, centroid = weights[top] / 2, [], top
        while heavy := next((c for c in children[centroid] if weights[c] >= half), None):
            path.append(centroid)
            centroid = heavy
        for child in children[centroid]:
            solve(child)
            totals[centroid] += totals[child]
        if path:
            children[path[-1]].remove(centroid)
            for node in path:
                weights[node] -= weights[centroid]
            solve(top)
            totals[path] += totals[centroid]

    for node, parent in enumerate(parents):
        if parent < 0:
            solve(node)
    return totals


_TOTALS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Branch totals of whole components, which arrive one after the other, tops first."""

    def solved(rows: pa.Table) -> pa.RecordBatch:
        conv, depth, up, weight, leaves, saved, more_leaves, more_saved = (rows[c].to_numpy() for c in rows.column_names[2:])
        place = {node: i for i, node in enumerate(zip(conv.tolist(), depth.tolist()))}
        top = (conv == rows["top_conv"].to_numpy()) & (depth == rows["top_depth"].to_numpy())
        parents = [-1 if is_top else place[node] for is_top, node in zip(top.tolist(), zip(up.tolist(), (depth - 1).tolist()))]
        totals = branch_totals(parents, weight.tolist(), np.stack([leaves, saved], axis=1))
        return pa.RecordBatch.from_arrays([pa.array(a) for a in (conv, depth, totals[:, 0] + more_leaves, totals[:, 1] + more_saved)], schema=_TOTALS)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, depth = batch["top_conv"].to_numpy(), batch["top_depth"].to_numpy()
        last = int(np.argmax((conv == conv[-1]) & (depth == depth[-1])))
        if held and (last or (held[-1]["top_conv"][-1], held[-1]["top_depth"][-1]) != (batch["top_conv"][0], batch["top_depth"][0])):
            yield solved(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif last:
            yield solved(pa.Table.from_batches([batch.slice(0, last)]))
        held.append(batch.slice(last))
    if held:
        yield solved(pa.Table.from_batches(held))


def _split(nodes: DataFrame, ways: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each component taken apart at its centroid: the centroids with their totals, and the other nodes.

    ``ways`` leads from a conversation and a depth to the node there, so a
    lookup tells whether a node lies under the centroid and in which part,
    and the centroid's own conversation names the path to the top.
    """
    top = ["top_conv", "top_depth"]
    tops = nodes.where("conv_id = top_conv and depth = top_depth").select(*top, F.col("weight").alias("whole"))
    centroid = F.max_by(F.struct("conv_id", "depth", "weight"), "depth").alias("centroid")
    centroids = nodes.join(tops, top).where("2 * weight >= whole").groupBy(*top).agg(centroid)
    step = ways.select(F.col("member").alias("conv_id"), F.col("depth").alias("below"), F.col("node").alias("part"), "parent")
    marked = (
        nodes.join(centroids, top)
        .withColumn("below", F.when(F.expr("depth > centroid.depth"), F.col("centroid.depth") + 1))
        .join(step, ["conv_id", "below"], "left")
        .withColumn("under", F.expr("below is not null and parent <=> centroid.conv_id"))
        .withColumn("taken", F.expr("conv_id = centroid.conv_id and depth = centroid.depth"))
    )
    marked = materialize(marked, "prefix_parts")
    sums = marked.where("under or taken").groupBy(*top, "centroid").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    path = (
        ways.join(sums, F.expr("member = centroid.conv_id and depth >= top_depth and depth < centroid.depth"))
        .select(F.col("node").alias("conv_id"), "depth", "n_leaves", "saved_tokens", F.col("centroid.weight").alias("lost"))
    )
    taken = marked.where("taken").join(sums.drop("centroid"), top).select(
        "conv_id", "depth", (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"), (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens")
    )
    rest = marked.where("not taken").join(path, ["conv_id", "depth"], "left").select(
        F.when(F.col("under"), F.col("part")).otherwise(F.col("top_conv")).alias("top_conv"),
        F.when(F.col("under"), F.col("below")).otherwise(F.col("top_depth")).alias("top_depth"),
        "conv_id", "depth", "up",
        (F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"),
        "leaves", "saved",
        (F.col("more_leaves") + F.coalesce("n_leaves", F.lit(0))).alias("more_leaves"),
        (F.col("more_saved") + F.coalesce("saved_tokens", F.lit(0))).alias("more_saved"),
    )
    return materialize(taken, "prefix_centroids"), materialize(rest, "prefix_components")


def _roll_up(nodes: DataFrame, ways: DataFrame, task_turns: int) -> DataFrame:
    """n_leaves and saved_tokens of every node's branch."""
    top = ["top_conv", "top_depth"]
    found, ready = [], []
    while True:
        large = nodes.where(f"conv_id = top_conv and depth = top_depth and weight > {task_turns}").select(*top)
        if large.isEmpty():
            break
        ready.append(nodes.join(large, top, "left_anti"))
        centroids, nodes = _split(nodes.join(large, top, "left_semi"), ways)
        found.append(centroids)
    for part in ready:
        nodes = nodes.unionByName(part)
    columns = [*top, "conv_id", "depth", "up", "weight", "leaves", "saved", "more_leaves", "more_saved"]
    totals = nodes.select(columns).repartition(*top).sortWithinPartitions(*top, "depth").mapInArrow(
        _finish, "conv_id long, depth long, n_leaves long, saved_tokens long"
    )
    for part in found:
        totals = totals.unionByName(part)
    return totals


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ordered, comma-joined conversations that end at each node.

    Up to ``BLOCK_TURNS`` conversations are joined to one text first; a node's
    texts then stream through the hash.
    """
    blocks = ends.groupBy("node", "depth", F.expr(f"conv_id div {BLOCK_TURNS}").alias("block")).agg(
        F.min("conv_id").alias("first"), F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
        last, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch[c].to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (node, depth), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], schema=schema)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*last, digest.hexdigest())], schema=schema)

    return blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "first").mapInArrow(hashed, "node long, depth long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """A row for every distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; see :func:`number_turns` for
    their order.  Null roles and texts are empty; rows without conv_id are
    left out; a turn repeated exactly is one more turn.  ``conversations`` (conv_id)
    may name more conversations, without turns.  Other columns are ignored.
    No conversation gives no row.

    Returns conv_id (smallest that begins so) and depth (turns so far), which
    name the node; parent_conv_id; n_convs that begin so; n_children; n_leaves
    (nodes without children) and saved_tokens of the branch, a node saving its
    last turn's words for every conversation but one; ends_sha256 of the
    conversations that end there.
    """
    spark: SparkSession = turns.sparkSession
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    prefixes = materialize(_prefixes(turns), "prefixes")
    members = prefixes.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    if conversations is not None:
        empty = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("turns"))
        members = members.unionByName(empty).groupBy("conv_id").agg(F.max("turns").alias("turns"))
    members = materialize(members, "prefix_members")
    root, n_convs = members.agg(F.min("conv_id"), F.count("*")).first()

    key = ["depth", "one", "two"]
    found = prefixes.join(members, "conv_id").groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.sum(F.expr("turns - depth + 1")).alias("weight")
    )
    # The way of each conversation from node to node.  A node many conversations share makes a
    # large partition on one side of the join only, which adaptive execution splits.
    way = materialize(
        prefixes.select("conv_id", *key).join(found, key).select(F.col("conv_id").alias("member"), "depth", "node", "n_convs", "words", "weight"), "prefix_ways"
    )
    before = way.select("member", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    ways = materialize(way.join(before, ["member", "depth"], "left"), "prefix_ways")
    nodes = ways.where("member = node")
    children = nodes.groupBy(F.coalesce("parent", F.lit(root)).alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    tops = ways.where("depth = 1").select("member", F.col("node").alias("top_conv"))
    nodes = materialize(
        nodes.join(tops, "member").join(children, ["node", "depth"], "left").select(
            "top_conv", F.lit(1).cast("long").alias("top_depth"), F.col("node").alias("conv_id"), "depth", F.col("parent").alias("up"), "weight",
            "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.expr("cast(n_children is null as long)").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        ),
        "prefix_nodes",
    )
    start = nodes.drop("n_convs", "n_children").withColumns({"more_leaves": F.lit(0).cast("long"), "more_saved": F.lit(0).cast("long")})
    totals = materialize(_roll_up(start, ways.select("member", "depth", "node", "parent"), task_turns), "prefix_totals")

    # The root joins the trees of all first turns.
    trees = totals.where("depth = 1").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.count("*").alias("n_children"))
    top = trees.where(F.lit(n_convs > 0)).select(
        F.lit(root).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(n_convs).cast("long").alias("n_convs"), "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
    )
    below = nodes.join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", F.when(F.col("depth") == 1, F.lit(root)).otherwise(F.col("up")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    ends = members.withColumnRenamed("turns", "depth")
    ends = ends.where("depth > 0").join(ways.select(F.col("member").alias("conv_id"), "depth", "node"), ["conv_id", "depth"]).unionByName(
        ends.where("depth = 0").withColumn("node", F.lit(root))
    )
    digests = _digests(ends).withColumnRenamed("node", "conv_id")
    none = hashlib.sha256(b"").hexdigest()
    return below.unionByName(top).join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))
