"""Neighbours found by the graph search against all distances.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from hedonic.llm import neighbour_graph
from hedonic.llm.neighbour_graph import nearest_neighbours

COLUMNS = "id long, v array<float>, near string, rank string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in vectors], COLUMNS)


def brute_force(vectors, queries, most=10):
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], np.float32).astype(float)
    for q in queries:
        distance = np.sqrt(((matrix - matrix[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:most]
        yield from ((q, rank, int(ids[i]), distance[i]) for rank, i in enumerate(order, 1))


def same(found, wanted):
    found, wanted = sorted(map(tuple, found)), sorted(wanted)
    assert [r[:3] for r in found] == [r[:3] for r in wanted]
    assert np.allclose([r[3] for r in found], [r[3] for r in wanted], rtol=1e-12, atol=0)


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.integers(-2, 3, 3) + [0.5, 0, 0]).tolist()) for i in range(300)]
    vectors += [(i, [1.0, 2.0, 3.0]) for i in range(300, 500)]
    odd = [(500, None), (510, []), (520, [0.0] * 3), (530, [math.nan, 1.0, 1.0]), (540, [1.0, None, 1.0]), (550, [1.0]), (None, [1.0] * 3), vectors[0]]
    found = nearest_neighbours(table(spark, vectors + odd), "id", "v", F.col("id") % 10 == 0).collect()
    same(found, brute_force(vectors, range(0, 500, 10)))


def test_few_rows(spark):
    ask = lambda rows: nearest_neighbours(table(spark, rows), "id", "v", F.lit(True)).collect()
    assert ask([]) == [] and ask([(1, [2.0, 3.0])]) == []
    rows = [(1, [2.0, 3.0]), (2, [2.0, 3.0]), (3, [-1.0, 0.0])]
    same(ask(rows), brute_force(rows, [1, 2, 3]))


def test_search_reaches_beyond_the_blocks(spark, monkeypatch):
    """Blocks far smaller than the table, so that most neighbours can only be met through others."""
    monkeypatch.setattr(neighbour_graph, "BLOCK", 100)
    rng = np.random.default_rng(4)
    vectors = [(i, v) for i, v in enumerate(rng.normal(size=(3000, 20)).tolist())]
    found = nearest_neighbours(table(spark, vectors), "id", "v", F.col("id") % 50 == 0).collect()
    wanted = {r[:3:2] for r in brute_force(vectors, range(0, 3000, 50))}
    assert len(found) == len(wanted) == 600
    assert len({(r.query_id, r.id) for r in found} & wanted) >= 0.97 * 600
