"""The prefix tree against one built by brute force.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from hedonic.llm.prefix_trie import branch_totals, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(turns: list[tuple], more: tuple = ()) -> set[tuple]:
    conversations = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in sorted(((c, t, r or "", x or "") for c, t, r, x in turns if c is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])):
        conversations[conv].append((role, text))
    members = defaultdict(list)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^ \x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(totals[c][0] for c in children[node]) or 1
        totals[node] = leaves, (len(members[node]) - 1) * words + sum(totals[c][1] for c in children[node])
    ends = lambda node: ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, m in members.items()
    }


def rows(df) -> set[tuple]:
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in df.select(columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("task_turns", [30, 1000])
def test_tree_equals_brute_force(spark, task_turns):
    rng = random.Random(3)
    turns = [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no  no", "a b\tc"])) for conv in range(60) for turn in range(rng.randrange(1, 7))]
    turns += [(100, turn, "user", "again") for turn in range(40)] + [(101, turn, "user", "again") for turn in range(25)]
    # Odd rows: nulls in every column, repeated turns, a long text, a text that only blanks tell from another.
    turns += [(7, None, None, None), (7, None, "user", None), (8, 2, None, "x"), (8, 2, None, "x"), (-5, 0, "user", "word " * 20_000), (-6, 0, "user", "word" * 20_000), (None, 1, "user", "lost")]
    df = spark.createDataFrame([(*t, "clash") for t in turns], TURNS)
    more = spark.createDataFrame([(500,), (501,), (7,)], "conv_id long")
    assert rows(prefix_tree(df, more, task_turns=task_turns)) == brute_force(turns, (500, 501))


def test_without_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prefix_tree(turns).count() == 0
    alone = prefix_tree(turns, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert rows(alone) == brute_force([], (3, 4))


def test_branch_totals_of_long_and_wide_trees():
    rng = np.random.default_rng(1)
    for parents in ([i - 1 for i in range(3000)], [-1] + [0] * 3000, [-1] + [int(rng.integers(i)) for i in range(1, 3000)]):
        values = rng.integers(0, 9, (len(parents), 2))
        sums, weights = values.copy(), np.ones(len(parents), int)
        for node in range(len(parents) - 1, 0, -1):
            sums[parents[node]] += sums[node]
            weights[parents[node]] += weights[node]
        assert (branch_totals(parents, weights.tolist(), values) == sums).all()
