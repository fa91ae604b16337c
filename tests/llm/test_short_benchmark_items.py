"""Benchmark items too short for a seed, or written without blanks.  All texts are made up for the tests."""

from __future__ import annotations

import random

from hedonic.llm.benchmark_leaks import _seed_rows, leaked_items


def test_short_items_are_found_word_for_word(spark):
    rng = random.Random(9)
    filler = lambda n: [rng.choice(["lake", "stone", "green", "seven", "walk", "under"]) for _ in range(n)]
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 9)} | {20: list("今天天氣很好我們去公園散步吧"), 21: ["Oslo"], 22: ["Oslo"]}
    docs, want = {}, set()
    for n in range(1, 9):
        docs[n] = " ".join([*filler(5), *items[n], *filler(4)])  # inside a text
        docs[10 + n] = "-".join(items[n]).upper() + "?"  # the whole text
        docs[30 + n] = " ".join([*filler(3), *items[n][:-1], "other", *filler(3)])
        want |= {(10 + n, n)} | ({(n, n)} if n >= 4 else set())
    docs[50], docs[51], docs[52] = "昨天說:今天天氣很好,我們去公園散步吧。" * 2, "今天天氣不好", "oslo"
    want |= {(50, 20), (52, 21), (52, 22)}
    got = leaked_items(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame([(i, ("" if i == 20 else " ").join(w)) for i, w in items.items()], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.overlap == 1 for r in got)
    assert {r.doc_id: r.start_word for r in got if r.doc_id < 9} == {n: 5 for n in range(4, 9)}


def test_seeds_stay_within_their_text(spark):
    nine = "one two three four five six seven eight nine"
    texts = {1: "", 2: "one two three", 3: nine, 4: f"{nine} ten", 5: f"zero {nine}", 6: None}
    rows = _seed_rows(spark.createDataFrame(list(texts.items()), "id long, text string").coalesce(1), "id", "at").collect()
    at = {(i, place): sorted(r.seed for r in rows if (r.id, r.at) == (i, place)) for i, place in {(r.id, r.at) for r in rows}}
    assert at.keys() == {(3, 0), (4, 0), (4, 1), (5, 0), (5, 1)} and all(len(seeds) == 2 for seeds in at.values())
    assert at[3, 0] == at[4, 0] == at[5, 1] and at[4, 1] != at[5, 0]


def test_search_runs_without_python_workers(spark, capsys):
    texts = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "doc_id long, text string")
    leaked_items(texts, texts.withColumnRenamed("doc_id", "item_id")).explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan and not any(node in plan for node in ("InArrow", "InPandas", "EvalPython"))
