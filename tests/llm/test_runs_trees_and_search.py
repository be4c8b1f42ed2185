"""Periodic runs, vector search and the tree of conversation beginnings against brute force.

Texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward.llm import nearest, periodic, prefix_tree


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(chosen: random.Random) -> list[int]:
    """Words with repeats inside repeats."""
    words: list[int] = []
    for _ in range(chosen.randrange(1, 6)):
        unit = [chosen.randrange(chosen.choice([1, 2, 3, 50])) for _ in range(chosen.randrange(1, chosen.choice([4, 12, 30])))]
        if chosen.random() < 0.5 and words:
            at = chosen.randrange(len(words))
            unit = words[at : at + len(unit)]
        words += [unit[k % len(unit)] for k in range(chosen.randrange(1, 7) * len(unit) + chosen.randrange(len(unit)))]
    return words


def test_runs_are_those_of_trying_every_period():
    chosen = random.Random(1)
    for _ in range(1500):
        words = repetitive(chosen)
        assert [tuple(run) for run in periodic.runs(np.array(words)).tolist()] == plain_runs(words)


def test_ranges_of_a_wavelet_matrix():
    chosen = np.random.default_rng(2)
    for size in (1, 2, 63, 64, 65, 700):
        values = chosen.permutation(size)
        matrix = periodic.WaveletMatrix(values)
        low = chosen.integers(0, size, 50)
        high = np.array([chosen.integers(start + 1, size + 1) for start in low])
        limit = chosen.integers(0, size + 1, 50)
        k = np.array([chosen.integers(0, end - start) for start, end in zip(low, high, strict=True)])
        assert matrix.count_below(low, high, limit).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, limit, strict=True)]
        assert matrix.smallest(low, high, k).tolist() == [int(np.sort(values[a:b])[n]) for a, b, n in zip(low, high, k, strict=True)]


def test_texts_lose_what_their_runs_repeat(spark):
    chosen = random.Random(3)
    texts = [chosen.choice([" ", "\t\n", "  "]).join(f"é{word}" for word in repetitive(chosen)) for _ in range(60)]
    texts += [None, "", "  \x0b ", "one", texts[0], " lead and trail ", "a b " * 7, "\x1c " * 8, "la " * 30_000]
    table = spark.createDataFrame([(text, 1, 2, 3) for text in texts], "text string, found int, Runs int, _found int")
    result = periodic.collapse_runs(table)
    assert set(result.columns) == {"text", "found", "runs", "_found", "collapsed"}
    for row in result.collect():
        words = [word for word in (row["text"] or "").replace("\t", " ").replace("\n", " ").replace("\x0b", " ").split(" ") if word]
        expected = plain_runs(words) if len(words) < 30_000 else [(0, 30_000, 1)]
        assert [tuple(run) for run in row["runs"]] == expected
        gone = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in gone)
    assert periodic.collapse_runs(table.limit(0)).count() == 0


@pytest.mark.parametrize(("shard_rows", "leaf_rows"), [(60, 5)])
def test_best_matches_are_those_of_scoring_all(spark, shard_rows, leaf_rows):
    noise = np.random.default_rng(4)
    vectors = [[float(x) for x in row] for row in noise.normal(size=(300, 6)).round(1)]
    vectors += [vectors[0], vectors[0], vectors[7], [1e5] * 6, [0.0] * 6, []]  # ties, long and empty vectors
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e300] * 6]
    rows = [(k, vector, "x", 1) for k, vector in enumerate(vectors + odd)] + [(None, vectors[1], "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, floor string, shard int")
    found = defaultdict(list)
    for row in nearest.best_matches(table, table.where("vec_id % 7 = 0"), 5, shard_rows=shard_rows, leaf_rows=leaf_rows).orderBy("query_id", "rank").collect():
        assert row["rank"] == len(found[row["query_id"]]) + 1
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    whole = [[int(np.floor(1024 * x)) for x in vector] for vector in vectors]
    expected = {}
    for query in range(0, len(whole), 7):
        scores = [(-sum(a * b for a, b in zip(whole[query], other, strict=False)), k) for k, other in enumerate(whole) if k != query]
        expected[query] = [(k, -score) for score, k in sorted(scores)[:5]]
    assert found == expected
    assert nearest.best_matches(table.limit(0), table).count() == nearest.best_matches(table, table.limit(0)).count() == 0


def test_fewer_matches_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    found = nearest.best_matches(table, table, shard_rows=1).orderBy("query_id", "rank").collect()
    assert [(row["query_id"], row["vec_id"]) for row in found] == [(1, 2), (1, 3), (2, 3), (2, 1), (3, 2), (3, 1)]


def plain_tree(conversations: dict) -> set:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(way[:-1] for way in members if way)
    leaves, saved = Counter(), Counter()
    for way, convs in members.items():
        for depth in range(len(way) + 1):
            saved[way[:depth]] += (len(convs) - 1) * len(way[-1][1]) if way else 0
            leaves[way[:depth]] += way not in children
    return {(min(convs), len(way), min(members[way[:-1]]) if way else None, len(convs), children[way], leaves[way], saved[way]) for way, convs in members.items()}


@pytest.mark.parametrize("max_turns", [40])
def test_tree_is_that_of_comparing_all_beginnings(spark, max_turns):
    chosen = random.Random(5)
    conversations: dict = {}
    for conv in range(0, 400, 3):
        start = conversations[chosen.choice(list(conversations))] if conversations and chosen.random() < 0.8 else ()
        more = [(chosen.choice(["user", "assistant", ""]), chosen.choice(["", "hi", "é🙂", "x" * 50])) for _ in range(chosen.randrange(5))]
        conversations[conv] = (*start[: chosen.randrange(len(start) + 1)], *more)
    conversations[999] = conversations[1000] = conversations[3] + (("user", "again"),) * 30
    rows = [(conv, None if k == 0 else k * 10, role or None, text or None, "x", 1) for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    chosen.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], "conv_id long, turn int, role string, text string, depth string, a int")
    every = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    tree = prefix_tree.prefix_tree(table, every, max_turns=max_turns)
    assert Counter(tuple(row) for row in tree.nodes.collect()) == Counter(plain_tree(conversations))
    assert {row["ended"]: row["depth"] for row in tree.ends.collect()} == {conv: len(turns) for conv, turns in conversations.items()}


def test_turns_over_several_chunks_and_no_turns(spark):
    table = spark.range(9000).select((F.col("id") % 2).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("same").alias("text"))
    nodes = {row["depth"]: row for row in prefix_tree.prefix_tree(table).nodes.collect()}
    assert len(nodes) == 4501 and {row["n_convs"] for row in nodes.values()} == {2}
    assert nodes[0]["saved_chars"] == 4500 * 4 and nodes[4500]["saved_chars"] == 4
    empty = prefix_tree.prefix_tree(table.limit(0))
    assert empty.nodes.count() == empty.ends.count() == 0
