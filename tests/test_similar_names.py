"""Similar zone names found through rare bigrams, against comparing all pairs. Names are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from lakeward.plans import matching


def edited(chosen: random.Random, name: str) -> str:
    letters = list(name)
    for _ in range(chosen.randrange(4)):
        at = chosen.randrange(len(letters) + 1)
        letters[at : at + chosen.randrange(2)] = chosen.choice(["", "A", "B", " ", "7"])
    return "".join(letters)


@pytest.fixture(scope="module")
def keyed(spark):
    chosen = random.Random(12)
    words = ["".join(chosen.choice("ABCDEFGHIKLMNOPRSTUVY") for _ in range(chosen.randrange(1, 8))) for _ in range(150)]
    names = [" ".join(chosen.sample(words, chosen.randrange(1, 4))) for _ in range(250)] + ["A", "AB", "ABC", "ABCD", "ABAB ABAB ABAB", "LONG NAME " * 30]
    names += [edited(chosen, chosen.choice(names)) for _ in range(250)]
    rows = [(k // 2 if k % 9 == 0 else k, name, f"B{k % 2}") for k, name in enumerate(names)]
    rows += [(900, None, "B0"), (901, "", "B0"), (902, "", "B0"), (None, names[0], "B0"), (903, names[3], None), (904, names[4], "B0"), (904, names[4], "B0"), (905, names[4], "B0")]
    return matching.match_keys(spark.createDataFrame(rows, "LocationID long, Zone string, Borough string"))


def test_found_pairs_are_those_of_comparing_all(keyed):
    every = matching.pairs_from_keys(keyed).where("zone_a <> zone_b")
    for least in (0.8, 0.95):
        expected = Counter(every.where(F.col("match_confidence") >= least).collect())
        found = matching.different_name_pairs(keyed, least)
        assert Counter(found.collect()) == expected and expected


def test_counts_and_clusters_are_those_of_comparing_all(spark, keyed, monkeypatch):
    pairs = matching.pairs_from_keys(keyed)
    expected = {(row["borough"], row["decision"]): row["count"] for row in pairs.groupBy("borough", "decision").count().collect()}
    for row in matching.decision_counts(keyed).collect():
        for decision in ("AUTO_MERGE", "STEWARD_REVIEW", "REJECT"):
            name = decision.lower()
            assert row[name] == expected.get((row["borough"], decision), 0)
    groups = {row["LocationID"]: row["LocationID"] for row in keyed.where("LocationID is not null").collect()}
    edges = [(row["id_a"], row["id_b"]) for row in pairs.where("decision = 'AUTO_MERGE'").collect()]
    while any(groups[a] != groups[b] for a, b in edges):
        for a, b in edges:
            groups[a] = groups[b] = min(groups[a], groups[b])
    monkeypatch.setattr(matching, "zone_match_keys", lambda *_: keyed)
    assert {row["location_id"]: row["cluster_id"] for row in matching.auto_merge_clusters(spark, "").collect()} == groups
