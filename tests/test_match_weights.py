"""Match weights learned from agreement patterns, which are counted without forming pairs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeward.operators.match_weights import MatchWeights, agreement_patterns, learn_weights, match_probability
from lakeward.plans.matching import learned_match_weights

FEATURES = ("a", "b", "c")


def test_patterns_are_those_of_all_pairs(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["x", "y", None]), *(draw.choice([None, "1", "2", "3"]) for _ in FEATURES)) for _ in range(120)]
    expected = Counter(
        tuple(left == right and left is not None for left, right in zip(one[1:], other[1:], strict=True))
        for one, other in itertools.combinations(rows, 2)
        if one[0] == other[0] and one[0] is not None
    )
    found = agreement_patterns(spark.createDataFrame(rows, "block string, a string, b string, c string"), "block", FEATURES)
    assert len(found) == 8 and {pattern: n for pattern, n in found.items() if n} == expected


def test_known_weights_are_recovered():
    known = MatchWeights(FEATURES, 0.02, (0.95, 0.8, 0.7), (0.01, 0.05, 0.3))
    patterns = {}
    for pattern in itertools.product([False, True], repeat=3):
        match, other = known.matches, 1 - known.matches
        for agrees, m, u in zip(pattern, known.m, known.u, strict=True):
            match *= m if agrees else 1 - m
            other *= u if agrees else 1 - u
        patterns[pattern] = round(1e12 * (match + other))
    found = learn_weights(patterns, FEATURES, rounds=20_000)
    assert found.matches == pytest.approx(known.matches, rel=1e-3)
    assert found.m == pytest.approx(known.m, rel=1e-3) and found.u == pytest.approx(known.u, rel=1e-3)


def test_evidence_adds_up_to_a_probability(spark):
    weights = MatchWeights(FEATURES, 0.1, (0.9, 0.8, 0.5), (0.1, 0.2, 0.5))
    pair = spark.createDataFrame([(True, None, True)], "a boolean, b boolean, c boolean")
    match, other = 0.1 * 0.9 * 0.2 * 0.5, 0.9 * 0.1 * 0.8 * 0.5
    found = pair.select(match_probability({name: F.col(name) for name in FEATURES}, weights)).first()[0]
    assert found == pytest.approx(match / (match + other))


def test_no_records_leave_the_starting_weights(spark):
    empty = agreement_patterns(spark.createDataFrame([], "block string, a string, b string, c string"), "block", FEATURES)
    assert set(empty.values()) == {0} and learn_weights(empty, FEATURES).m == (0.9, 0.9, 0.9)


def test_names_tell_more_about_zones_than_their_kind(spark, sf001, odd):
    weight = {row.feature: row.agreement_weight for row in learned_match_weights(spark, sf001).collect()}
    assert min(weight["word_start"], weight["word_end"]) > 3 > abs(weight["service_zone"])
    assert learned_match_weights(spark, odd).count() == 4
