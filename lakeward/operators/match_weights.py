"""Match weights learned from the records themselves, in place of fixed ones.

Two records of a block agree in some of their features and differ in others. How often each such
pattern occurs among all pairs follows from group sizes: a group of ``n`` records with equal values
holds ``n (n - 1) / 2`` agreeing pairs. So one aggregation counts the patterns of all pairs, and no
pair is ever formed. Expectation-maximisation then splits the patterns into those of matches and
of other pairs (the Fellegi-Sunter model); its input is one number per pattern, whatever the data's size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rates stay this far from 0 and 1, so that every weight is finite.
LEAST_RATE = 1e-6


class MatchWeights(NamedTuple):
    features: tuple[str, ...]
    #: The share of matches among all pairs.
    matches: float
    #: How often matches agree in each feature, and how often other pairs do.
    m: tuple[float, ...]
    u: tuple[float, ...]

    def agreeing(self, at: int) -> float:
        """Bits of evidence for a match when the feature agrees."""
        return math.log2(self.m[at] / self.u[at])

    def differing(self, at: int) -> float:
        return math.log2((1 - self.m[at]) / (1 - self.u[at]))


def agreement_patterns(records: DataFrame, block: str, features: Sequence[str]) -> dict[tuple[bool, ...], int]:
    """Pairs of records in one block by the features in which they agree.

    A NULL agrees with nothing, and records without a block form no pairs. There are
    ``2 ** len(features)`` patterns; each is in the result.
    """
    names = [f"f{at}" for at in range(len(features))]
    alike = records.where(F.col(block).isNotNull()).groupBy(F.col(block).alias("block"), *(F.col(feature).alias(name) for feature, name in zip(features, names, strict=True))).agg(F.count("*").alias("n"))
    subsets = [[name for at, name in enumerate(names) if chosen >> at & 1] for chosen in range(2 ** len(names))]
    groups = alike.groupingSets([["block", *subset] for subset in subsets], "block", *names).agg(
        F.sum("n").cast("decimal(19,0)").alias("n"), *(F.grouping(name).alias(f"without_{name}") for name in names)
    )
    comparable = reduce(Column.__and__, ((F.col(f"without_{name}") == 1) | F.col(name).isNotNull() for name in names))
    sums = groups.where(comparable).groupBy(*(f"without_{name}" for name in names)).agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("ordered"))
    pairs = dict.fromkeys(range(2 ** len(names)), 0)
    for row in sums.collect():
        pairs[sum(1 << at for at, name in enumerate(names) if not row[f"without_{name}"])] = int(row["ordered"]) // 2
    # so far pairs that agree at least there: take away those that also agree elsewhere
    for at in range(len(names)):
        for pattern in pairs:
            if not pattern >> at & 1:
                pairs[pattern] -= pairs[pattern | 1 << at]
    return {tuple(bool(pattern >> at & 1) for at in range(len(names))): count for pattern, count in pairs.items()}


def learn_weights(patterns: Mapping[tuple[bool, ...], int], features: Sequence[str], first_share: float = 0.01, rounds: int = 2000) -> MatchWeights:
    """The weights under which the patterns are most likely, if features agree independently among
    matches and among other pairs. At least three features are needed to tell the two apart.

    The search starts at ``first_share`` matches that agree in nine of ten cases, and ends after
    ``rounds`` or when nothing changes. Without any pair, the starting values are returned.
    """
    total = sum(patterns.values())

    def bounded(rate: float) -> float:
        return min(max(rate, LEAST_RATE), 1 - LEAST_RATE)

    def agreeing(counts: Mapping[tuple[bool, ...], float]) -> tuple[float, ...]:
        whole = sum(counts.values()) or 1
        return tuple(bounded(sum(n for pattern, n in counts.items() if pattern[at]) / whole) for at in range(len(features)))

    def likelihood(pattern: tuple[bool, ...], rates: tuple[float, ...]) -> float:
        return math.prod(rate if agrees else 1 - rate for agrees, rate in zip(pattern, rates, strict=True))

    share, m, u = first_share, (0.9,) * len(features), agreeing(patterns)
    for _ in range(rounds if total else 0):
        matching = {}
        for pattern, n in patterns.items():
            match, other = share * likelihood(pattern, m), (1 - share) * likelihood(pattern, u)
            matching[pattern] = n * match / (match + other)
        before = share, *m, *u
        share = bounded(sum(matching.values()) / total)
        m, u = agreeing(matching), agreeing({pattern: n - matching[pattern] for pattern, n in patterns.items()})
        if max(abs(new - old) for new, old in zip((share, *m, *u), before, strict=True)) < 1e-12:
            break
    return MatchWeights(tuple(features), share, m, u)


def match_probability(agreements: Mapping[str, Column], weights: MatchWeights) -> Column:
    """How likely a pair is a match, from a boolean per feature; NULL counts as differing."""
    evidence = F.lit(math.log2(weights.matches / (1 - weights.matches)))
    for at, feature in enumerate(weights.features):
        evidence += F.when(agreements[feature], weights.agreeing(at)).otherwise(weights.differing(at))
    return 1 / (1 + F.pow(F.lit(2.0), -evidence))
