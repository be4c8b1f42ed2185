"""Reports whose result is stated as a bound or a law rather than a single exact table."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from lakeward.functions.text import normalize_text
from lakeward.plans import dimension, lake, matching


def test_duration_quantiles_are_within_the_rank_bound(spark, sf001):
    got = {r.PULocationID: r for r in lake.approx_trip_duration_quantiles(spark, sf001).collect()}
    from lakeward.operators.prepare import trip_duration

    timed = trip_duration(lake.validate_yellow_trips(spark, sf001))
    values = defaultdict(list)
    for r in timed.select("PULocationID", "trip_duration_min").collect():
        values[r.PULocationID].append(r.trip_duration_min)
    for zone, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[zone]
        assert row.trips == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "the estimate must be a value of the group"
            assert any(abs(rank - q * n) <= max(0.01 * n, 1) for rank in ranks)


def test_distinct_pairs_within_five_percent(spark, sf001):
    est = {r.pickup_date: r.distinct_pairs for r in lake.approx_distinct_zone_pairs(spark, sf001).collect()}
    exact = (
        lake.validate_yellow_trips(spark, sf001)
        .groupBy("pickup_date")
        .agg(F.count_distinct(F.struct("PULocationID", "DOLocationID")).alias("n"))
        .collect()
    )
    for r in exact:
        assert abs(est[r.pickup_date] - r.n) <= 0.05 * r.n


def test_trips_with_zone_version_keeps_every_trip(spark, sf001):
    joined = dimension.trips_with_zone_version(spark, sf001)
    assert joined.count() == lake.validate_yellow_trips(spark, sf001).count()
    before_first_run = joined.where(F.col("pickup_ts") < F.lit("2024-01-01 00:00:00").cast("timestamp"))
    assert before_first_run.where(F.col("pu_version_number").isNotNull()).count() == 0


def test_reconciliation_against_brute_force(spark, sf001):
    master = matching.golden_zone_master(spark, sf001).where(F.col("LocationID").isNotNull()).collect()
    current = dimension.zone_dim_current(spark, sf001)
    dim_names = {
        r.location_id: (r.zone_name, r.norm)
        for r in current.select("location_id", "zone_name", normalize_text(F.col("zone_name")).alias("norm")).collect()
    }
    best = {}
    for r in master:
        key = (r.Zone is None, r.Zone or "")
        if r.LocationID not in best or key < best[r.LocationID][0]:
            best[r.LocationID] = (key, r.Zone, r.zone_norm)
    got = {r.location_id: r for r in dimension.master_dimension_reconciliation(spark, sf001).collect()}
    assert set(got) == set(best) | set(dim_names)
    for key, row in got.items():
        if key not in dim_names:
            assert row.status == "MASTER_ONLY"
        elif key not in best:
            assert row.status == "DIMENSION_ONLY"
        else:
            same = best[key][2] == dim_names[key][1]
            assert row.status == ("MATCH" if same else "NAME_DIFFERS") and row.master_zone == best[key][1]


def test_top_zones_rank_by_count_then_id(spark, sf001):
    top = lake.top_pickup_zones(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) == 10
    assert all((a.trips, -a.PULocationID) >= (b.trips, -b.PULocationID) for a, b in zip(top, top[1:]))
    assert not math.isnan(top[0].trips)


def test_decision_latency_uses_the_first_effective_action(spark, sf001):
    rows = {r.run_id: r for r in dimension.steward_decision_latency(spark, sf001).collect()}
    for r in rows.values():
        if r.first_action_at is None:
            assert r.hours_to_decision is None
        else:
            assert r.first_action_at >= r.proposed_at and r.hours_to_decision >= 0
    assert any(r.first_action_at is None for r in rows.values())
