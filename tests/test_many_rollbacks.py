"""Histories with many rollbacks, replayed in one pass and event by event. Zones and runs are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from lakeward.operators import scd2
from tests.brute_replay import replay

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
FIELDS = ("location_id", "source_run_id", "hashdiff", "effective_from", "effective_to", "is_current", "version_number", "approval_status", "approved_by", "zone_name")


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_equals_event_by_event(spark, seed):
    chosen = random.Random(seed)
    at = lambda hours: START + timedelta(hours=hours)
    feed, events, actions = [], [], []
    for run in range(12):
        arrived = 10 * (run - run % 5 // 4)  # now and then two runs at one instant
        feed += [(zone, "B", chosen.choice("xyz"), "S", at(arrived), f"r{run:02}") for zone in range(15) if chosen.random() < 0.7]
        events.append((f"r{run:02}", at(arrived)))
    for number in range(14):
        run, kind = chosen.randrange(12), chosen.choice(["ROLLBACK", "ROLLBACK", "APPROVE"])
        actions.append(("ZONE", f"r{run:02}", kind, "steward", at(chosen.randrange(10 * run - 5, 125)) + timedelta(seconds=number), None))
    feed_rows = spark.createDataFrame(feed, "location_id long, borough string, zone_name string, service_zone string, ingested_at timestamp, run_id string")
    event_rows = spark.createDataFrame(events, "run_id string, event_at timestamp")
    action_rows = spark.createDataFrame(actions, "entity_name string, run_id string, action string, actor string, acted_at timestamp, note string")
    state = scd2.replay(feed_rows, event_rows, action_rows, "tester")
    rows, audit = replay(feed_rows.collect(), sorted(event_rows.collect(), key=lambda row: row["run_id"]), action_rows.collect())
    pick = lambda row: tuple(row[name] for name in FIELDS)
    assert Counter(map(pick, state.dimension.collect())) == Counter(map(pick, rows))
    assert Counter((row["run_id"], row["action_type"]) for row in state.change_audit.collect()) == Counter(audit)
