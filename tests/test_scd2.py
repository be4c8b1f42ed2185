"""Type 2 dimension: the worked approve/rollback case, and invariants on the feed history."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lakeward.operators import scd2
from lakeward.plans.tables import load

T0 = datetime(2024, 5, 1, tzinfo=timezone.utc)


def at(hours: int) -> datetime:
    return T0 + timedelta(hours=hours)


FEED_SCHEMA = "location_id bigint, borough string, zone_name string, service_zone string, ingested_at timestamp, run_id string"
EVENTS_SCHEMA = (
    "run_id string, job_name string, trigger_type string, data_owner string, event_type string, "
    "event_at timestamp, error_message string"
)
ACTIONS_SCHEMA = "entity_name string, run_id string, action string, actor string, acted_at timestamp, note string"


def _worked_inputs(spark):
    # Run A at t1 loads 1=x, 2=y; run B at t2 loads 1=z, 2=y, 3=w; run C at t5 loads 1=x, 2=q.
    rows = [
        (1, "B1", "x", "S", at(1), "A"), (2, "B1", "y", "S", at(1), "A"),
        (1, "B1", "z", "S", at(2), "B"), (2, "B1", "y", "S", at(2), "B"), (3, "B1", "w", "S", at(2), "B"),
        (1, "B1", "x", "S", at(5), "C"), (2, "B1", "q", "S", at(5), "C"),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    events = spark.createDataFrame(
        [(r, "zone_wf", "MANUAL", "owner", "SUCCEEDED", at(h), None) for r, h in (("A", 1), ("B", 2), ("C", 5))],
        EVENTS_SCHEMA,
    )
    actions = spark.createDataFrame(
        [
            ("ZONE", "B", "APPROVE", "steward.one", at(3), "ok"),
            ("ZONE", "B", "ROLLBACK", "steward.one", at(4), "undo"),
            ("ZONE", "C", "ROLLBACK", "steward.two", at(6), "undo"),
        ],
        ACTIONS_SCHEMA,
    )
    return feed, events, actions


def _current(dim):
    return {(r.location_id, r.zone_name, r.version_number, r.source_run_id) for r in dim.where("is_current").collect()}


def test_worked_case_final_state(spark):
    feed, events, actions = _worked_inputs(spark)
    state = scd2.replay(feed, events, actions, "tester")
    assert _current(state.dimension) == {(1, "x", 1, "A"), (2, "y", 1, "A")}
    rows = {(r.location_id, r.source_run_id): r for r in state.dimension.collect()}
    # B's rows were approved at t3 and then emptied at the rollback.
    for key in (1, 3):
        r = rows[(key, "B")]
        assert r.approval_status == "APPROVED" and r.approved_by == "steward.one"
        assert r.effective_to == r.effective_from and not r.is_current
    c2 = rows[(2, "C")]
    assert c2.effective_to == c2.effective_from and c2.version_number == 2
    assert rows[(2, "A")].effective_to is None and rows[(2, "A")].is_current
    # Key 3 has no current version left, which the dimension check accepts.
    checks = {r.location_id: r for r in scd2.check_dimension(state.dimension).collect()}
    assert all(r.ok for r in checks.values()) and checks[3].current_versions == 0


def test_worked_case_details_json(spark):
    feed, events, actions = _worked_inputs(spark)
    audit = scd2.replay(feed, events, actions, "tester").change_audit
    details = {(r.run_id, r.action_type): r.details for r in audit.collect()}
    assert details[("B", "EXPIRE+INSERT")] == '{"old_version":1,"new_version":2}'
    assert details[("A", "INSERT")] == '{"type":"new_bk"}'
    assert details[("B", "NOCHANGE")] == '{"hashdiff":"same"}'
    assert details[("B", "ROLLBACK")] == '{"status":"rolled_back"}'


def test_rollback_without_registration_changes_nothing(spark):
    feed, events, _ = _worked_inputs(spark)
    state = scd2.replay(feed, events, None, "tester")
    dim, control, audit = scd2.rollback_version(state.dimension, state.version_control, "nope", T0, "x")
    assert audit.count() == 0
    assert _current(dim) == _current(state.dimension)


def test_failed_run_never_applied(spark):
    rows = [(1, "B", "x", "S", at(1), "A"), (1, "B", "y", "S", at(1), "A"), (None, "B", "z", "S", at(1), "A")]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    events = spark.createDataFrame([("A", "wf", "MANUAL", "o", "SUCCEEDED", at(1), None)], EVENTS_SCHEMA)
    state = scd2.replay(feed, events, None, "tester")
    assert state.dimension.count() == 0
    checks = {r.rule_name: (r.fail_count, r.sample) for r in state.dq_results.collect()}
    assert checks["ZONE_BK_NOT_NULL"] == (1, '{"sample_location_id":null}')
    assert checks["ZONE_BK_UNIQUE_IN_RUN"] == (1, '{"sample_location_id":1}')
    with pytest.raises(scd2.DQAssertionFailed, match="2 rules failed for run_id=A"):
        scd2.assert_run(state.dq_results, "A")


def test_key_uniqueness_counts_keys_not_rows(spark):
    rows = [(k, "B", "z", "S", at(1), "A") for k in (1, 1, 1, None, None)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    events = spark.createDataFrame([("A", "wf", "MANUAL", "o", "SUCCEEDED", at(1), None)], EVENTS_SCHEMA)
    dq = scd2.feed_checks(scd2.run_candidates(feed, scd2.feed_runs(feed, events)))
    unique = dq.where(F.col("rule_name") == "ZONE_BK_UNIQUE_IN_RUN").collect()[0]
    assert unique.fail_count == 2 and unique.sample == '{"sample_location_id":1}'


@pytest.fixture(scope="module")
def history(spark, sf001):
    feed, events = load(spark, sf001, "zone_feed"), load(spark, sf001, "run_events")
    actions = load(spark, sf001, "steward_actions")
    return feed, events, scd2.replay(feed, events, actions, "tester")


def test_at_most_one_current_and_no_overlaps(history):
    _, _, state = history
    checks = scd2.check_dimension(state.dimension)
    assert checks.where(~F.col("ok")).count() == 0
    assert checks.agg(F.max("current_versions")).collect()[0][0] == 1


def test_reapplying_a_run_changes_nothing(spark, history):
    feed, events, state = history
    last = state.applied_runs.orderBy(F.desc("instant")).first()
    runs = scd2.feed_runs(feed, events)
    again = scd2.run_candidates(feed, runs, last.run_id).withColumn("instant", F.lit(datetime(2030, 1, 1, tzinfo=timezone.utc)))
    dim, audit = scd2.apply_scd2(state.dimension, again, "tester")
    assert {r.action_type for r in audit.collect()} == {"NOCHANGE"}
    assert dim.exceptAll(state.dimension).count() == 0


def test_rolling_back_the_last_run_restores_the_runs_before(spark, history):
    feed, events, _ = history
    plain = scd2.replay(feed, events, None, "tester")
    last = plain.applied_runs.orderBy(F.desc("instant")).first().run_id
    rolled = scd2.rollback_rows(plain.dimension, last, [])
    before = scd2.replay(feed.where(F.col("run_id") != last), events, None, "tester")
    key = ["location_id", "hashdiff", "version_number", "source_run_id"]
    assert sorted(rolled.where("is_current").select(*key).collect()) == sorted(before.dimension.where("is_current").select(*key).collect())


def test_as_of_returns_one_version_per_key(history):
    _, _, state = history
    for ts in (datetime(2024, 1, 20, tzinfo=timezone.utc), datetime(2024, 3, 1, tzinfo=timezone.utc)):
        view = scd2.as_of(state.dimension, ts)
        assert view.count() == view.select("location_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_event_by_event_replay(spark, folder):
    import os
    from collections import Counter

    from tests.brute_replay import replay as brute

    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    feed, events, actions = (load(spark, base, t) for t in ("zone_feed", "run_events", "steward_actions"))
    state = scd2.replay(feed, events, actions, "tester")
    expected_rows, expected_audit = brute(
        [r.asDict() for r in feed.collect()], [r.asDict() for r in events.collect()], [r.asDict() for r in actions.collect()]
    )
    cols = ["location_id", "source_run_id", "hashdiff", "effective_from", "effective_to", "is_current",
            "version_number", "approval_status", "approved_by", "approved_at", "zone_name"]
    got = sorted(tuple(r) for r in state.dimension.select(*cols).collect())
    want = sorted(tuple(r[c] for c in cols) for r in expected_rows)
    assert got == want
    assert Counter((r.run_id, r.action_type) for r in state.change_audit.collect()) == Counter(expected_audit)


def test_repeated_rollbacks_have_ids_of_their_own(spark):
    feed, events, actions = _worked_inputs(spark)
    audit = scd2.replay(feed, events, actions.union(actions), "tester").change_audit
    assert audit.count() == audit.select("audit_id").distinct().count() == 7 + 4


def test_daily_changes_add_up_to_the_audit(spark, sf001):
    from collections import Counter

    from lakeward.plans import dimension

    days = dimension.zone_dim_daily_changes(spark, sf001).collect()
    audit = Counter(row["action_type"] for row in dimension.zone_change_audit(spark, sf001).collect())
    assert sum(row["inserted_zones"] for row in days) == audit["INSERT"] > 0
    assert sum(row["changed_zones"] for row in days) == audit["EXPIRE+INSERT"] > 0
    assert len(days) == len({(row["change_date"], row["borough"]) for row in days})


def test_rollbacks_count_the_current_versions_they_close(spark):
    feed, events, actions = _worked_inputs(spark)
    closed = scd2.replay(feed, events, actions.union(actions), "tester").closed_versions
    hours = [(row["location_id"], row["hour"]) for row in closed.select("location_id", F.hour("closed_at").alias("hour")).collect()]
    assert sorted(hours) == [(1, 4), (2, 6), (3, 4)]


def test_drifted_trips_equal_event_by_event_replay(spark, sf0001):
    from collections import Counter

    from lakeward.plans import dimension
    from lakeward.plans.lake import validate_yellow_trips
    from tests.brute_replay import replay as brute

    feed, changes, events, actions = (
        [row.asDict() for row in load(spark, sf0001, name).collect()]
        for name in ("zone_feed", "zone_boundary_changes", "run_events", "steward_actions")
    )
    events += [{"run_id": row["run_id"], "event_at": row["ingested_at"]} for row in changes]
    boroughs = {(row["run_id"], row["location_id"]): (row["borough"] or "").strip(" ") for row in feed + changes}
    versions, _ = brute(feed + changes, events, actions)
    now = {v["location_id"]: boroughs[v["source_run_id"], v["location_id"]] for v in versions if v["is_current"]}
    expected = Counter()
    for trip in validate_yellow_trips(spark, sf0001).collect():
        for v in versions:
            zone, end = v["location_id"], v["effective_to"]
            if zone == trip["PULocationID"] and v["effective_from"] <= trip["pickup_ts"] and (end is None or trip["pickup_ts"] < end):
                then = boroughs[v["source_run_id"], zone]
                if zone in now and then != now[zone]:
                    expected[zone, trip["tpep_pickup_datetime"], then, now[zone]] += 1
    found = dimension.trip_zone_version_drift(spark, sf0001).collect()
    assert expected
    assert Counter((r["PULocationID"], r["tpep_pickup_datetime"], r["borough_at_pickup"], r["borough_now"]) for r in found) == expected
