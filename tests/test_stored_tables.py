"""Tables that last between runs: versions, monthly trip loads and the stored zone dimension.

Zones, runs and steward actions are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.brute_replay import replay
from lakeward.context import RunContext
from lakeward.operators import scd2
from lakeward.plans import dimension, monthly, publishing
from lakeward.sources.versioned import VersionedTable

CTX = RunContext(actor="tester")


def test_parts_are_replaced_and_versions_stay(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/table")
    with pytest.raises(ValueError, match="no version"):
        table.read()
    rows = lambda values: spark.createDataFrame(values, "k string, `odd name` int")
    table.replace(rows([("a", 1), ("a", 1), ("b", 2)]), F.col("k"), CTX)
    table.replace(rows([("b", 3), ("c", None)]), F.col("k"), CTX)
    table.replace(rows([]), F.col("k"), CTX, replaced=["a"])
    table.restore(1, CTX)
    seen = [sorted((tuple(row) for row in table.read(number).collect()), key=str) for number in range(4)]
    assert seen == [[("a", 1), ("a", 1), ("b", 2)], [("a", 1), ("a", 1), ("b", 3), ("c", None)], [("b", 3), ("c", None)], seen[1]]
    history = table.history().orderBy("version").collect()
    assert [(row["operation"], row["read_version"], row["num_output_rows"]) for row in history] == [("WRITE", None, 3), ("WRITE", 0, 2), ("WRITE", 1, 0), ("RESTORE", 2, 4)]
    with pytest.raises(ValueError, match="no version 9"):
        table.read(9)


def test_months_build_on_each_other(spark, sf0001, scratch_dir, monkeypatch):
    lake_dir = f"{scratch_dir}/lake"
    reports = monthly.monthly_lake_loads(spark, sf0001, lake_dir).collect()
    assert [row["load_month"] for row in reports] == sorted(row["load_month"] for row in reports)
    so_far = 0
    for row in reports:
        assert row["total_rows"] == row["passed_rows"] + row["failed_rows"] and row["dq_ok"] == (row["pass_rate"] >= 0.98)
        so_far += row["passed_rows"] if row["dq_ok"] else 0
        assert row["curated_rows"] == so_far
    lake = monthly.TripLake(spark, lake_dir)
    stamped = ("ingested_at", "curated_at")
    loaded = lake.curated.read().drop(*stamped)
    expected = publishing.published_curated_trips(spark, sf0001).drop(*stamped)
    assert loaded.columns == expected.columns
    assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()
    assert lake.quarantine.read().count() == sum(row["failed_rows"] for row in reports)
    assert set(lake.orphans.read().select("orphan_type").distinct().toPandas()["orphan_type"]) <= {"PICKUP_NOT_IN_MASTER", "DROPOFF_NOT_IN_MASTER"}
    assert spark.read.parquet(f"{lake_dir}/table_history_audit").where("table_name = 'curated'").count() == len(reports)

    sources = monthly.sources_of(spark, sf0001)
    month = date(2024, 2, 1)
    refused = lake.load_month(sources, month, CTX, min_rate=1.01)
    assert not refused["dq_ok"] and refused["curated_rows"] == so_far

    def dies(*args, **options):
        raise OSError("the cluster went away")

    before = lake.curated.version()
    with monkeypatch.context() as patched:
        patched.setattr(lake.curated, "commit", dies)
        with pytest.raises(OSError, match="went away"):
            lake.load_month(sources, month, CTX)
    assert lake.curated.version() == before
    repeated = lake.load_month(sources, month, CTX)
    assert repeated["dq_ok"] and repeated["curated_rows"] == so_far
    again = lake.curated.read().drop(*stamped)
    assert again.exceptAll(expected).isEmpty() and expected.exceptAll(again).isEmpty()
    outcomes = Counter(row["event_type"] for row in spark.read.parquet(lake.events_path).where("event_type <> 'WARN'").collect())
    assert outcomes == {"STARTED": len(reports) + 3, "SUCCEEDED": len(reports) + 1, "FAILED": 2}


def test_a_monthly_run_reads_only_its_month(spark, sf0001, scratch_dir, monkeypatch):
    read = {}
    monkeypatch.setattr(monthly.TripLake, "load_month", lambda self, sources, month, *_: read.update({month: sources.trips}))
    monthly.load_all_months(spark, sf0001, monthly.TripLake(spark, f"{scratch_dir}/lake"), 0.98, monthly.DEFAULT_CTX)
    start = F.trunc("tpep_pickup_datetime", "month")
    assert len(read) > 1
    for month, trips in read.items():
        assert [row[0] for row in trips.select(start).distinct().collect()] == [month]


def test_published_trips_are_not_dealt_out_by_month(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = publishing.published_curated_trips(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    (join,) = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert "BroadcastHashJoin" in join


@pytest.fixture(scope="module")
def history(spark):
    """Four runs over twenty zones, one of them with a repeated key, and steward actions in between."""
    chosen, start = random.Random(8), datetime(2024, 1, 1, tzinfo=timezone.utc)
    feed, events = [], []
    for run in range(4):
        at = start + timedelta(days=10 * run)
        for zone in chosen.sample(range(20), 14) + ([3, 3] if run == 2 else []):
            feed.append((zone, f"B{chosen.randrange(2)} ", chosen.choice(["Old", "New"]), "Boro", at, f"r/{run}"))
        events.append((f"r/{run}", at + timedelta(hours=1)))
    action = lambda kind, run, days: ("ZONE", f"r/{run}", kind, "steward", start + timedelta(days=days), "note")
    actions = [action("APPROVE", 0, 2), action("ROLLBACK", 1, 12), action("ROLLBACK", 2, 22), action("APPROVE", 9, 23), action("ROLLBACK", 3, 31)]
    return (
        spark.createDataFrame(feed, "location_id long, borough string, zone_name string, service_zone string, ingested_at timestamp, run_id string"),
        spark.createDataFrame(events, "run_id string, event_at timestamp"),
        spark.createDataFrame(actions, "entity_name string, run_id string, action string, actor string, acted_at timestamp, note string"),
    )
