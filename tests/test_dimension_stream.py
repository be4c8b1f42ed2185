"""The streamed zone dimension against the one built from the whole tables. Zones and runs are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from lakeward.operators import scd2
from lakeward.streaming import zone_dimension
from lakeward.streaming.runs import EVENT_SCHEMA
from lakeward.streaming.zone_dimension import start_zone_dimension, streamed_dimension

FEED = "location_id long, borough string, zone_name string, service_zone string, ingested_at timestamp, run_id string"


def test_any_order_of_arrival_and_restarts(spark, scratch_dir, monkeypatch):
    chosen, start = random.Random(3), datetime(2024, 1, 1, tzinfo=timezone.utc)
    feed, events = [], [("other job", "job", "STARTED", start)]
    for run in range(4):
        at = start + timedelta(days=run)
        feed += [(zone, "B", chosen.choice(["Old", "New "]), "Boro", at, f"r/{run}") for zone in chosen.sample(range(12), 9)]
        events += [(f"r/{run}", "job", "STARTED", at), (f"r/{run}", "job", "SUCCEEDED", at + timedelta(hours=1))]
    late = (50, "B", "Late", "Boro", start + timedelta(minutes=90), "r/0")
    bad = (51, "B", None, "Boro", start + timedelta(days=2), "r/2")
    outcome = ("r/0", "job", "SUCCEEDED", start + timedelta(hours=2))  # makes the late row count
    chosen.shuffle(feed)
    # the newest runs come first, a bad row and a late outcome last
    feed.sort(key=lambda row: row[-1] < "r/2")
    arrivals = [(feed[:14], events[5:]), (feed[14:], []), ([late], events[:5]), ([bad], []), ([], [outcome])]

    def deliver(rows, schema, name):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")

    def run_stream():
        streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/{name}") for name, schema in (("feed", FEED), ("events", EVENT_SCHEMA))]
        start_zone_dimension(*streams, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", "tester", buckets=3).awaitTermination()

    def dies(*args, **options):
        raise OSError("the cluster went away")

    assert streamed_dimension(spark, f"{scratch_dir}/out").isEmpty()
    so_far = ([], [])
    for at, (rows, news) in enumerate(arrivals):
        deliver(rows, FEED, "feed")
        deliver(news, EVENT_SCHEMA, "events")
        so_far = (so_far[0] + rows, so_far[1] + news)
        if at in (1, 3):
            with monkeypatch.context() as patched:
                patched.setattr(zone_dimension.scd2, "apply_scd2" if at == 1 else "feed_checks", dies)
                with pytest.raises(Exception, match="went away"):
                    run_stream()
        run_stream()
        expected = scd2.replay(spark.createDataFrame(so_far[0], FEED), spark.createDataFrame(so_far[1], EVENT_SCHEMA), None, "tester").dimension
        found = streamed_dimension(spark, f"{scratch_dir}/out")
        assert Counter(found.collect()) == Counter(expected.select(*found.columns).collect()), at
    assert {row["source_run_id"] for row in found.collect()} <= {"r/0", "r/1", "r/3"}
    assert found.where("location_id = 50").count() == 1
