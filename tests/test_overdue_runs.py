"""Alerts about runs without a timely outcome, sent while events arrive in any order."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from lakeward.streaming.runs import EVENT_SCHEMA, overdue_runs, start_overdue_alerts

T0 = datetime(2024, 1, 1)


def event(run: str, kind: str, hour: float, job: str = "load") -> tuple:
    return run, job, kind, T0 + timedelta(hours=hour)


def deliver(spark, base: str, events: list[tuple]) -> None:
    """One delivery, and a start of the stream that ends when it is consumed."""
    spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/events")
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{base}/events")
    start_overdue_alerts(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()


def sent(spark, base: str) -> list[tuple]:
    rows = spark.read.parquet(f"{base}/out/alerts").orderBy("batch_id", "run_id").collect()
    return [(row.batch_id, row.run_id, row.overdue) for row in rows]


def test_alerts_are_sent_once_when_the_deadline_passes_and_can_be_withdrawn(spark, scratch_dir):
    deliver(spark, scratch_dir, [event("a", "STARTED", 0), event("b", "STARTED", 1), event("z", "FAILED", 2)])
    assert sent(spark, scratch_dir) == []
    deliver(spark, scratch_dir, [event("c", "STARTED", 24)])  # a's deadline is now, not past
    assert sent(spark, scratch_dir) == []
    deliver(spark, scratch_dir, [event("d", "STARTED", 26)])
    assert sent(spark, scratch_dir) == [(2, "a", True), (2, "b", True)]
    # too late an outcome changes nothing; one dated in time withdraws the alert
    deliver(spark, scratch_dir, [event("a", "SUCCEEDED", 27), event("b", "SUCCEEDED", 25)])
    assert sent(spark, scratch_dir)[2:] == [(3, "b", False)]
    # an earlier start that arrives late corrects the alert
    deliver(spark, scratch_dir, [event("a", "STARTED", -1, "early")])
    assert sent(spark, scratch_dir)[3:] == [(4, "a", True)]
    assert [(row.run_id, row.job_name, row.started_at) for row in overdue_runs(spark, f"{scratch_dir}/out").collect()] == [("a", "early", T0 - timedelta(hours=1))]


def test_a_repeated_batch_sends_nothing_twice(spark, scratch_dir):
    deliver(spark, scratch_dir, [event("a", "STARTED", 0)])
    deliver(spark, scratch_dir, [event("b", "STARTED", 30)])
    before = sent(spark, scratch_dir)
    commits = f"{scratch_dir}/checkpoint/commits"
    for name in ("1", ".1.crc"):
        os.remove(f"{commits}/{name}")
    deliver(spark, scratch_dir, [event("c", "STARTED", 31)])
    assert sent(spark, scratch_dir) == before == [(1, "a", True)]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_same_runs(spark, scratch_dir, seed):
    draw = random.Random(seed)
    events = [event(f"r{run}", kind, draw.randrange(90), draw.choice("xy")) for run in range(30) for kind in draw.choices(["STARTED", "SUCCEEDED", "FAILED"], k=draw.randrange(1, 4))]
    present = max(at for *_, at in events)
    expected = set()
    for run in {name for name, *_ in events}:
        starts = [(at, job) for name, job, kind, at in events if name == run and kind == "STARTED"]
        if starts and (deadline := min(starts)[0] + timedelta(hours=24)) < present:
            if not any(name == run and kind != "STARTED" and at <= deadline for name, _, kind, at in events):
                expected.add((run, min(starts)[1], min(starts)[0], deadline))
    draw.shuffle(events)
    for first in range(0, len(events), 20):
        deliver(spark, scratch_dir, events[first : first + 20])
    found = [tuple(row) for row in overdue_runs(spark, f"{scratch_dir}/out").collect()]
    assert len(found) == len(set(found)) and set(found) == expected
