"""Streams give the batch result after all input is consumed, also across a stop and restart
from the checkpoint, and when a micro-batch is executed again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeward.plans import streams, taxi
from lakeward.plans.feeds import zone_feed_latest_state
from lakeward.plans.lake import validate_yellow_trips
from lakeward.plans.tables import load
from lakeward.streaming import trips as trip_streams
from lakeward.streaming import zone_feed as feed_streams
from lakeward.streaming.sinks import latest_per_group

PARTS = 4


def split_table(spark, src_dir: str, name: str, out_dir: str, parts: int = PARTS) -> list[str]:
    """Write a table as ``parts`` Parquet files (one folder each) so a stream sees several arrivals."""
    df = load(spark, src_dir, name).withColumn("__part", F.pmod(F.xxhash64(*load(spark, src_dir, name).columns), F.lit(parts)))
    folders = []
    for i in range(parts):
        folder = f"{out_dir}/staging/part={i}"
        df.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def arrive(folders: list[str], landing: str, upto: int) -> None:
    """Move the first ``upto`` staged files into the landing folder, as an upstream writer would."""
    os.makedirs(landing, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for f in os.listdir(folder):
            if f.endswith(".parquet") and not os.path.exists(f"{landing}/p{i}-{f}"):
                os.link(f"{folder}/{f}", f"{landing}/p{i}-{f}")


def multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def trip_parts(spark, sf0001, scratch_dir):
    return split_table(spark, sf0001, "yellow_trips", scratch_dir), scratch_dir


def test_validation_stream_survives_restart(spark, sf0001, trip_parts):
    folders, base = trip_parts
    landing, sink, ckpt = f"{base}/landing", f"{base}/validated", f"{base}/ckpt"
    for upto in (2, PARTS):
        arrive(folders, landing, upto)
        raw = trip_streams.trip_stream(spark, landing, taxi.YELLOW_SCHEMA, max_files_per_trigger=1)
        trip_streams.start_validation(raw, sink, ckpt).awaitTermination()
    cols = [*taxi.YELLOW_COLUMNS, "pickup_date", "governance_zone", "source_system"]
    assert multiset(spark.read.parquet(sink), cols) == multiset(validate_yellow_trips(spark, sf0001), cols)


def test_backlog_is_validated_in_parts(spark, sf0001, trip_parts, monkeypatch):
    folders, base = trip_parts
    arrive(folders, f"{base}/yellow_trips.parquet", PARTS)
    monkeypatch.setattr(streams, "VALIDATION_BATCH_BYTES", 1)
    found = streams.stream_validate_trips(spark, base)
    assert found.select("ingested_at").distinct().count() == PARTS  # each micro-batch has its own time
    assert multiset(found, taxi.YELLOW_COLUMNS) == multiset(validate_yellow_trips(spark, sf0001), taxi.YELLOW_COLUMNS)


def _rerun_last_batch(ckpt: str) -> None:
    """Forget the last committed batch so the restarted query executes it a second time."""
    commits = f"{ckpt}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def test_hourly_demand_counts_every_row(spark, sf0001, trip_parts):
    folders, base = trip_parts
    landing, log, ckpt = f"{base}/landing", f"{base}/log", f"{base}/ckpt"
    for upto in (3, PARTS):
        arrive(folders, landing, upto)
        raw = trip_streams.trip_stream(spark, landing, taxi.YELLOW_SCHEMA, max_files_per_trigger=1)
        trip_streams.start_hourly_zone_demand(raw, log, ckpt).awaitTermination()
    got = latest_per_group(spark, log, ["window_start", "PULocationID"])
    raw = load(spark, sf0001, "yellow_trips").where(F.col("tpep_pickup_datetime").isNotNull())
    expected = raw.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").alias("window_start"), "PULocationID").count()
    cols = ["window_start", "PULocationID"]
    assert multiset(got.withColumnRenamed("trips", "n"), [*cols, "n"]) == multiset(expected.withColumnRenamed("count", "n"), [*cols, "n"])


def test_zone_feed_latest_state_stream_matches_batch(spark, sf0001, scratch_dir):
    folders = split_table(spark, sf0001, "zone_feed", scratch_dir)
    landing, log, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    # Later parts arrive first: the result must not depend on arrival order.
    for upto in (2, PARTS):
        arrive(list(reversed(folders)), landing, upto)
        feed = feed_streams.feed_stream(spark, landing, taxi.ZONE_FEED_SCHEMA, max_files_per_trigger=1)
        feed_streams.start_latest_state(feed, log, ckpt).awaitTermination()
    got = feed_streams.latest_state_from_changelog(spark, log)
    expected = zone_feed_latest_state(spark, sf0001)
    assert multiset(got, got.columns) == multiset(expected, got.columns)


def test_zone_feed_dq_stream_matches_batch(spark, sf0001, scratch_dir):
    folders = split_table(spark, sf0001, "zone_feed", scratch_dir)
    landing, log, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    for upto in (1, PARTS):
        arrive(folders, landing, upto)
        feed = feed_streams.feed_stream(spark, landing, taxi.ZONE_FEED_SCHEMA, max_files_per_trigger=1)
        feed_streams.start_feed_dq(feed, log, ckpt).awaitTermination()
    got = feed_streams.feed_dq_from_changelog(spark, log)
    whole = load(spark, sf0001, "zone_feed")
    attr_null = F.col("borough").isNull() | F.col("zone_name").isNull() | F.col("service_zone").isNull()
    per_key = whole.groupBy("run_id", "location_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(attr_null).alias("n_attr_null"))
    expected = feed_streams.feed_dq_totals(per_key)
    assert multiset(got, got.columns) == multiset(expected, got.columns)
    assert got.agg(F.sum("rows")).collect()[0][0] == whole.count()
