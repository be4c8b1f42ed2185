"""Sources and sinks by round trip, matching internals against brute force, and plan shapes."""

from __future__ import annotations

import itertools
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeward.context import RunContext
from lakeward.functions.temporal import utc_date, utc_hour
from lakeward.plans import feeds, lake, matching
from lakeward.plans.tables import load
from lakeward.sources.files import read_csv, read_feed, read_first_available, replace_partitions, write_csv_report, write_partitioned

LOOKUP = "LocationID bigint, Borough string, Zone string, service_zone string"


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up zone names chosen to break naive CSV handling.
    rows = [
        (1, None, "", "N/A"),
        (2, "Queens", 'He said "hi", then left', "Boro Zone"),
        (3, "  padded  ", "tab\there", " lead"),
        (4, "Bronx", "Fénwick Park, Upper", "x" * 500),
        (None, "", None, "Airports"),
        (6, "multi", "line one\nline two", "Yellow Zone"),
    ]
    df = spark.createDataFrame(rows, LOOKUP)
    write_csv_report(df, f"{scratch_dir}/csv", mode="overwrite", single_file=False)
    back = read_csv(spark, f"{scratch_dir}/csv", schema=LOOKUP)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_lookup_round_trip_on_odd_tables(spark, odd):
    back = feeds.zone_lookup_csv_roundtrip(spark, odd)
    original = load(spark, odd, "zone_lookup")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_feed_formats(spark, sf0001, scratch_dir):
    with pytest.raises(ValueError, match="unsupported feed format"):
        read_feed(spark, f"{sf0001}/zone_lookup.parquet", "json")
    with pytest.raises(ValueError, match="required columns"):
        feeds.stage_batch(spark.createDataFrame([(1, "a")], "LocationID bigint, Borough string"), RunContext())


def test_stage_batch_matches_names_ignoring_case_and_rejects_fractional_keys(spark):
    df = spark.createDataFrame([(1.0, "B", "Z", "S"), (1.5, "B", "Z", "S")], "locationid double, BOROUGH string, zone string, Service_Zone string")
    staged = feeds.stage_batch(df, RunContext(run_id="r1")).collect()
    assert [r.location_id for r in staged] == [1, None] and staged[0].run_id == "r1"


def test_read_first_available_falls_back_only_on_missing_path(spark, sf0001, scratch_dir):
    df, label = read_first_available(spark, [("CURATED", f"{scratch_dir}/absent"), ("INPUT", f"{sf0001}/zone_lookup.parquet")])
    assert label == "INPUT" and df.count() > 0


def test_replace_partitions_keeps_other_dates(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    first = spark.createDataFrame([(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)], "pickup_date date, v int")
    first.write.partitionBy("pickup_date").parquet(path)
    replace_partitions(spark.createDataFrame([(date(2024, 1, 2), 20)], "pickup_date date, v int"), path, ["pickup_date"])
    replace_partitions(spark.createDataFrame([(date(2024, 1, 2), 20)], "pickup_date date, v int"), path, ["pickup_date"])
    got = sorted((r.pickup_date, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(date(2024, 1, 1), 1), (date(2024, 1, 2), 20)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _formatted(spark, lake.top_pickup_zones(spark, sf001))
    trip_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "PULocationID" in line][0]
    assert "store_and_fwd_flag" not in trip_scan and "tip_amount" not in trip_scan
    assert "GreaterThan(fare_amount,0.0)" in plan and "IsNotNull(tpep_pickup_datetime)" in plan


def test_upserting_runs_one_at_a_time_equals_latest_state(spark, sf001):
    from lakeward.operators.feeds import latest_state, run_order, upsert_latest_state

    feed = load(spark, sf001, "zone_feed")
    order = run_order(feed)
    starts = order.select("run_id", F.col("first_ingested_at").alias("run_start"))
    state = latest_state(feed.limit(0))
    for row in order.orderBy("run_seq").collect():
        state = upsert_latest_state(state, feed.where(F.col("run_id") == row.run_id), starts).checkpoint()
    expected = latest_state(feed)
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0


def test_csv_inference(spark, scratch_dir):
    spark.createDataFrame([(1, "a")], "LocationID bigint, Zone string").write.option("header", "true").csv(f"{scratch_dir}/c")
    assert dict(read_csv(spark, f"{scratch_dir}/c", infer_schema=True).dtypes)["LocationID"] == "int"
    assert dict(read_csv(spark, f"{scratch_dir}/c").dtypes)["LocationID"] == "string"


def test_pair_work_is_not_coalesced_into_one_task(spark, sf001):
    pairs = matching.zone_match_pairs(spark, sf001)
    assert pairs.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_dates_in_the_far_future(spark):
    row = spark.sql("select timestamp'2300-01-01 23:59:59.999999' as ts").select(utc_date(F.col("ts")).alias("day"), utc_hour(F.col("ts")).cast("string").alias("hour")).first()
    assert row["day"] == date(2300, 1, 1) and row["hour"] == "2300-01-01 23:00:00"


def test_partitioned_writes_gather_rows_by_partition(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "id % 5 as day")
    write_partitioned(rows, f"{scratch_dir}/days", ["day"])
    written = spark.read.parquet(f"{scratch_dir}/days")
    assert written.count() == 4000
    assert len(written.inputFiles()) == 5
