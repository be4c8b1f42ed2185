"""Hand-written cases: NULLs, bounds and the edge rows of each rule, key and score."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakeward.context import RunContext
from lakeward.functions.hashing import hashdiff
from lakeward.functions.text import name_similarity, normalize_text
from lakeward.operators.prepare import standardize_timestamps, trip_duration, validate_trips
from lakeward.operators.quality import quality_summary
from lakeward.plans import taxi

TRIP_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count double, "
    "trip_distance double, RatecodeID double, PULocationID bigint, DOLocationID bigint, fare_amount double, "
    "extra double, tip_amount double, tolls_amount double, total_amount double"
)
P = datetime(2024, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
D = datetime(2024, 1, 1, 0, 10, 0, tzinfo=timezone.utc)


def trip(**over):
    base = dict(
        VendorID=1, tpep_pickup_datetime=P, tpep_dropoff_datetime=D, passenger_count=1.0, trip_distance=1.0,
        RatecodeID=1.0, PULocationID=1, DOLocationID=2, fare_amount=5.0, extra=0.0, tip_amount=0.0,
        tolls_amount=0.0, total_amount=5.0,
    )
    base.update(over)
    return tuple(base[c.split()[0]] for c in TRIP_SCHEMA.split(", "))


def test_validation_drops_zero_and_null_fares_but_rules_pass_them(spark):
    df = spark.createDataFrame([trip(fare_amount=0.0), trip(fare_amount=None), trip(fare_amount=2.0)], TRIP_SCHEMA)
    assert validate_trips(standardize_timestamps(df)).count() == 1
    flagged, _ = taxi.flag_trips(df)
    assert [r.fare_amount_non_negative for r in flagged.collect()] == [True, True, True]


def test_zero_length_trip_is_kept(spark):
    df = spark.createDataFrame([trip(tpep_dropoff_datetime=P)], TRIP_SCHEMA)
    assert validate_trips(standardize_timestamps(df)).count() == 1


def test_null_pickup_fails_two_rules_in_order(spark):
    df = spark.createDataFrame([trip(tpep_pickup_datetime=None)], TRIP_SCHEMA)
    flagged, _ = taxi.flag_trips(df)
    assert flagged.collect()[0].failed_rules == ["pickup_not_null", "pickup_before_dropoff"]


def test_passenger_range_bounds(spark):
    df = spark.createDataFrame([trip(passenger_count=v) for v in (None, 0.0, 8.0, 9.0)], TRIP_SCHEMA)
    flagged, _ = taxi.flag_trips(df)
    assert [r.passenger_count_range for r in flagged.collect()] == [True, True, True, False]


def test_clean_row_has_empty_failed_list_and_summary_of_empty_input_is_zero(spark):
    df = spark.createDataFrame([trip()], TRIP_SCHEMA)
    flagged, names = taxi.flag_trips(df)
    row = flagged.collect()[0]
    assert row.dq_pass and row.failed_rules == []
    empty = quality_summary(flagged.limit(0), names, RunContext()).collect()[0]
    assert empty.total_rows == 0 and empty.passed_rows == 0 and empty.vendor_not_null_fail_count == 0


def test_rules_skip_absent_columns(spark):
    df = spark.createDataFrame([(1, 5.0)], "VendorID bigint, fare_amount double")
    flagged, names = taxi.flag_trips(df)
    assert names == ["vendor_not_null", "fare_amount_non_negative"]


def test_duration_truncates_each_end_to_the_second(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 0, 0, 0, 900000, tzinfo=timezone.utc), datetime(2024, 1, 1, 0, 1, 0, 100000, tzinfo=timezone.utc))],
        "pickup_ts timestamp, dropoff_ts timestamp",
    )
    assert trip_duration(df).collect()[0].trip_duration_min == 1.0


def test_normalize_text(spark):
    df = spark.createDataFrame([(" St. George/Bay ",), ("Fénwick\tPark",), (None,)], "x string")
    out = [r[0] for r in df.select(normalize_text(F.col("x"))).collect()]
    assert out == ["ST GEORGE BAY", "F NWICK PARK", None]


def test_similarity_counts_characters(spark):
    df = spark.createDataFrame([("ÉA", "EA")], "a string, b string")
    assert df.select(name_similarity(F.col("a"), F.col("b"))).collect()[0][0] == 0.5


def test_hashdiff_value(spark):
    df = spark.createDataFrame([("Queens", "Astoria", "Boro Zone"), (" Queens ", "Astoria", "Boro Zone")], "b string, z string, s string")
    values = [r[0] for r in df.select(hashdiff(F.col("b"), F.col("z"), F.col("s"))).collect()]
    assert values == ["0f7ce92fe9c150da5a9b380736262fb718dde5018498a863598a25be92bf06b7"] * 2
