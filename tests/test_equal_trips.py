"""Equal trips are found by more tasks the more trips there are. The trips are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from lakeward.plans import lake, taxi

DIFFERENT = 40


@pytest.fixture()
def tables(spark, scratch_dir, monkeypatch):
    """Trips that differ in their fare, every fourth delivered twice; copies have zeros of either sign and nulls."""
    monkeypatch.setattr(lake, "TRIPS_PER_TASK", 2)
    names = [field.name for field in taxi.YELLOW_SCHEMA]
    picked_up = datetime(2024, 1, 5, tzinfo=timezone.utc)
    trip = lambda k, tip: tuple({"fare_amount": float(k), "tip_amount": tip, "VendorID": 1, "tpep_pickup_datetime": picked_up}.get(name) for name in names)
    rows = [trip(k, 0.0) for k in range(DIFFERENT)] + [trip(k, -0.0) for k in range(0, DIFFERENT, 4)]
    spark.createDataFrame(rows, taxi.YELLOW_SCHEMA).write.parquet(f"{scratch_dir}/yellow_trips.parquet")
    return scratch_dir


def test_one_copy_of_each_trip_is_kept(spark, tables):
    kept = lake.dedupe_trips(spark, tables)
    assert kept.rdd.getNumPartitions() == DIFFERENT * 5 // 4 // 2
    assert sorted(row["fare_amount"] for row in kept.collect()) == [float(k) for k in range(DIFFERENT)]


def test_copies_are_counted(spark, tables):
    repeated = lake.trip_duplicates(spark, tables)
    assert repeated.rdd.getNumPartitions() == DIFFERENT * 5 // 4 // 2
    assert sorted((row["fare_amount"], row["copies"]) for row in repeated.collect()) == [(float(k), 2) for k in range(0, DIFFERENT, 4)]
