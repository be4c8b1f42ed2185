"""Loading trip files of different schemas into one table. The files are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeward.plans import trip_files
from lakeward.plans.trip_files import TripFileTable


def at(day: int, hour: int = 8) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


@pytest.fixture()
def delivered(spark, scratch_dir):
    """Four files: the table's own names, other names and types, no fares, and one that has no dropoff."""
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}")
    write("first", [(1, at(1), at(1, 9), 5.0), (1, at(1), at(1, 9), 5.0), (2, at(2), at(2, 7), 5.0), (2, at(2), None, 5.0), (2, at(2), at(2), 0.0)], "VendorID long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, fare_amount double")
    write("second", [("2", at(3), "2024-01-03 09:00:00", 7, 1.5), ("x", at(3), "2024-01-03 09:00:00", 8, 2.5), ("2", at(3), "soon", 8, 2.5)], "vendorid string, Pickup_Datetime timestamp, dropoff_datetime string, fare_amount int, airport_fee double")
    write("third", [(at(1), at(1, 10), "unknown column")], "pickup_datetime timestamp, dropoff_datetime timestamp, `odd.name` string")
    write("broken", [(at(1), 3.0)], "pickup_datetime timestamp, fare_amount double")
    return [f"{scratch_dir}/{name}" for name in ("first", "second", "third", "broken")]


EXPECTED = Counter({(1, 1, 5.0, None): 2, (2, 3, 7.0, 1.5): 1, (None, 3, 8.0, 2.5): 1, (None, 1, None, None): 1})


def trips_of(table: TripFileTable) -> Counter:
    rows = table.read().select("VendorID", F.dayofmonth("pickup_date"), "fare_amount", "Airport_fee").collect()
    return Counter(map(tuple, rows))


def test_files_in_any_order_give_one_table(spark, delivered, scratch_dir):
    whole = TripFileTable(spark, f"{scratch_dir}/whole")
    assert whole.read().isEmpty()
    statuses = {row["file"]: row["status"] for row in whole.load([*delivered, delivered[0] + "/"]).collect()}
    assert statuses == dict(zip(delivered, ["LOADED"] * 3 + ["REJECTED"]))
    assert trips_of(whole) == EXPECTED
    assert "dropoff" in whole.record().where("status = 'REJECTED'").first()["reason"]

    parts = TripFileTable(spark, f"{scratch_dir}/parts")
    for files in (delivered[2:], delivered[1:], delivered[:1], delivered):
        parts.load(files)
    assert trips_of(parts) == EXPECTED
    assert parts.record().where("status = 'LOADED'").count() == 3
    assert parts.load(delivered[:3]).isEmpty() and parts.load([]).isEmpty()


def test_a_load_that_dies_leaves_the_table_as_it_was(spark, delivered, scratch_dir, monkeypatch):
    table = TripFileTable(spark, f"{scratch_dir}/table")
    table.load(delivered[2:3])
    before = trips_of(table)

    def dies(*args, **options):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patched:
        patched.setattr(trip_files, "write_table", dies)
        with pytest.raises(OSError, match="went away"):
            table.load(delivered)
    assert trips_of(table) == before
    table.load(delivered)
    assert trips_of(table) == EXPECTED
