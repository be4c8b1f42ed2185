"""Trip files as they are delivered, month by month, loaded into one validated table.

Over the years the files name, type and leave out columns differently. Each load takes in the files that no
load took before, brings them to one schema and writes their valid trips. Then one small record lists the
files. Readers see only recorded loads, so a load that dies leaves the table as it was and may be repeated.

One job at a time may load files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from lakeward.context import RunContext
from lakeward.operators.prepare import DROPOFF_CANDIDATES, PICKUP_CANDIDATES, standardize_timestamps, validate_trips
from lakeward.plans import taxi
from lakeward.sources.files import read_if_written, write_partitioned, write_table

DEFAULT_CTX = RunContext(job_name="load_trip_files")
RECORD_SCHEMA = "file string, status string, reason string, load string, run_id string, loaded_at timestamp"
#: Names that files use for a column besides its own; case doesn't matter.
OTHER_NAMES = {"tpep_pickup_datetime": PICKUP_CANDIDATES, "tpep_dropoff_datetime": DROPOFF_CANDIDATES}


def delivered_names(schema: StructType) -> dict[str, str]:
    """Which column of a file holds which column of the table; those that the file lacks are left out."""
    present = {name.lower(): name for name in schema.names}
    found = {}
    for name in taxi.YELLOW_SCHEMA.names:
        known = [present[other.lower()] for other in (name, *OTHER_NAMES.get(name, ())) if other.lower() in present]
        if known:
            found[name] = known[0]
    return found


def validated_trips(files: DataFrame) -> DataFrame:
    """The valid trips of files of one schema, with the table's columns.

    Missing columns and values that don't fit a column's type become NULL. Files without fares are judged by their timestamps.
    """
    names = delivered_names(files.schema)
    trips = files.select(
        *(
            (F.col(f"`{names[field.name]}`").try_cast(field.dataType) if field.name in names else F.lit(None).cast(field.dataType)).alias(field.name)
            for field in taxi.YELLOW_SCHEMA
        )
    )
    return validate_trips(standardize_timestamps(trips), "fare_amount" if "fare_amount" in names else "").drop("pickup_ts", "dropoff_ts")


class TripFileTable:
    """The validated table under ``folder`` and the record of the files in it; empty at first."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.trips_path, self.record_path = spark, f"{folder.rstrip('/')}/trips", f"{folder.rstrip('/')}/loaded_files"

    def record(self) -> DataFrame:
        """One row per file and load that took or rejected it."""
        return read_if_written(self.spark, self.record_path, RECORD_SCHEMA)

    def load(self, files: Iterable[str], ctx: RunContext = DEFAULT_CTX) -> DataFrame:
        """Load those of the Parquet ``files`` (or folders) that aren't loaded yet; returns their rows of the record.

        A file without a pickup or dropoff column is rejected whole, and looked at again when it is offered again.
        """
        offered = self.spark.createDataFrame([(file.rstrip("/"),) for file in files], "file string").distinct()
        new = offered.join(self.record().where("status = 'LOADED'"), "file", "left_anti").orderBy("file")
        by_schema: dict[str, list[str]] = {}
        for row in new.collect():
            by_schema.setdefault(self.spark.read.parquet(row["file"]).schema.json(), []).append(row["file"])

        load, loaded, outcome = uuid.uuid4().hex, None, []
        for schema, alike in by_schema.items():
            files_alike = self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*alike)
            missing = sorted(set(OTHER_NAMES) - set(delivered_names(files_alike.schema)))
            if missing:
                outcome += [(file, "REJECTED", f"no column for {', '.join(missing)}", None) for file in alike]
                continue
            trips = validated_trips(files_alike)
            loaded = loaded.unionByName(trips) if loaded else trips
            outcome += [(file, "LOADED", None, load) for file in alike]
        if loaded:
            write_partitioned(loaded, f"{self.trips_path}/load={load}", ["pickup_date"])
        taken = self.spark.createDataFrame(outcome, "file string, status string, reason string, load string")
        taken = taken.withColumns({"run_id": F.lit(ctx.run_id), "loaded_at": ctx.now_col()})
        if outcome:
            write_table(taken.coalesce(1), self.record_path, mode="append")  # one file, so it appears at once
        return taken

    def read(self) -> DataFrame:
        """All valid trips of the loaded files; a filter on ``pickup_date`` reads only its folders."""
        schema = StructType(taxi.YELLOW_SCHEMA.fields[:]).add("pickup_date", DateType())
        loads = [row["load"] for row in self.record().where("status = 'LOADED'").select("load").distinct().collect()]
        if not loads:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(StructType(schema.fields[:]).add("load", StringType())).option("basePath", self.trips_path)
        return reader.parquet(*(f"{self.trips_path}/load={load}" for load in loads)).select(*schema.names)
