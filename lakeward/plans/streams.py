"""Streaming queries over the trip, zone-feed and run-event tables.

Each query starts its stream on the table's files, runs it until the available input is
consumed (``availableNow``), and returns the sink read back as a batch DataFrame. Sinks and
checkpoints live in a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.plans import taxi
from lakeward.plans.dimension import DEFAULT_CTX as DIMENSION_CTX
from lakeward.plans.matching import golden_zone_master
from lakeward.plans.tables import stream_source, table_path
from lakeward.streaming import runs as run_streams
from lakeward.streaming import trips as trip_streams
from lakeward.streaming import zone_dimension as dimension_streams
from lakeward.streaming import zone_feed as feed_streams
from lakeward.streaming.sinks import latest_per_group
from lakeward.workspace import new_run_folder

VALIDATED_EXTRA = "pickup_ts timestamp, dropoff_ts timestamp, pickup_date date, governance_zone string, ingested_at timestamp, source_system string"


#: A task sorts its share of a micro-batch by pickup date, in memory, so a long backlog is taken in parts of this size.
VALIDATION_BATCH_BYTES = 256 << 20


def _trips(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    source = stream_source(table_path(tables_dir, "yellow_trips"))
    return trip_streams.trip_stream(spark, source, taxi.YELLOW_SCHEMA, max_bytes_per_trigger=max_bytes_per_trigger)


def validated_sink_schema() -> str:
    return taxi.YELLOW_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + ", " + VALIDATED_EXTRA


def stream_validate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated layer kept current from the raw trip files as a stream."""
    folder = new_run_folder(spark, "stream_validate_trips")
    trip_streams.start_validation(_trips(spark, tables_dir, VALIDATION_BATCH_BYTES), f"{folder}/validated", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(validated_sink_schema()).parquet(f"{folder}/validated")


def stream_quarantine_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine (returned) and clean sinks filled from the raw trip stream."""
    folder = new_run_folder(spark, "stream_quarantine_trips")
    queries = trip_streams.start_quarantine(
        _trips(spark, tables_dir), f"{folder}/quarantine", f"{folder}/clean", f"{folder}/checkpoint"
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{folder}/quarantine")


def stream_hourly_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per UTC pickup hour and pickup zone, kept exact across late rows and restarts."""
    folder = new_run_folder(spark, "stream_hourly_zone_demand")
    trip_streams.start_hourly_zone_demand(
        _trips(spark, tables_dir), f"{folder}/changelog", f"{folder}/checkpoint"
    ).awaitTermination()
    return latest_per_group(spark, f"{folder}/changelog", ["window_start", "PULocationID"]).select(
        "window_start", "PULocationID", F.col("trips").cast("long").alias("trips")
    )


def stream_orphan_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned zone references of validated trips, flagged as trip files stream in."""
    folder = new_run_folder(spark, "stream_orphan_trips")
    master_path = f"{folder}/golden_zone_master"
    golden_zone_master(spark, tables_dir).write.parquet(master_path)
    master_ids = spark.read.parquet(master_path).select("LocationID")
    trip_streams.start_orphans(
        _trips(spark, tables_dir), master_ids, f"{folder}/orphans", f"{folder}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/orphans")


def stream_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running quality totals over the raw trip stream."""
    folder = new_run_folder(spark, "stream_quality_summary")
    trip_streams.start_quality_totals(
        _trips(spark, tables_dir), f"{folder}/changelog", f"{folder}/checkpoint"
    ).awaitTermination()
    totals = latest_per_group(spark, f"{folder}/changelog", [])
    names = [f"{n}_fail_count" for n in taxi.TRIP_RULE_NAMES]
    return totals.select(
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("passed_rows").cast("long").alias("passed_rows"),
        (F.col("total_rows") - F.col("passed_rows")).cast("long").alias("failed_rows"),
        *[F.col(n).cast("long").alias(n) for n in names],
    )


def _feed(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return feed_streams.feed_stream(spark, stream_source(table_path(tables_dir, "zone_feed")), taxi.ZONE_FEED_SCHEMA, max_files_per_trigger)


def stream_zone_feed_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed zone current-state table maintained from staging read as a stream."""
    folder = new_run_folder(spark, "stream_zone_feed_latest_state")
    feed_streams.start_latest_state(_feed(spark, tables_dir), f"{folder}/changelog", f"{folder}/checkpoint").awaitTermination()
    return feed_streams.latest_state_from_changelog(spark, f"{folder}/changelog")


def stream_zone_feed_dq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running feed quality counts per run while staged rows stream in."""
    folder = new_run_folder(spark, "stream_zone_feed_dq")
    feed_streams.start_feed_dq(_feed(spark, tables_dir), f"{folder}/changelog", f"{folder}/checkpoint").awaitTermination()
    return feed_streams.feed_dq_from_changelog(spark, f"{folder}/changelog")


def stream_zone_dimension(spark: SparkSession, tables_dir: str, actor: str = DIMENSION_CTX.actor) -> DataFrame:
    """The type 2 zone dimension, kept from staged zone rows and run events as they stream in."""
    folder = new_run_folder(spark, "stream_zone_dimension")
    events = _events(spark, tables_dir)
    dimension_streams.start_zone_dimension(_feed(spark, tables_dir), events, folder, f"{folder}/checkpoint", actor).awaitTermination()
    return dimension_streams.streamed_dimension(spark, folder)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.readStream.schema(run_streams.EVENT_SCHEMA).parquet(stream_source(table_path(tables_dir, "run_events")))


def stream_overdue_runs(spark: SparkSession, tables_dir: str, max_hours: float = 24) -> DataFrame:
    """Runs that reported no outcome within ``max_hours``, each alerted once while run events stream in."""
    folder = new_run_folder(spark, "stream_overdue_runs")
    run_streams.start_overdue_alerts(_events(spark, tables_dir), folder, f"{folder}/checkpoint", max_hours).awaitTermination()
    return run_streams.overdue_runs(spark, folder)
