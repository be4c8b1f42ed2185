"""Streaming trip jobs: validation, quarantine, hourly demand, orphans and quality totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeward.context import RunContext
from lakeward.functions.temporal import utc_hour
from lakeward.operators.prepare import stamp_lineage, standardize_timestamps, validate_trips
from lakeward.operators.quality import split_quarantine
from lakeward.plans import taxi
from lakeward.streaming.sinks import write_changelog

AVAILABLE_NOW = {"availableNow": True}
STREAM_CTX = RunContext(job_name="stream_validate_trips")


def trip_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Raw trip files under ``path`` as a stream with a declared schema; a micro-batch is limited by files or by bytes."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(path)


def validated_stream(raw: DataFrame) -> DataFrame:
    """The validation rules on a stream; ``ingested_at`` is the micro-batch's processing time."""
    validated = validate_trips(standardize_timestamps(raw))
    return stamp_lineage(validated, "validated", STREAM_CTX).withColumn("ingested_at", F.current_timestamp())


def start_validation(raw: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append validated trips to ``sink`` partitioned by ``pickup_date``, exactly once."""
    return (
        validated_stream(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("pickup_date")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(sink)
    )


def start_quarantine(
    raw: DataFrame, quarantine_sink: str, clean_sink: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Failing rows to the quarantine sink, passing rows to the clean sink.

    Two queries over the same source, each with its own checkpoint and exactly-once file sink.
    """
    flagged, _ = taxi.flag_trips(raw)
    clean, quarantine = split_quarantine(flagged, raw.columns)
    q1 = (
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(quarantine_sink)
    )
    q2 = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/clean")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(clean_sink)
    )
    return q1, q2


def hourly_zone_demand_updates(raw: DataFrame) -> DataFrame:
    """Running trips per (UTC pickup hour, pickup zone); NULL pickups are ignored."""
    timed = raw.where(F.col("tpep_pickup_datetime").isNotNull())
    return timed.groupBy(utc_hour(F.col("tpep_pickup_datetime")).alias("window_start"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )


def start_hourly_zone_demand(raw: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return write_changelog(hourly_zone_demand_updates(raw), changelog, checkpoint, trigger)


def quality_totals_updates(raw: DataFrame) -> DataFrame:
    """Running totals over the stream: checked, passed, failed and failures per rule."""
    flagged, names = taxi.flag_trips(raw)
    aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("dq_pass")).alias("passed_rows")]
    aggs += [F.count_if(~F.col(n)).alias(f"{n}_fail_count") for n in names]
    return flagged.groupBy().agg(*aggs)


def start_quality_totals(raw: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return write_changelog(quality_totals_updates(raw), changelog, checkpoint, trigger)


def orphan_stream(raw: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Validated stream rows whose pickup or dropoff zone is NULL or absent from the master."""
    validated = validate_trips(standardize_timestamps(raw)).select(*raw.columns)
    ids = master_ids.where(F.col("LocationID").isNotNull()).select(F.col("LocationID").cast("long").alias("__id")).distinct()
    out = validated
    flags = []
    for i, (fact_key, orphan_type) in enumerate(taxi.ORPHAN_ROLES):
        marker = ids.select(F.col("__id").alias(f"__m{i}"), F.lit(True).alias(f"__hit{i}"))
        out = out.join(marker, F.col(fact_key).try_cast("long") == marker[f"__m{i}"], "left")
        flags.append(F.when(F.col(f"__hit{i}").isNull(), F.lit(orphan_type)))
    return out.select(*raw.columns, F.explode(F.array_compact(F.array(*flags))).alias("orphan_type"))


def start_orphans(raw: DataFrame, master_ids: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return (
        orphan_stream(raw, master_ids)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(sink)
    )
