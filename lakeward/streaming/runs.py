"""Alerts about runs that report no outcome in time, sent while their events stream in.

What is known of each run is a running aggregate in the state store. It decides about the runs that
a batch updates; the passing of time decides about all the others. So each batch also leaves a
table of the runs still without a timely outcome, and the next batch joins its updates to it. Only
that table is read again, not the runs that ended well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.operators.audit import FINAL_EVENTS
from lakeward.streaming.sinks import latest_per_group

EVENT_SCHEMA = "run_id string, job_name string, event_type string, event_at timestamp"
OPEN_SCHEMA = "run_id string, job_name string, started_at timestamp, deadline timestamp, alerted boolean"
ALERT_COLUMNS = ("run_id", "job_name", "started_at", "deadline")


def run_progress(events: DataFrame) -> DataFrame:
    """Per run: its earliest start, its earliest outcome and its newest event so far, in any order of arrival."""
    start = F.when(F.col("event_type") == "STARTED", F.struct("event_at", "job_name"))
    outcome = F.when(F.col("event_type").isin(list(FINAL_EVENTS)), F.col("event_at"))
    return events.groupBy("run_id").agg(
        F.min(start).alias("start"), F.min(outcome).alias("first_outcome"), F.max("event_at").alias("last_event")
    )


def without_timely_outcome(progress: DataFrame, max_hours: float) -> DataFrame:
    """The progress rows with ``deadline``, and ``open``: started, and no outcome by the deadline."""
    deadline = F.timestamp_micros(F.unix_micros("start.event_at") + F.lit(int(max_hours * 3_600_000_000)))
    late = F.col("first_outcome").isNull() | (F.col("first_outcome") > F.col("deadline"))
    return progress.select(
        "run_id", F.col("start.job_name").alias("job_name"), F.col("start.event_at").alias("started_at"), deadline.alias("deadline"), "first_outcome"
    ).withColumn("open", F.col("deadline").isNotNull() & late)


def start_overdue_alerts(events: DataFrame, folder: str, checkpoint: str, max_hours: float = 24, trigger: dict | None = None) -> StreamingQuery:
    """Write an alert to ``folder/alerts`` once for every run whose deadline passes without an outcome.

    The deadline is ``max_hours`` after the run's earliest start, and the present is the newest
    ``event_at`` received. An outcome that is dated by the deadline but arrives after the alert
    withdraws it (a row with ``overdue`` false); an earlier start that arrives late corrects it.

    Each batch writes folders of its own and reads those of the batch before, so a batch that runs
    again after a failure writes the same rows. Only ``folder/alerts`` is
    for readers; of the other folders, those of earlier batches aren't read again.
    """

    def send(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{folder}/updates/batch={batch_id}")
        updates = spark.read.schema(batch.schema).parquet(f"{folder}/updates/batch={batch_id}")
        seen = updates.agg(F.max("last_event").alias("present"))
        waiting = spark.createDataFrame([], OPEN_SCHEMA)
        if batch_id:
            seen = seen.unionByName(spark.read.parquet(f"{folder}/present/batch={batch_id - 1}"))
            waiting = spark.read.schema(OPEN_SCHEMA).parquet(f"{folder}/open/batch={batch_id - 1}")
        seen.agg(F.max("present").alias("present")).write.mode("overwrite").parquet(f"{folder}/present/batch={batch_id}")
        present = spark.read.parquet(f"{folder}/present/batch={batch_id}").first()["present"]

        now, before = without_timely_outcome(updates, max_hours).alias("now"), waiting.alias("before")
        updated = F.col("now.open").isNotNull()
        known = now.join(before, F.col("now.run_id").eqNullSafe(F.col("before.run_id")), "full").select(
            *(F.when(updated, F.col(f"now.{name}")).otherwise(F.col(f"before.{name}")).alias(name) for name in ALERT_COLUMNS),
            F.coalesce("now.open", F.lit(True)).alias("open"),
            F.coalesce("before.alerted", F.lit(False)).alias("alerted"),
            F.col("before.started_at").alias("alerted_start"),
            F.col("before.job_name").alias("alerted_job"),
        )
        overdue = F.col("open") & F.coalesce(F.col("deadline") < F.lit(present), F.lit(False))
        known = known.withColumn("overdue", overdue)
        corrected = ~(F.col("started_at").eqNullSafe(F.col("alerted_start")) & F.col("job_name").eqNullSafe(F.col("alerted_job")))
        news = known.where((F.col("overdue") != F.col("alerted")) | (F.col("overdue") & corrected))
        news.select(*ALERT_COLUMNS, "overdue").write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={batch_id}")
        still = known.where("open").select(*ALERT_COLUMNS, F.col("overdue").alias("alerted"))
        still.write.mode("overwrite").parquet(f"{folder}/open/batch={batch_id}")

    writer = run_progress(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(send)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def overdue_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that stand: one row per run, without those withdrawn."""
    return latest_per_group(spark, f"{folder}/alerts", ["run_id"]).where("overdue").select(*ALERT_COLUMNS)
