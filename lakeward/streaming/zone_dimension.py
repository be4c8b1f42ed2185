"""The type 2 zone dimension, kept current while deliveries and run outcomes stream in.

Whether a run counts, and from when, depends on rows that may still be on their way: a later event moves its
instant, and one bad row undoes it. So the stream keeps what arrived, split by hash buckets of the zones. After each
batch it judges anew the runs that the batch is about, and rebuilds the buckets that hold their zones. All other
buckets stay as they are.

Each batch writes folders of its own, so one that runs again after a failure writes the same rows in the same
place. Readers follow ``live``, which a batch writes last. Folders of earlier versions stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.operators import scd2
from lakeward.sources.files import read_if_written

EVENTS = "events"
FEED_COLUMNS = (scd2.KEY, *scd2.ATTRS, "ingested_at", "run_id")
ARRIVED_SCHEMA = f"{scd2.KEY} long, {', '.join(f'{name} string' for name in scd2.ATTRS)}, ingested_at timestamp, run_id string, event_at timestamp, batch_id long, bucket string"
RUNS_SCHEMA = "run_id string, instant timestamp, batch_id long"
LIVE_SCHEMA = "bucket string, filled boolean, batch_id long"


def start_zone_dimension(
    feed: DataFrame, events: DataFrame, folder: str, checkpoint: str, actor: str, buckets: int = 16, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the dimension under ``folder`` up to date with the streams of staged zone rows and run events.

    ``buckets`` must stay the same for a folder: about one for each million versions.
    """
    bucket = F.format_string("b%05d", F.pmod(F.xxhash64(scd2.KEY), F.lit(buckets)))
    deliveries = feed.select(*FEED_COLUMNS, F.lit(None).cast("timestamp").alias("event_at"), bucket.alias("bucket"))
    arrivals = deliveries.unionByName(events.select("run_id", "event_at", F.lit(EVENTS).alias("bucket")), allowMissingColumns=True)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/arrived/batch_id={batch_id}")
        arrived = spark.read.schema(ARRIVED_SCHEMA).parquet(f"{folder}/arrived")
        staged, outcomes = arrived.where(F.col("bucket") != EVENTS), arrived.where(F.col("bucket") == EVENTS)

        news = arrived.where(F.col("batch_id") == batch_id).select("run_id").distinct()
        rows = staged.join(news, "run_id", "left_semi")
        touched = [row["bucket"] for row in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        timed = scd2.feed_runs(rows, outcomes)
        passing = scd2.assert_results(scd2.feed_checks(scd2.run_candidates(rows, timed))).where("ok")
        judged = timed.join(passing.select("run_id", "ok"), "run_id", "left").select("run_id", F.when(F.col("ok"), F.col("instant")).alias("instant"))
        judged.write.mode("overwrite").parquet(f"{folder}/runs/batch_id={batch_id}")

        runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{folder}/runs").groupBy("run_id").agg(F.max_by("instant", "batch_id").alias("instant"))
        candidates = scd2.run_candidates(staged.where(F.col("bucket").isin(touched)), runs)
        versions, _ = scd2.apply_scd2(scd2.empty_dimension(spark), candidates, actor)
        rebuilt = f"{folder}/versions/batch_id={batch_id}"
        versions.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(rebuilt)
        filled = {row["bucket"] for row in spark.read.schema("bucket string").parquet(rebuilt).distinct().collect()}
        live = spark.createDataFrame([(name, name in filled) for name in touched], "bucket string, filled boolean")
        live.coalesce(1).write.mode("overwrite").parquet(f"{folder}/live/batch_id={batch_id}")

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def streamed_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension as the last finished batch left it."""
    live = read_if_written(spark, f"{folder}/live", LIVE_SCHEMA).groupBy("bucket").agg(F.max("batch_id").alias("batch_id"), F.max_by("filled", "batch_id").alias("filled"))
    paths = [f"{folder}/versions/batch_id={row['batch_id']}/bucket={row['bucket']}" for row in live.where("filled").collect()]
    return spark.read.schema(scd2.DIM_SCHEMA).parquet(*paths) if paths else scd2.empty_dimension(spark)
