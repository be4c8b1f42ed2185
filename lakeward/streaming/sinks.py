"""Idempotent changelog sink for stateful streaming aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def write_changelog(updates: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``updates`` (an update-mode aggregation) writing each batch to ``path/batch_id=N``.

    The batch's partition is replaced, not appended, so re-running a batch after a failure
    leaves exactly one copy of its rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_per_group(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current value of every group: its row from the latest batch that updated it.

    A ``max`` over ``(batch_id, values)`` per group, combined map-side, so a group updated by
    every batch is still reduced before the shuffle.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(v) for v in values])).alias("__latest")
    grouped = log.groupBy(*keys).agg(newest) if keys else log.agg(newest)
    return grouped.select(*keys, *[F.col(f"__latest.{v}").alias(v) for v in values])
