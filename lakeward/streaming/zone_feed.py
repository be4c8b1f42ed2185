"""Streaming zone-feed jobs: keyed latest state and running feed quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeward.operators.feeds import STATE_COLUMNS, trimmed_and_hashed
from lakeward.operators.scd2 import ATTRS, KEY
from lakeward.streaming.sinks import latest_per_group, write_changelog


def feed_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def latest_state_updates(feed: DataFrame) -> DataFrame:
    """Per (key, run): the run's earliest delivery seen and its preferred row so far.

    Arrival order does not matter: a run's start is a running minimum and the preferred row a
    running minimum of a sort key (latest ``ingested_at``, then smallest attributes, NULL first).
    Rows without a key still count towards their run's start.
    """
    rows = trimmed_and_hashed(feed)
    sort_key = [F.negative(F.unix_micros(F.col("ingested_at"))).alias("k0")]
    for i, a in enumerate(ATTRS):
        sort_key += [F.col(a).isNotNull().alias(f"n{i}"), F.col(a).alias(f"a{i}")]
    best = F.min(F.struct(*sort_key, *[F.col(c) for c in (*ATTRS, "hashdiff", "ingested_at")]))
    return rows.groupBy(KEY, "run_id").agg(F.min("ingested_at").alias("run_first_seen"), best.alias("best"))


def start_latest_state(feed: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return write_changelog(latest_state_updates(feed), changelog, checkpoint, trigger)


def latest_state_from_changelog(spark: SparkSession, changelog: str) -> DataFrame:
    """The keyed table: per key, the preferred row of the latest run (by the run's start)."""
    groups = latest_per_group(spark, changelog, [KEY, "run_id"])
    starts = groups.groupBy("run_id").agg(F.min("run_first_seen").alias("run_start"))
    keyed = groups.where(F.col(KEY).isNotNull()).join(starts, "run_id")
    pick = F.min(
        F.struct(
            F.negative(F.unix_micros(F.col("run_start"))).alias("r0"),
            F.col("run_id").alias("r1"),
            F.col("best").alias("b"),
            F.col("run_id").alias("rid"),
        )
    )
    chosen = keyed.groupBy(KEY).agg(pick.alias("__p"))
    return chosen.select(
        KEY,
        *[F.col(f"__p.b.{a}").alias(a) for a in ATTRS],
        F.col("__p.b.hashdiff").alias("hashdiff"),
        F.col("__p.rid").alias("last_run_id"),
        F.col("__p.b.ingested_at").alias("last_ingested_at"),
    ).select(*STATE_COLUMNS)


def feed_dq_updates(feed: DataFrame) -> DataFrame:
    """Per (run, key): rows and rows with a NULL attribute, as running counts."""
    attr_null = F.lit(False)
    for a in ATTRS:
        attr_null = attr_null | F.col(a).isNull()
    return feed.groupBy("run_id", KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(attr_null).alias("n_attr_null")
    )


def start_feed_dq(feed: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return write_changelog(feed_dq_updates(feed), changelog, checkpoint, trigger)


def feed_dq_from_changelog(spark: SparkSession, changelog: str) -> DataFrame:
    """Per run: rows, NULL keys, keys held by more than one row, rows with a NULL attribute."""
    groups = latest_per_group(spark, changelog, ["run_id", KEY])
    return feed_dq_totals(groups)


def feed_dq_totals(groups: DataFrame) -> DataFrame:
    return groups.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_keys"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_keys"),
        F.sum("n_attr_null").cast("long").alias("null_attr_rows"),
    )
