"""Zone staging-feed queries and the reference-file exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, LongType, StringType, StructField, StructType

from lakeward.context import RunContext
from lakeward.operators import feeds, scd2
from lakeward.plans.tables import load, table_path
from lakeward.sources.files import read_csv, read_feed, write_csv_report
from lakeward.workspace import new_run_folder

DEFAULT_CTX = RunContext(run_id="zr_manual_stage", job_name="zone_master_sql_workflow", actor="mdm_workflow")
# Columns a delivered zone file must have, matched ignoring case.
FEED_COLUMNS = ("locationid", "borough", "zone", "service_zone")
ZONE_LOOKUP_SCHEMA = StructType(
    [
        StructField("LocationID", LongType(), True),
        StructField("Borough", StringType(), True),
        StructField("Zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)


def stage_batch(delivered: DataFrame, ctx: RunContext) -> DataFrame:
    """Conform a delivered zone file to the staging schema and tag it with the run.

    Columns match by name ignoring case; a missing one fails. The key becomes a 64-bit integer,
    NULL when it is not a whole number; text stays exactly as delivered.
    """
    names = {c.lower(): c for c in delivered.columns}
    missing = [n for n in FEED_COLUMNS if n not in names]
    if missing:
        raise ValueError(f"zone feed lacks required columns {missing}; columns are {delivered.columns}")
    raw_key = F.col(names["locationid"])
    if isinstance(delivered.schema[names["locationid"]].dataType, (DoubleType, FloatType, DecimalType)):
        key = F.when(raw_key == F.floor(raw_key), raw_key.try_cast("long"))
    else:
        key = raw_key.try_cast("long")
    return delivered.select(
        key.alias("location_id"),
        F.col(names["borough"]).cast("string").alias("borough"),
        F.col(names["zone"]).cast("string").alias("zone_name"),
        F.col(names["service_zone"]).cast("string").alias("service_zone"),
        ctx.now_col().alias("ingested_at"),
        F.lit(ctx.run_id).alias("run_id"),
    )


def complete_zones(lookup: DataFrame) -> DataFrame:
    """One row per zone id that has all attributes: a delivery fit for the feed checks. Of several
    spellings the smallest counts."""
    values = [name for name in lookup.columns if name != "LocationID"]
    chosen = lookup.dropna().groupBy("LocationID").agg(F.min(F.struct(*values)).alias("zone"))
    return chosen.select("LocationID", "zone.*")


def stage_zone_feed(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """The delivered zone reference conformed and tagged for appending to staging."""
    return stage_batch(read_feed(spark, table_path(tables_dir, "zone_lookup"), "parquet"), ctx)


def zone_feed_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed current state of all staged deliveries, newest run winning."""
    return feeds.latest_state(load(spark, tables_dir, "zone_feed"))


def zone_feed_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: keys new, missing, changed or unchanged against the previous run."""
    return feeds.snapshot_diff(load(spark, tables_dir, "zone_feed"))


def zone_feed_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows appended after their run was processed."""
    feed = load(spark, tables_dir, "zone_feed")
    return feeds.late_rows(feed, scd2.feed_runs(feed, load(spark, tables_dir, "run_events")))


def zone_feed_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of candidates breaking a feed rule, one row per reason."""
    feed = load(spark, tables_dir, "zone_feed")
    runs = scd2.feed_runs(feed, load(spark, tables_dir, "run_events"))
    return feeds.bad_rows(scd2.run_candidates(feed, runs))


def zone_lookup_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the zone reference as CSV with a header and read it back with a declared schema."""
    folder = new_run_folder(spark, "zone_lookup_csv")
    write_csv_report(load(spark, tables_dir, "zone_lookup"), folder, mode="overwrite", single_file=False)
    return read_csv(spark, folder, schema=ZONE_LOOKUP_SCHEMA)
