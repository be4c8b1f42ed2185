"""Jobs that write tables other teams read: validated green trips, rejected zone rows, the latest zones.

Each job takes the folder of its table and overwrites or updates what is there. Without a folder it starts a
new one. All return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.context import RunContext
from lakeward.operators.feeds import latest_state, upsert_latest_state
from lakeward.plans import feeds, lake
from lakeward.plans.tables import load
from lakeward.sources.files import write_partitioned, write_table
from lakeward.sources.versioned import VersionedTable
from lakeward.workspace import new_run_folder


def store_green_trips(spark: SparkSession, tables_dir: str, path: str | None = None, ctx: RunContext = lake.DEFAULT_CTX) -> DataFrame:
    """Validate the green trips and overwrite their table, one folder per pickup date."""
    path = path or new_run_folder(spark, "validated_green_trips")
    trips = lake.validate_green_trips(spark, tables_dir, ctx)
    write_partitioned(trips, path, ["pickup_date"])
    return spark.read.schema(trips.schema).parquet(path).select(*trips.columns)


def store_rejected_zone_rows(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Overwrite the feed quarantine with the staged zone rows that break a check, one row per reason."""
    path = path or new_run_folder(spark, "feed_quarantine")
    rejected = feeds.zone_feed_bad_rows(spark, tables_dir)
    write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def merge_deliveries(table: VersionedTable, deliveries: DataFrame, staging: DataFrame, ctx: RunContext) -> DataFrame:
    """Merge new ``deliveries`` into the keyed table of latest zones. ``staging`` tells when each run began, also
    of runs merged before; a late row of an older run never replaces one of a newer run."""
    starts = staging.groupBy("run_id").agg(F.min("ingested_at").alias("run_start"))
    before = table.version()
    state = table.rows_of(before) if before else latest_state(deliveries.limit(0))
    merged = upsert_latest_state(state, deliveries, starts)
    return table.rows_of(table.commit(merged.schema, table.stage_one(merged, "all"), ctx, ["all"], base=before))


def store_latest_zones(spark: SparkSession, tables_dir: str, path: str | None = None, ctx: RunContext = feeds.DEFAULT_CTX) -> DataFrame:
    """Merge every staged zone delivery into the keyed table of latest zones, the newest run winning."""
    staging = load(spark, tables_dir, "zone_feed")
    table = VersionedTable(spark, path or new_run_folder(spark, "latest_zones"))
    return merge_deliveries(table, staging, staging, ctx)
