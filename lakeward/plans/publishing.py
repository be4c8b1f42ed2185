"""What becomes of the raw trips: which are published, and where the others went.

A month is published only if enough of its curated trips pass the quality rules. The counts come
from one pass over the raw trips, aggregated by day and zone pair; repeated lookup lines multiply
curated trips and enter as a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.context import RunContext
from lakeward.functions.temporal import utc_date
from lakeward.plans import taxi
from lakeward.plans.lake import DEFAULT_CTX, enrich_curated_trips, validate_yellow_trips, zone_lookup
from lakeward.plans.matching import zone_match_keys
from lakeward.plans.tables import load
from lakeward.workspace import materialize


def daily_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date: raw trips, those that validation drops by reason, validated and curated
    trips, and curated trips that fail a quality rule."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    flagged, _ = taxi.flag_trips(load(spark, tables_dir, "yellow_trips"))
    fate = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff < pickup, "reversed")
        .when(F.col("fare_amount") > 0, "validated")
        .otherwise("unpaid")
    )
    pairs = flagged.groupBy(utc_date(pickup).alias("pickup_date"), "PULocationID", "DOLocationID").agg(
        F.count("*").alias("raw_rows"),
        *(F.count_if(fate == name).alias(f"{name}_rows") for name in ("missing_time", "reversed", "unpaid", "validated")),
        F.count_if((fate == "validated") & ~F.col("dq_pass")).alias("failing"),
    )
    lines = zone_lookup(spark, tables_dir).where("LocationID is not null").groupBy("LocationID").agg(F.count("*").alias("n"))
    pairs = pairs.join(lines.toDF("PULocationID", "pu_lines"), "PULocationID", "left").join(lines.toDF("DOLocationID", "do_lines"), "DOLocationID", "left")
    weight = F.coalesce("pu_lines", F.lit(1)) * F.coalesce("do_lines", F.lit(1))
    counts = ("raw_rows", "missing_time_rows", "reversed_rows", "unpaid_rows", "validated_rows")
    return pairs.groupBy("pickup_date").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.sum(F.col("validated_rows") * weight).alias("curated_rows"),
        F.sum(F.col("failing") * weight).alias("quarantined_rows"),
    )


def published_months(daily: DataFrame, min_rate: float) -> DataFrame:
    """The first days of the months in which at least ``min_rate`` of the curated trips pass."""
    month = F.trunc("pickup_date", "month").alias("month")
    totals = daily.groupBy(month).agg(F.sum("curated_rows").alias("curated"), F.sum("quarantined_rows").alias("failed"))
    return totals.where(F.try_divide(F.col("curated") - F.col("failed"), F.col("curated")) >= min_rate).select("month")


def published_curated_trips(
    spark: SparkSession, tables_dir: str, min_rate: float = taxi.MIN_PASS_RATE, ctx: RunContext = DEFAULT_CTX
) -> DataFrame:
    """Curated trips that pass every rule, of the months that are published.

    The months go to every task. Dealing the trips out by month would put each month in one task.
    """
    curated = enrich_curated_trips(spark, tables_dir, ctx)
    flagged, _ = taxi.flag_trips(curated)
    months = published_months(daily_layer_counts(spark, tables_dir), min_rate)
    passing = flagged.where("dq_pass").select(*curated.columns)
    return passing.join(F.broadcast(months), F.trunc(passing["pickup_date"], "month") == months["month"], "left_semi")


def trip_layer_reconciliation(spark: SparkSession, tables_dir: str, min_rate: float = taxi.MIN_PASS_RATE) -> DataFrame:
    """Per pickup date, how many raw trips were dropped and why, curated, quarantined and published."""
    daily = materialize(daily_layer_counts(spark, tables_dir), "trip_layer_reconciliation")
    months = published_months(daily, min_rate)
    judged = daily.join(months, F.trunc(daily["pickup_date"], "month") == months["month"], "left")
    published = F.when(F.col("month").isNotNull(), F.col("curated_rows") - F.col("quarantined_rows")).otherwise(0)
    return judged.select(*daily.columns, published.alias("published_rows"))


def zone_crosswalk(keyed: DataFrame) -> DataFrame:
    """``zone_id`` and ``golden_id``, the id that survives deduplication, for every zone id.

    Surviving ids map to themselves. An id delivered under several match keys maps to the smallest
    of their survivors.
    """
    rows = keyed.where("LocationID is not null").select("LocationID", "match_key").distinct()
    survivors = rows.groupBy("match_key").agg(F.min("LocationID").alias("survivor"))
    survives = F.max(F.col("survivor") == F.col("LocationID"))
    return rows.join(survivors, "match_key").groupBy(F.col("LocationID").alias("zone_id")).agg(
        F.when(survives, F.first("LocationID")).otherwise(F.min("survivor")).alias("golden_id")
    )


def trips_on_golden_zones(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Validated trips with the surviving ids of their pickup and dropoff zones (NULL: unknown zone).
    The crosswalk from retired to surviving ids is written as a table first."""
    crosswalk = materialize(zone_crosswalk(zone_match_keys(spark, tables_dir)), "zone_crosswalk")
    trips = validate_yellow_trips(spark, tables_dir, ctx).select(*taxi.YELLOW_COLUMNS, "pickup_date")
    for column, name in (("PULocationID", "pu_golden_id"), ("DOLocationID", "do_golden_id")):
        found = crosswalk.toDF("_zone", name)
        trips = trips.join(found, trips[column] == found["_zone"], "left").drop("_zone")
    return trips
