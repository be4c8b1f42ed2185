"""Lake pipeline queries: raw trips to validated and curated layers, and the trip reports.

Reports that only need zone attributes per trip aggregate the trips first (by zone pair) and join
the small aggregate to the lookup, so the join never sees a trip row and a hot pickup zone costs
nothing more than any other zone. Lookup lines repeated under one id still multiply trips, as
they would in a row-level join: the multiplicity is carried as a weight.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.context import RunContext, ts_lit
from lakeward.operators.integrity import enrich_roles
from lakeward.operators.prepare import conform_schema, stamp_lineage, trip_duration, validated_layer
from lakeward.plans import taxi
from lakeward.plans.tables import load

DEFAULT_CTX = RunContext(job_name="lake_validate_enrich")
PERIOD_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
PERIOD_END = datetime(2024, 4, 1, tzinfo=timezone.utc)
# Dates re-validated by the backfill query when none are given.
DEFAULT_BACKFILL_DATES = (date(2024, 1, 15), date(2024, 2, 29), date(2024, 3, 31))
#: A task that looks for equal trips keeps its rows in memory, so their number decides how many tasks share them.
TRIPS_PER_TASK = 500_000


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone reference with an integer key and text attributes as delivered."""
    raw = load(spark, tables_dir, "zone_lookup")
    return conform_schema(
        raw,
        {
            "LocationID": ("LocationID", "bigint"),
            "Borough": ("Borough", "string"),
            "Zone": ("Zone", "string"),
            "service_zone": ("service_zone", "string"),
        },
    )


def curated_layer(validated: DataFrame, lookup: DataFrame, ctx: RunContext) -> DataFrame:
    """Validated trips plus duration and pickup/dropoff zone attributes; zone becomes ``curated``."""
    timed = trip_duration(validated)
    enriched = enrich_roles(timed, lookup, taxi.TRIP_ROLES, "LocationID", taxi.ZONE_ATTRS)
    return stamp_lineage(enriched, "curated", ctx, source_system=None)


def validate_yellow_trips(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Validated layer of yellow trips: both timestamps, dropoff >= pickup, fare > 0, lineage."""
    return validated_layer(load(spark, tables_dir, "yellow_trips"), ctx)


def validate_green_trips(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Validated layer of green trips (``lpep_`` timestamps are detected by name)."""
    return validated_layer(load(spark, tables_dir, "green_trips"), ctx)


def enrich_curated_trips(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Curated layer: validated yellow trips with duration and zone attributes per role."""
    return curated_layer(validate_yellow_trips(spark, tables_dir, ctx), zone_lookup(spark, tables_dir), ctx)


def _pair_aggregate(trips: DataFrame, *aggs) -> DataFrame:
    return trips.groupBy("PULocationID", "DOLocationID").agg(*aggs)


def _lookup_multiplicity(lookup: DataFrame, alias: str) -> DataFrame:
    """Number of lookup lines per id: how many times a row-level join would repeat a trip."""
    return lookup.groupBy(F.col("LocationID").alias(f"{alias}_id")).agg(F.count(F.lit(1)).alias(f"{alias}_lines"))


def trips_by_pickup_borough(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Per pickup borough of the curated trips: trips, trips passing all 14 rules, mean duration
    of passing trips. The rules read trip columns only, so they are evaluated before the join."""
    validated = trip_duration(validate_yellow_trips(spark, tables_dir, ctx))
    flagged, _ = taxi.flag_trips(validated)
    passing_duration = F.when(F.col("dq_pass"), F.col("trip_duration_min"))
    pairs = _pair_aggregate(
        flagged,
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("dq_pass")).alias("n_pass"),
        F.sum(passing_duration).alias("dur_sum"),
        F.count(passing_duration).alias("dur_n"),
    )
    lookup = zone_lookup(spark, tables_dir)
    pu = lookup.select(F.col("LocationID").alias("pu_id"), F.col("Borough").alias("pu_borough"))
    do = _lookup_multiplicity(lookup, "do")
    joined = pairs.join(pu, pairs.PULocationID == pu.pu_id, "left").join(do, pairs.DOLocationID == do.do_id, "left")
    weight = F.coalesce(F.col("do_lines"), F.lit(1))
    return joined.groupBy("pu_borough").agg(
        F.sum(F.col("n") * weight).cast("long").alias("trips"),
        F.sum(F.col("n_pass") * weight).cast("long").alias("passed_trips"),
        F.try_divide(F.sum(F.col("dur_sum") * weight), F.sum(F.col("dur_n") * weight)).alias("avg_duration_min"),
    )


def borough_flow_matrix(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Trips, fares, mean distance and mean duration per (pickup borough, dropoff borough)."""
    validated = trip_duration(validate_yellow_trips(spark, tables_dir, ctx))
    pairs = _pair_aggregate(
        validated,
        F.count(F.lit(1)).alias("n"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("trip_distance").alias("dist_sum"),
        F.count("trip_distance").alias("dist_n"),
        F.sum("trip_duration_min").alias("dur_sum"),
        F.count("trip_duration_min").alias("dur_n"),
    )
    lookup = zone_lookup(spark, tables_dir)
    pu = lookup.select(F.col("LocationID").alias("pu_id"), F.col("Borough").alias("pu_borough"))
    do = lookup.select(F.col("LocationID").alias("do_id"), F.col("Borough").alias("do_borough"))
    joined = pairs.join(pu, pairs.PULocationID == pu.pu_id, "left").join(do, pairs.DOLocationID == do.do_id, "left")
    return joined.groupBy("pu_borough", "do_borough").agg(
        F.sum("n").cast("long").alias("trips"),
        F.sum("fare_sum").alias("fare_total"),
        F.try_divide(F.sum("dist_sum"), F.sum("dist_n")).alias("avg_distance"),
        F.try_divide(F.sum("dur_sum"), F.sum("dur_n")).alias("avg_duration_min"),
    )


def daily_zone_demand(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Trips, passengers, fares and totals per (pickup date, pickup zone) of validated trips."""
    validated = validate_yellow_trips(spark, tables_dir, ctx)
    return validated.groupBy("pickup_date", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("total_amount").alias("total_amount_sum"),
    )


def _equal_trips_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow trips with equal rows in one partition, in more partitions the more trips there are."""
    raw = load(spark, tables_dir, "yellow_trips")
    tasks = max(spark.sparkContext.defaultParallelism, -(-raw.count() // TRIPS_PER_TASK))
    return raw.repartition(tasks, *raw.columns)


def trip_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw trip row delivered more than once, with its number of copies."""
    raw = _equal_trips_together(spark, tables_dir)
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow trips with exact repeats collapsed to one copy (NULL equals NULL)."""
    return _equal_trips_together(spark, tables_dir).dropDuplicates()


def out_of_period_trips(
    spark: SparkSession,
    tables_dir: str,
    period_start: datetime = PERIOD_START,
    period_end: datetime = PERIOD_END,
    ctx: RunContext = DEFAULT_CTX,
) -> DataFrame:
    """Validated trips picked up before ``period_start`` or at/after ``period_end``."""
    validated = validate_yellow_trips(spark, tables_dir, ctx)
    outside = (F.col("pickup_ts") < ts_lit(period_start)) | (F.col("pickup_ts") >= ts_lit(period_end))
    return validated.where(outside).select(*taxi.YELLOW_COLUMNS, "pickup_date")


def _common_trip_columns(df: DataFrame, fleet: str) -> DataFrame:
    return df.select(
        F.lit(fleet).alias("fleet"),
        F.col("VendorID").cast("long").alias("VendorID"),
        "pickup_ts",
        "dropoff_ts",
        "pickup_date",
        F.col("PULocationID").cast("long").alias("PULocationID"),
        F.col("DOLocationID").cast("long").alias("DOLocationID"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("payment_type").cast("double").alias("payment_type"),
    )


def validated_trips_all_fleets(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Validated yellow and green trips with common columns and a ``fleet`` label."""
    yellow = _common_trip_columns(validate_yellow_trips(spark, tables_dir, ctx), "yellow")
    green = _common_trip_columns(validate_green_trips(spark, tables_dir, ctx), "green")
    return yellow.unionByName(green)


def approx_trip_duration_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000, ctx: RunContext = DEFAULT_CTX
) -> DataFrame:
    """Approximate p50/p90/p99 of trip duration per pickup zone; rank error at most trips/accuracy.

    ``percentile_approx`` merges per-partition sketches, so a hot zone is combined map-side.
    """
    timed = trip_duration(validate_yellow_trips(spark, tables_dir, ctx))
    q = F.percentile_approx("trip_duration_min", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "PULocationID",
        "trips",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_zone_pairs(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01, ctx: RunContext = DEFAULT_CTX
) -> DataFrame:
    """Per pickup date: exact trips and a HyperLogLog++ estimate of distinct (pickup, dropoff)
    zone pairs; a NULL zone counts as a value because the pair is hashed as a struct."""
    validated = validate_yellow_trips(spark, tables_dir, ctx)
    pair = F.struct("PULocationID", "DOLocationID")
    return validated.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, rsd).cast("long").alias("distinct_pairs"),
    )


def top_pickup_zones(spark: SparkSession, tables_dir: str, k: int = 10, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """The ``k`` pickup zones with most validated trips (ties: smaller id) with their zone name."""
    validated = validate_yellow_trips(spark, tables_dir, ctx)
    counts = validated.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    top = counts.orderBy(F.desc("trips"), F.asc("PULocationID")).limit(k)
    names = zone_lookup(spark, tables_dir).groupBy("LocationID").agg(F.min("Zone").alias("zone"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("PULocationID"))))
    return ranked.join(names, ranked.PULocationID == names.LocationID, "left").select(
        F.col("rank").cast("int").alias("rank"), "PULocationID", "zone", F.col("trips").cast("long").alias("trips")
    )


def backfill_rows(validated: DataFrame, dates: Iterable[date]) -> DataFrame:
    """The validated rows of the chosen pickup dates."""
    return validated.where(F.col("pickup_date").isin([F.lit(d) for d in dates]))
