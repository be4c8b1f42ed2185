"""Taxi-specific configuration: trip columns, the 14 trip rules, the scorecard catalog, labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from lakeward.operators.quality import (
    Rule,
    column_for,
    failed_rules,
    flag_rows,
    rule_non_negative,
    rule_not_null,
    rule_ordered,
    rule_range,
)

# The 19 columns of a raw yellow trip, in file order.
YELLOW_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

# Where the quality rules look for trip timestamps, in order of preference.
RULE_PICKUP_CANDIDATES = ("tpep_pickup_datetime", "pickup_datetime", "lpep_pickup_datetime", "pickup_ts")
RULE_DROPOFF_CANDIDATES = ("tpep_dropoff_datetime", "dropoff_datetime", "lpep_dropoff_datetime", "dropoff_ts")

# Stand for whichever timestamp columns a table has.
PICKUP_TIME, DROPOFF_TIME = "pickup time", "dropoff time"

#: The trip rules in evaluation order: name, the columns it needs, and how it is made of them.
TRIP_RULES: tuple[tuple[str, tuple[str, ...], Callable[..., Rule]], ...] = (
    ("vendor_not_null", ("VendorID",), rule_not_null),
    ("pickup_not_null", (PICKUP_TIME,), rule_not_null),
    ("dropoff_not_null", (DROPOFF_TIME,), rule_not_null),
    ("pickup_before_dropoff", (PICKUP_TIME, DROPOFF_TIME), rule_ordered),
    ("pu_location_not_null", ("PULocationID",), rule_not_null),
    ("do_location_not_null", ("DOLocationID",), rule_not_null),
    ("trip_distance_non_negative", ("trip_distance",), rule_non_negative),
    ("fare_amount_non_negative", ("fare_amount",), rule_non_negative),
    ("total_amount_non_negative", ("total_amount",), rule_non_negative),
    ("tip_amount_non_negative", ("tip_amount",), rule_non_negative),
    ("tolls_amount_non_negative", ("tolls_amount",), rule_non_negative),
    ("extra_non_negative", ("extra",), rule_non_negative),
    ("passenger_count_range", ("passenger_count",), partial(rule_range, lo=0, hi=8)),
    ("ratecode_range", ("RatecodeID",), partial(rule_range, lo=1, hi=6)),
)
TRIP_RULE_NAMES = tuple(name for name, _, _ in TRIP_RULES)

# Scorecard catalog: rule, quality dimension, business metric, owner, threshold label, action.
TRIP_SCORECARD_CATALOG = (
    ("vendor_not_null", "Completeness", "% trips missing VendorID", "Data Steward", "< 1%", "Block load"),
    ("pickup_not_null", "Completeness", "% trips missing pickup datetime", "Data Steward", "< 0.1%", "Block load"),
    ("dropoff_not_null", "Completeness", "% trips missing dropoff datetime", "Data Steward", "< 0.1%", "Block load"),
    ("pickup_before_dropoff", "Validity", "% trips with dropoff before pickup", "Data Owner", "0%", "Quarantine bad rows"),
    ("pu_location_not_null", "Completeness", "% trips missing pickup zone", "Data Steward", "< 0.5%", "Quarantine bad rows"),
    ("do_location_not_null", "Completeness", "% trips missing dropoff zone", "Data Steward", "< 0.5%", "Quarantine bad rows"),
)
SCORECARD_DOMAIN = "trips"

# Zone lookup columns: (source column, curated suffix).
ZONE_ATTRS = (("Zone", "zone"), ("Borough", "borough"), ("service_zone", "service_zone"))
TRIP_ROLES = (("pu", "PULocationID"), ("do", "DOLocationID"))
ORPHAN_ROLES = (("PULocationID", "PICKUP_NOT_IN_MASTER"), ("DOLocationID", "DROPOFF_NOT_IN_MASTER"))

# Matching thresholds and labels.
HIGH_CONFIDENCE = 0.95
MEDIUM_CONFIDENCE = 0.80
MIN_PASS_RATE = 0.98
MAX_MASTER_AGE_DAYS = 7


def trip_rules(
    df: DataFrame,
    pickup_candidates: Sequence[str] = RULE_PICKUP_CANDIDATES,
    dropoff_candidates: Sequence[str] = RULE_DROPOFF_CANDIDATES,
) -> list[Rule]:
    """The trip rules whose columns ``df`` has, in order."""
    times = {PICKUP_TIME: column_for(df, pickup_candidates), DROPOFF_TIME: column_for(df, dropoff_candidates)}
    known = {name: F.col(name) for name in df.columns} | {role: time for role, time in times.items() if time is not None}
    return [make(name, *map(known.get, needs)) for name, needs, make in TRIP_RULES if known.keys() >= set(needs)]


def flag_trips(df: DataFrame, **candidates) -> tuple[DataFrame, list[str]]:
    """Trips with one boolean per applicable rule, ``dq_pass`` and the ordered ``failed_rules``."""
    rules = trip_rules(df, **candidates)
    names = [r.name for r in rules]
    return failed_rules(flag_rows(df, rules), names), names


# Declared schemas of the delivered files, used where a reader must not infer (streams, CSV).
YELLOW_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField("tpep_pickup_datetime", TimestampType()),
        StructField("tpep_dropoff_datetime", TimestampType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        *[
            StructField(c, DoubleType())
            for c in (
                "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                "total_amount", "congestion_surcharge", "Airport_fee",
            )
        ],
    ]
)
ZONE_FEED_SCHEMA = StructType(
    [
        StructField("location_id", LongType()),
        StructField("borough", StringType()),
        StructField("zone_name", StringType()),
        StructField("service_zone", StringType()),
        StructField("ingested_at", TimestampType()),
        StructField("run_id", StringType()),
    ]
)
