"""Reference SQL (DuckDB dialect) stating what the lake queries return.

Each constant is an independent statement of one query's result over views named after the
input tables; the tests run it in DuckDB and compare it with the Spark plan. The clock is the
default run context's ``2024-04-01 00:00:00 UTC``.
"""

NOW = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"


def _validated(table: str, pickup: str, dropoff: str) -> str:
    return f"""
    SELECT *, {pickup} AS pickup_ts, {dropoff} AS dropoff_ts,
           CAST(timezone('UTC', {pickup}) AS DATE) AS pickup_date,
           'validated' AS governance_zone, {NOW} AS ingested_at, 'NYC_TLC' AS source_system
    FROM {table}
    WHERE {pickup} IS NOT NULL AND {dropoff} IS NOT NULL AND {dropoff} >= {pickup} AND fare_amount > 0
    """


def _flags(pickup: str, dropoff: str) -> str:
    amounts = ("trip_distance", "fare_amount", "total_amount", "tip_amount", "tolls_amount", "extra")
    parts = [
        "coalesce(VendorID IS NOT NULL, false) AS vendor_not_null",
        f"coalesce({pickup} IS NOT NULL, false) AS pickup_not_null",
        f"coalesce({dropoff} IS NOT NULL, false) AS dropoff_not_null",
        f"coalesce({pickup} <= {dropoff}, false) AS pickup_before_dropoff",
        "coalesce(PULocationID IS NOT NULL, false) AS pu_location_not_null",
        "coalesce(DOLocationID IS NOT NULL, false) AS do_location_not_null",
    ]
    parts += [f"coalesce({a} IS NULL OR {a} >= 0, false) AS {a}_non_negative" for a in amounts]
    parts += [
        "coalesce(passenger_count IS NULL OR passenger_count BETWEEN 0 AND 8, false) AS passenger_count_range",
        "coalesce(RatecodeID IS NULL OR RatecodeID BETWEEN 1 AND 6, false) AS ratecode_range",
    ]
    return ",\n       ".join(parts)


RULES = (
    "vendor_not_null", "pickup_not_null", "dropoff_not_null", "pickup_before_dropoff",
    "pu_location_not_null", "do_location_not_null", "trip_distance_non_negative",
    "fare_amount_non_negative", "total_amount_non_negative", "tip_amount_non_negative",
    "tolls_amount_non_negative", "extra_non_negative", "passenger_count_range", "ratecode_range",
)
ALL_PASS = " AND ".join(RULES)
FAILED_LIST = "list_filter([" + ", ".join(f"CASE WHEN NOT {r} THEN '{r}' END" for r in RULES) + "], lambda x: x IS NOT NULL)"
YELLOW_FLAGS = _flags("tpep_pickup_datetime", "tpep_dropoff_datetime")
VALIDATED_YELLOW = _validated("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")
VALIDATED_GREEN = _validated("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")
DURATION = "(floor(epoch_us(dropoff_ts) / 1000000.0) - floor(epoch_us(pickup_ts) / 1000000.0)) / 60.0"

CURATED_YELLOW = f"""
    SELECT v.* EXCLUDE (governance_zone, ingested_at, source_system),
           'curated' AS governance_zone, v.ingested_at, v.source_system,
           {DURATION} AS trip_duration_min,
           pu.LocationID AS pu_location_id, pu.Zone AS pu_zone, pu.Borough AS pu_borough, pu.service_zone AS pu_service_zone,
           dz.LocationID AS do_location_id, dz.Zone AS do_zone, dz.Borough AS do_borough, dz.service_zone AS do_service_zone,
           {NOW} AS curated_at
    FROM ({VALIDATED_YELLOW}) v
    LEFT JOIN zone_lookup pu ON v.PULocationID = pu.LocationID
    LEFT JOIN zone_lookup dz ON v.DOLocationID = dz.LocationID
"""

FLAGGED_YELLOW = f"""
    SELECT *, {ALL_PASS} AS dq_pass, {FAILED_LIST} AS failed_rules
    FROM (SELECT *, {YELLOW_FLAGS} FROM yellow_trips)
"""

VALIDATE_YELLOW_TRIPS = VALIDATED_YELLOW
VALIDATE_GREEN_TRIPS = VALIDATED_GREEN
ENRICH_CURATED_TRIPS = CURATED_YELLOW

TRIPS_BY_PICKUP_BOROUGH = f"""
WITH f AS (SELECT *, {YELLOW_FLAGS} FROM ({CURATED_YELLOW}))
SELECT pu_borough, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE {ALL_PASS})::BIGINT AS passed_trips,
       avg(trip_duration_min) FILTER (WHERE {ALL_PASS}) AS avg_duration_min
FROM f GROUP BY pu_borough
"""

BOROUGH_FLOW_MATRIX = f"""
SELECT pu_borough, do_borough, count(*)::BIGINT AS trips, sum(fare_amount) AS fare_total,
       avg(trip_distance) AS avg_distance, avg(trip_duration_min) AS avg_duration_min
FROM ({CURATED_YELLOW}) GROUP BY pu_borough, do_borough
"""

DAILY_ZONE_DEMAND = f"""
SELECT pickup_date, PULocationID, count(*)::BIGINT AS trips, sum(passenger_count) AS passengers,
       sum(fare_amount) AS fare_total, sum(total_amount) AS total_amount_sum
FROM ({VALIDATED_YELLOW}) GROUP BY pickup_date, PULocationID
"""

YELLOW_COLS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)

TRIP_DUPLICATES = f"""
SELECT {YELLOW_COLS}, count(*)::BIGINT AS copies FROM yellow_trips
GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPE_TRIPS = f"SELECT DISTINCT {YELLOW_COLS} FROM yellow_trips"

OUT_OF_PERIOD_TRIPS = f"""
SELECT {YELLOW_COLS}, pickup_date FROM ({VALIDATED_YELLOW})
WHERE pickup_ts < TIMESTAMPTZ '2024-01-01 00:00:00+00' OR pickup_ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

_COMMON = (
    "VendorID::BIGINT AS VendorID, pickup_ts, dropoff_ts, pickup_date, PULocationID::BIGINT AS PULocationID, "
    "DOLocationID::BIGINT AS DOLocationID, passenger_count::DOUBLE AS passenger_count, "
    "trip_distance::DOUBLE AS trip_distance, fare_amount::DOUBLE AS fare_amount, tip_amount::DOUBLE AS tip_amount, "
    "total_amount::DOUBLE AS total_amount, payment_type::DOUBLE AS payment_type"
)
VALIDATED_TRIPS_ALL_FLEETS = f"""
SELECT 'yellow' AS fleet, {_COMMON} FROM ({VALIDATED_YELLOW})
UNION ALL
SELECT 'green' AS fleet, {_COMMON} FROM ({VALIDATED_GREEN})
"""

APPROX_DISTINCT_ZONE_PAIRS = f"""
SELECT pickup_date, count(*)::BIGINT AS trips,
       count(DISTINCT (coalesce(PULocationID::VARCHAR, 'null') || '|' || coalesce(DOLocationID::VARCHAR, 'null')))::BIGINT AS distinct_pairs
FROM ({VALIDATED_YELLOW}) GROUP BY pickup_date
"""

TOP_PICKUP_ZONES = f"""
WITH c AS (
  SELECT PULocationID, count(*)::BIGINT AS trips FROM ({VALIDATED_YELLOW})
  WHERE PULocationID IS NOT NULL GROUP BY PULocationID
), t AS (
  SELECT *, row_number() OVER (ORDER BY trips DESC, PULocationID) AS rank FROM c
)
SELECT rank::INTEGER AS rank, t.PULocationID, (SELECT min(Zone) FROM zone_lookup z WHERE z.LocationID = t.PULocationID) AS zone, trips
FROM t WHERE rank <= 10
"""

FLAG_TRIP_RULES = FLAGGED_YELLOW

QUARANTINE_TRIPS = f"SELECT * EXCLUDE (dq_pass) FROM ({FLAGGED_YELLOW}) WHERE NOT dq_pass"

CLEAN_TRIPS = f"SELECT {YELLOW_COLS} FROM ({FLAGGED_YELLOW}) WHERE dq_pass"


def _summary(flagged: str, job: str) -> str:
    fails = ",\n       ".join(f"count(*) FILTER (WHERE NOT {r})::BIGINT AS {r}_fail_count" for r in RULES)
    return f"""
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE dq_pass)::BIGINT AS passed_rows,
       count(*) FILTER (WHERE NOT dq_pass)::BIGINT AS failed_rows,
       {fails},
       '{job}' AS job_name, {NOW} AS generated_at_utc
FROM ({flagged})
"""


TRIP_QUALITY_SUMMARY = _summary(FLAGGED_YELLOW, "lake_quality_gates")

GREEN_FLAGGED = f"""
    SELECT *, {" AND ".join(RULES)} AS dq_pass
    FROM (SELECT *, {_flags("lpep_pickup_datetime", "lpep_dropoff_datetime")} FROM green_trips)
"""
GREEN_TRIP_QUALITY_SUMMARY = _summary(GREEN_FLAGGED, "lake_quality_gates")

_CATALOG = """
(VALUES
 ('vendor_not_null', 'Completeness', '% trips missing VendorID', 'Data Steward', '< 1%', 'Block load'),
 ('pickup_not_null', 'Completeness', '% trips missing pickup datetime', 'Data Steward', '< 0.1%', 'Block load'),
 ('dropoff_not_null', 'Completeness', '% trips missing dropoff datetime', 'Data Steward', '< 0.1%', 'Block load'),
 ('pickup_before_dropoff', 'Validity', '% trips with dropoff before pickup', 'Data Owner', '0%', 'Quarantine bad rows'),
 ('pu_location_not_null', 'Completeness', '% trips missing pickup zone', 'Data Steward', '< 0.5%', 'Quarantine bad rows'),
 ('do_location_not_null', 'Completeness', '% trips missing dropoff zone', 'Data Steward', '< 0.5%', 'Quarantine bad rows')
) AS cat(rule_name, quality_dimension, business_metric, owner, threshold, action_on_failure)
"""

TRIP_QUALITY_SCORECARD = f"""
WITH s AS ({TRIP_QUALITY_SUMMARY}),
l AS (
  UNPIVOT (SELECT total_rows, vendor_not_null_fail_count AS vendor_not_null, pickup_not_null_fail_count AS pickup_not_null,
                  dropoff_not_null_fail_count AS dropoff_not_null, pickup_before_dropoff_fail_count AS pickup_before_dropoff,
                  pu_location_not_null_fail_count AS pu_location_not_null, do_location_not_null_fail_count AS do_location_not_null
           FROM s)
  ON vendor_not_null, pickup_not_null, dropoff_not_null, pickup_before_dropoff, pu_location_not_null, do_location_not_null
  INTO NAME rule_name VALUE failed_rows
)
SELECT 'lake-run-0001' AS run_id, '2024-04-01 00:00:00' AS generated_at_utc, 'trips' AS domain,
       quality_dimension, business_metric, owner, threshold, action_on_failure,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE round_even(failed_rows::DOUBLE / total_rows, 6) END AS observed_value,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS pass_fail,
       failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows
FROM l JOIN {_CATALOG} USING (rule_name)
"""

QUALITY_BY_DOMAIN = f"""
SELECT run_id, domain, avg(observed_value) AS avg_rule_fail_rate,
       count(*) FILTER (WHERE pass_fail = 'FAIL')::BIGINT AS failed_rules, count(*)::BIGINT AS total_rules,
       {NOW} AS generated_at_utc
FROM ({TRIP_QUALITY_SCORECARD}) GROUP BY run_id, domain
"""

PASS_RATE_GATE = f"""
SELECT total_rows, passed_rows,
       CASE WHEN total_rows = 0 THEN NULL ELSE passed_rows::DOUBLE / total_rows END AS pass_rate,
       0.98::DOUBLE AS min_rate,
       coalesce(CASE WHEN total_rows = 0 THEN NULL ELSE passed_rows::DOUBLE / total_rows END >= 0.98, false) AS dq_ok
FROM ({TRIP_QUALITY_SUMMARY})
"""


def _failures_by(group_expr: str, group_name: str) -> str:
    fails = ", ".join(f"count(*) FILTER (WHERE NOT {r}) AS {r}" for r in RULES)
    return f"""
WITH w AS (SELECT {group_expr} AS {group_name}, count(*) AS trips, {fails} FROM ({FLAGGED_YELLOW}) GROUP BY 1),
l AS (UNPIVOT w ON {", ".join(RULES)} INTO NAME rule_name VALUE failed)
SELECT {group_name}, rule_name, trips::BIGINT AS trips, failed::BIGINT AS failed, failed::DOUBLE / trips AS fail_rate FROM l
"""


RULE_FAILURES_BY_DAY = _failures_by("CAST(timezone('UTC', tpep_pickup_datetime) AS DATE)", "pickup_date")
RULE_FAILURES_BY_VENDOR = _failures_by("VendorID", "VendorID")

QUARANTINE_RATE_BY_PICKUP_ZONE = f"""
SELECT PULocationID, count(*)::BIGINT AS trips, count(*) FILTER (WHERE NOT dq_pass)::BIGINT AS quarantined,
       (count(*) FILTER (WHERE NOT dq_pass))::DOUBLE / count(*) AS quarantine_rate
FROM ({FLAGGED_YELLOW}) GROUP BY PULocationID
"""

MASTER_FRESHNESS_CHECK = f"""
SELECT max(ingested_at) AS latest_ingested_at,
       (epoch_us({NOW}) - epoch_us(max(ingested_at))) / 86400000000.0 AS age_days,
       7 AS max_age_days,
       coalesce((epoch_us({NOW}) - epoch_us(max(ingested_at))) / 86400000000.0 > 7, true) AS is_stale,
       CASE WHEN coalesce((epoch_us({NOW}) - epoch_us(max(ingested_at))) / 86400000000.0 > 7, true) THEN 'WARN' ELSE 'OK' END AS status
FROM zone_feed
"""
