"""Reference SQL (DuckDB dialect) stating what the publishing queries return, row by row."""

from lakeward.plans.lake_sql import ALL_PASS, ENRICH_CURATED_TRIPS, VALIDATE_YELLOW_TRIPS, _flags
from lakeward.plans.matching_sql import GOLDEN_ZONE_MASTER, ZONE_MATCH_KEYS
from lakeward.plans.taxi import YELLOW_COLUMNS

_RULES = _flags("tpep_pickup_datetime", "tpep_dropoff_datetime")
_CURATED = f"""
curated AS ({ENRICH_CURATED_TRIPS}),
judged AS (SELECT c AS trip, pickup_date, ({ALL_PASS}) AS passes FROM (SELECT c, pickup_date, {_RULES} FROM curated c)),
months AS (SELECT date_trunc('month', pickup_date) AS month FROM judged GROUP BY 1 HAVING avg(passes::INT) >= 0.98)
"""

PUBLISHED_CURATED_TRIPS = f"""
WITH {_CURATED}
SELECT unnest(trip) FROM judged WHERE passes AND date_trunc('month', pickup_date) IN (SELECT month FROM months)
"""

TRIP_LAYER_RECONCILIATION = f"""
WITH {_CURATED},
raw AS (
  SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date,
         CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 1
              WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 2
              WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 3 ELSE 4 END AS fate
  FROM yellow_trips
),
days AS (
  SELECT pickup_date, count(*) AS n, count(*) FILTER (fate = 1) AS a, count(*) FILTER (fate = 2) AS b,
         count(*) FILTER (fate = 3) AS c, count(*) FILTER (fate = 4) AS d
  FROM raw GROUP BY pickup_date
),
kept AS (
  SELECT pickup_date, count(*) AS curated, count(*) FILTER (NOT passes) AS failed,
         count(*) FILTER (passes AND date_trunc('month', pickup_date) IN (SELECT month FROM months)) AS published
  FROM judged GROUP BY pickup_date
)
SELECT days.pickup_date, n AS raw_rows, a AS missing_time_rows, b AS reversed_rows, c AS unpaid_rows, d AS validated_rows,
       coalesce(curated, 0) AS curated_rows, coalesce(failed, 0) AS quarantined_rows, coalesce(published, 0) AS published_rows
FROM days LEFT JOIN kept ON days.pickup_date = kept.pickup_date
"""

TRIPS_ON_GOLDEN_ZONES = f"""
WITH golden AS ({GOLDEN_ZONE_MASTER}),
survivors AS (
  SELECT k.LocationID AS id, min(g.LocationID) AS golden_id
  FROM ({ZONE_MATCH_KEYS}) k JOIN golden g ON k.match_key = g.match_key GROUP BY k.LocationID
),
crosswalk AS (
  SELECT id, CASE WHEN id IN (SELECT LocationID FROM golden WHERE LocationID IS NOT NULL) THEN id ELSE golden_id END AS golden_id
  FROM survivors
)
SELECT {", ".join(f"t.{name}" for name in YELLOW_COLUMNS)}, t.pickup_date, p.golden_id AS pu_golden_id, d.golden_id AS do_golden_id
FROM ({VALIDATE_YELLOW_TRIPS}) t LEFT JOIN crosswalk p ON t.PULocationID = p.id LEFT JOIN crosswalk d ON t.DOLocationID = d.id
"""
