"""Reference SQL (DuckDB dialect) for the staging-feed and zone-candidate queries."""

from lakeward.plans.lake_sql import NOW


def _stable_id(*parts: str) -> str:
    encoded = ", ".join(f"coalesce('v:' || CAST({p} AS VARCHAR), 'null')" for p in parts)
    return f"sha256(concat_ws(chr(31), {encoded}))"


HASHDIFF = "sha256(concat_ws('||', coalesce(borough, ''), coalesce(zone_name, ''), coalesce(service_zone, '')))"
RUN_INSTANTS = "(SELECT run_id, max(event_at) AS instant FROM run_events GROUP BY run_id)"

ALL_CANDIDATES = f"""
SELECT location_id, borough, zone_name, service_zone, {HASHDIFF} AS hashdiff, run_id, ingested_at, instant
FROM (
  SELECT f.location_id, trim(f.borough) AS borough, trim(f.zone_name) AS zone_name, trim(f.service_zone) AS service_zone,
         f.run_id, f.ingested_at, r.instant
  FROM zone_feed f JOIN {RUN_INSTANTS} r USING (run_id)
  WHERE f.ingested_at <= r.instant
)
"""

ZONE_RUN_CANDIDATES = f"""
SELECT location_id, borough, zone_name, service_zone, hashdiff, run_id, ingested_at FROM ({ALL_CANDIDATES})
WHERE run_id = (
  SELECT f.run_id FROM zone_feed f JOIN {RUN_INSTANTS} r USING (run_id)
  GROUP BY f.run_id ORDER BY min(f.ingested_at) DESC, f.run_id DESC LIMIT 1
)
"""

ZONE_FEED_DQ_RESULTS = f"""
WITH k AS (
  SELECT run_id, location_id, count(*) AS n,
         count(*) FILTER (WHERE borough IS NULL OR zone_name IS NULL OR service_zone IS NULL) AS na,
         max(instant) AS instant
  FROM ({ALL_CANDIDATES}) GROUP BY run_id, location_id
),
r AS (
  SELECT run_id, max(instant) AS checked_at,
         coalesce(sum(n) FILTER (WHERE location_id IS NULL), 0) AS null_keys,
         count(*) FILTER (WHERE n > 1) AS dup_keys, min(location_id) FILTER (WHERE n > 1) AS dup_sample,
         sum(na) AS attr_rows, min(location_id) FILTER (WHERE na > 0) AS attr_sample
  FROM k GROUP BY run_id
),
l AS (
  SELECT run_id, checked_at, 'ZONE_BK_NOT_NULL' AS rule_name, null_keys AS fail_count, NULL::BIGINT AS sample_id FROM r
  UNION ALL SELECT run_id, checked_at, 'ZONE_BK_UNIQUE_IN_RUN', dup_keys, dup_sample FROM r
  UNION ALL SELECT run_id, checked_at, 'ZONE_ATTRS_NOT_NULL', attr_rows, attr_sample FROM r
)
SELECT {_stable_id("'dq'", "run_id", "rule_name")} AS dq_id, run_id, rule_name, fail_count = 0 AS passed,
       fail_count::BIGINT AS fail_count,
       '{{"sample_location_id":' || coalesce(CAST(sample_id AS VARCHAR), 'null') || '}}' AS sample, checked_at
FROM l
"""

ASSERT_ZONE_FEED_QUALITY = f"""
SELECT run_id, count(*) FILTER (WHERE NOT passed)::BIGINT AS failed_rules, count(*) FILTER (WHERE NOT passed) = 0 AS ok,
       CASE WHEN count(*) FILTER (WHERE NOT passed) > 0
            THEN 'DQ_ASSERTION_FAILED: ' || count(*) FILTER (WHERE NOT passed) || ' rules failed for run_id=' || run_id END AS message
FROM ({ZONE_FEED_DQ_RESULTS}) GROUP BY run_id
"""

STAGE_ZONE_FEED = f"""
SELECT LocationID::BIGINT AS location_id, Borough AS borough, Zone AS zone_name, service_zone,
       {NOW} AS ingested_at, 'zr_manual_stage' AS run_id
FROM zone_lookup
"""

ZONE_LOOKUP_CSV_ROUNDTRIP = "SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup"

_TRIMMED_FEED = f"""
SELECT location_id, trim(borough) AS borough, trim(zone_name) AS zone_name, trim(service_zone) AS service_zone,
       run_id, ingested_at
FROM zone_feed WHERE location_id IS NOT NULL
"""

ZONE_FEED_LATEST_STATE = f"""
WITH rs AS (SELECT run_id, min(ingested_at) AS run_start FROM zone_feed GROUP BY run_id),
t AS (SELECT x.*, rs.run_start FROM ({_TRIMMED_FEED}) x JOIN rs USING (run_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY run_start DESC, run_id, ingested_at DESC,
         borough NULLS FIRST, zone_name NULLS FIRST, service_zone NULLS FIRST) AS rn
  FROM t
)
SELECT location_id, borough, zone_name, service_zone, {HASHDIFF} AS hashdiff, run_id AS last_run_id,
       ingested_at AS last_ingested_at
FROM ranked WHERE rn = 1
"""

ZONE_FEED_SNAPSHOT_DIFF = f"""
WITH o AS (
  SELECT run_id, row_number() OVER (ORDER BY min(ingested_at), run_id)::INTEGER AS run_seq,
         lag(run_id) OVER (ORDER BY min(ingested_at), run_id) AS prev_run_id
  FROM zone_feed GROUP BY run_id
),
s AS (
  SELECT run_id, location_id, list_sort(list_distinct(list({HASHDIFF}))) AS hs
  FROM ({_TRIMMED_FEED}) GROUP BY run_id, location_id
)
SELECT o.run_seq, o.run_id, o.prev_run_id,
  (SELECT count(*) FROM s WHERE s.run_id = o.run_id)::BIGINT AS keys,
  (SELECT count(*) FROM s a WHERE a.run_id = o.run_id
     AND NOT EXISTS (SELECT 1 FROM s b WHERE b.run_id = o.prev_run_id AND b.location_id = a.location_id))::BIGINT AS new_keys,
  (SELECT count(*) FROM s b WHERE b.run_id = o.prev_run_id
     AND NOT EXISTS (SELECT 1 FROM s a WHERE a.run_id = o.run_id AND a.location_id = b.location_id))::BIGINT AS missing_keys,
  (SELECT count(*) FROM s a JOIN s b ON a.location_id = b.location_id
     WHERE a.run_id = o.run_id AND b.run_id = o.prev_run_id AND a.hs <> b.hs)::BIGINT AS changed_keys,
  (SELECT count(*) FROM s a JOIN s b ON a.location_id = b.location_id
     WHERE a.run_id = o.run_id AND b.run_id = o.prev_run_id AND a.hs = b.hs)::BIGINT AS unchanged_keys
FROM o
"""

ZONE_FEED_LATE_ROWS = f"""
SELECT f.location_id, f.borough, f.zone_name, f.service_zone, f.ingested_at, f.run_id, r.instant AS run_instant,
       (epoch_us(f.ingested_at) - epoch_us(r.instant)) / 1000000.0 AS delay_s
FROM zone_feed f JOIN {RUN_INSTANTS} r USING (run_id)
WHERE f.ingested_at > r.instant
"""

ZONE_FEED_BAD_ROWS = f"""
WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, location_id) AS holders FROM ({ALL_CANDIDATES})
)
SELECT location_id, borough, zone_name, service_zone, hashdiff, run_id, ingested_at, 'NULL_KEY' AS reason
FROM c WHERE location_id IS NULL
UNION ALL
SELECT location_id, borough, zone_name, service_zone, hashdiff, run_id, ingested_at, 'DUPLICATE_KEY'
FROM c WHERE holders > 1
UNION ALL
SELECT location_id, borough, zone_name, service_zone, hashdiff, run_id, ingested_at, 'NULL_ATTRIBUTE'
FROM c WHERE borough IS NULL OR zone_name IS NULL OR service_zone IS NULL
"""
