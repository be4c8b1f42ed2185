"""Reference SQL (DuckDB dialect) for the lifecycle job: orphans, run summary, snapshot."""

from lakeward.plans.lake_sql import CURATED_YELLOW, NOW
from lakeward.plans.matching_sql import GOLDEN_ZONE_MASTER

LIFECYCLE_SNAPSHOT = f"""
SELECT mdm_state, count(*)::BIGINT AS record_count, 'mdm_lifecycle_audit_orphans' AS job_name, {NOW} AS snapshot_at_utc
FROM ({GOLDEN_ZONE_MASTER}) GROUP BY mdm_state
"""

_MASTER_IDS = f"(SELECT DISTINCT LocationID FROM ({GOLDEN_ZONE_MASTER}) WHERE LocationID IS NOT NULL)"

ORPHAN_TRIPS = f"""
WITH c AS (SELECT *, PULocationID::BIGINT AS PULocationID_int, DOLocationID::BIGINT AS DOLocationID_int FROM ({CURATED_YELLOW}))
SELECT c.*, 'PICKUP_NOT_IN_MASTER' AS orphan_type, 'mdm_lifecycle_audit_orphans' AS job_name, {NOW} AS detected_at_utc
FROM c WHERE PULocationID_int IS NULL OR PULocationID_int NOT IN {_MASTER_IDS}
UNION ALL
SELECT c.*, 'DROPOFF_NOT_IN_MASTER' AS orphan_type, 'mdm_lifecycle_audit_orphans' AS job_name, {NOW} AS detected_at_utc
FROM c WHERE DOLocationID_int IS NULL OR DOLocationID_int NOT IN {_MASTER_IDS}
"""

ORPHAN_COUNTS_BY_KEY = f"""
SELECT orphan_type,
       CASE WHEN orphan_type = 'PICKUP_NOT_IN_MASTER' THEN PULocationID_int ELSE DOLocationID_int END AS missing_id,
       count(*)::BIGINT AS trips, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM ({ORPHAN_TRIPS}) GROUP BY 1, 2
"""

_COUNTS = f"""
SELECT (SELECT count(*) FROM ({GOLDEN_ZONE_MASTER}))::BIGINT AS zones_count,
       (SELECT count(*) FROM ({CURATED_YELLOW}))::BIGINT AS trips_count,
       (SELECT count(*) FROM ({ORPHAN_TRIPS}))::BIGINT AS orphans_count
"""

LAKE_RUN_SUMMARY = f"""
SELECT 'mdm_lifecycle_audit_orphans' AS job_name, zones_count, trips_count, orphans_count, {NOW} AS generated_at_utc
FROM ({_COUNTS})
"""

STEWARD_ACTIVITY_LOG = f"""
SELECT 'lake-run-0001' AS run_id, 'PIPELINE_RUN_SUMMARY' AS event_type, 'SYSTEM' AS actor,
       format('zones={{}}, trips={{}}, orphans={{}}', zones_count, trips_count, orphans_count) AS details,
       'mdm_lifecycle_audit_orphans' AS job_name, {NOW} AS event_time_utc
FROM ({_COUNTS})
"""
