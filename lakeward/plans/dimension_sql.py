"""Reference SQL (DuckDB dialect) for the type 2 dimension without steward actions, and for one
approval or one rollback of the latest applied run on top of it.

Without rollbacks each run compares with the previous run's hash for the key, so the versions
are the runs where the hash changes (window functions); these statements check the Spark
operators independently of how they classify candidates.
"""

from lakeward.plans.feeds_sql import ALL_CANDIDATES, ZONE_FEED_DQ_RESULTS, _stable_id
from lakeward.plans.lake_sql import NOW

ACTOR = "mdm_workflow"

APPLY_ZONE_SCD2_RUNS = f"""
WITH ok AS (
  SELECT run_id FROM ({ZONE_FEED_DQ_RESULTS}) GROUP BY run_id HAVING count(*) FILTER (WHERE NOT passed) = 0
),
c AS (SELECT x.* FROM ({ALL_CANDIDATES}) x JOIN ok USING (run_id)),
seq AS (SELECT *, lag(hashdiff) OVER (PARTITION BY location_id ORDER BY instant, run_id) AS prev_hash FROM c),
created AS (SELECT * FROM seq WHERE prev_hash IS NULL OR prev_hash <> hashdiff),
versioned AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY instant, run_id) AS version_number,
         lead(instant) OVER (PARTITION BY location_id ORDER BY instant, run_id) AS next_t
  FROM created
)
SELECT {_stable_id("'zone'", "run_id", "location_id")} AS zone_sk, location_id, borough, zone_name, service_zone, hashdiff,
       instant AS effective_from, next_t AS effective_to, next_t IS NULL AS is_current,
       version_number::INTEGER AS version_number, instant AS created_at, '{ACTOR}' AS created_by,
       NULL::TIMESTAMPTZ AS approved_at, NULL::VARCHAR AS approved_by, 'PROPOSED' AS approval_status,
       CASE WHEN version_number = 1 THEN 'Initial load' ELSE 'Attribute change detected' END AS change_reason,
       run_id AS source_run_id
FROM versioned
"""

_LATEST_RUN = f"""
(SELECT source_run_id FROM ({APPLY_ZONE_SCD2_RUNS}) GROUP BY source_run_id
 ORDER BY max(created_at) DESC, source_run_id DESC LIMIT 1)
"""

APPROVE_ZONE_VERSION = f"""
WITH d AS ({APPLY_ZONE_SCD2_RUNS}), p AS {_LATEST_RUN}
SELECT zone_sk, location_id, borough, zone_name, service_zone, hashdiff, effective_from, effective_to, is_current,
       version_number, created_at, created_by,
       CASE WHEN hit THEN {NOW} ELSE approved_at END AS approved_at,
       CASE WHEN hit THEN '{ACTOR}' ELSE approved_by END AS approved_by,
       CASE WHEN hit THEN 'APPROVED' ELSE approval_status END AS approval_status,
       change_reason, source_run_id
FROM (SELECT d.*, (source_run_id = (SELECT source_run_id FROM p) AND approval_status = 'PROPOSED') AS hit FROM d)
"""

ROLLBACK_ZONE_VERSION = f"""
WITH d AS ({APPLY_ZONE_SCD2_RUNS}), p AS {_LATEST_RUN},
affected AS (SELECT location_id FROM d WHERE is_current AND source_run_id = (SELECT source_run_id FROM p)),
pred AS (
  SELECT location_id, zone_sk FROM (
    SELECT d.location_id, d.zone_sk,
           row_number() OVER (PARTITION BY d.location_id ORDER BY effective_from DESC, version_number DESC, zone_sk DESC) AS rn
    FROM d JOIN affected USING (location_id)
    WHERE d.source_run_id <> (SELECT source_run_id FROM p)
  ) WHERE rn = 1
),
m AS (
  SELECT d.*, a.location_id IS NOT NULL AS aff, pr.zone_sk IS NOT NULL AS reopen
  FROM d LEFT JOIN affected a USING (location_id) LEFT JOIN pred pr ON pr.zone_sk = d.zone_sk
)
SELECT zone_sk, location_id, borough, zone_name, service_zone, hashdiff, effective_from,
       CASE WHEN reopen THEN NULL WHEN aff AND source_run_id = (SELECT source_run_id FROM p) THEN effective_from
            ELSE effective_to END AS effective_to,
       CASE WHEN reopen THEN true WHEN aff AND source_run_id = (SELECT source_run_id FROM p) THEN false
            ELSE is_current END AS is_current,
       version_number, created_at, created_by, approved_at, approved_by, approval_status, change_reason, source_run_id
FROM m
"""
