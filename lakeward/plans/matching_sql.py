"""Reference SQL (DuckDB dialect) for the zone matching queries."""

from lakeward.plans.lake_sql import NOW


def _norm(x: str) -> str:
    return f"trim(regexp_replace(regexp_replace(upper({x}), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g'))"


def _round4(x: str) -> str:
    """Half away from zero on the shortest decimal text of the double, as Spark's ``round`` does."""
    return f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 30)), 4)::DOUBLE"


ZONE_MATCH_KEYS = f"""
SELECT LocationID, Borough, Zone, service_zone,
       {_norm("Zone")} AS zone_norm, {_norm("Borough")} AS borough_norm,
       concat_ws('::', {_norm("Borough")}, {_norm("Zone")}) AS match_key
FROM zone_lookup
"""

ZONE_MATCH_PAIRS = f"""
WITH k AS ({ZONE_MATCH_KEYS}),
p AS (
  SELECT a.LocationID AS id_a, b.LocationID AS id_b, a.zone_norm AS zone_a, b.zone_norm AS zone_b, a.borough_norm AS borough
  FROM k a JOIN k b ON a.borough_norm = b.borough_norm AND a.LocationID < b.LocationID
),
s AS (
  SELECT *,
    CASE WHEN zone_a IS NULL OR zone_b IS NULL THEN NULL
         WHEN greatest(length(zone_a), length(zone_b)) = 0 THEN 0.0::DOUBLE
         ELSE {_round4("1.0::DOUBLE - levenshtein(zone_a, zone_b)::DOUBLE / greatest(length(zone_a), length(zone_b))")} END
      AS name_similarity,
    split_part(zone_a, ' ', 1) AS token_a, split_part(zone_b, ' ', 1) AS token_b
  FROM p
),
t AS (SELECT *, CASE WHEN token_a = token_b THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS token_match FROM s),
c AS (SELECT *, {_round4("0.9::DOUBLE * name_similarity + 0.1::DOUBLE * token_match")} AS match_confidence FROM t)
SELECT id_a, id_b, zone_a, zone_b, borough, name_similarity, token_a, token_b, token_match, match_confidence,
       CASE WHEN match_confidence >= 0.95 THEN 'AUTO_MERGE' WHEN match_confidence >= 0.8 THEN 'STEWARD_REVIEW' ELSE 'REJECT' END AS decision
FROM c
"""

STEWARD_REVIEW_QUEUE = f"""
SELECT id_a, id_b, zone_a, zone_b, borough, name_similarity, match_confidence, decision,
       'PENDING' AS review_status, {NOW} AS submitted_at_utc
FROM ({ZONE_MATCH_PAIRS}) WHERE decision = 'STEWARD_REVIEW'
"""

REJECTED_ZONE_PAIRS = f"SELECT * FROM ({ZONE_MATCH_PAIRS}) WHERE decision = 'REJECT'"

GOLDEN_ZONE_MASTER = f"""
SELECT LocationID, Borough, Zone, service_zone, zone_norm, borough_norm, match_key,
       'ACTIVE' AS mdm_state, {NOW} AS created_at_utc, {NOW} AS updated_at_utc,
       'min(location_id) per match_key' AS survivorship_rule
FROM (
  SELECT *, row_number() OVER (PARTITION BY match_key
      ORDER BY LocationID NULLS LAST, Borough NULLS LAST, Zone NULLS LAST, service_zone NULLS LAST) AS rn
  FROM ({ZONE_MATCH_KEYS})
) WHERE rn = 1
"""

ZONE_MATCH_AUDIT = f"""
SELECT (SELECT count(*) FROM zone_lookup)::BIGINT AS total_zone_rows,
       count(*)::BIGINT AS total_pairs_compared,
       count(*) FILTER (WHERE decision = 'AUTO_MERGE')::BIGINT AS auto_merge_pairs,
       count(*) FILTER (WHERE decision = 'STEWARD_REVIEW')::BIGINT AS steward_review_pairs,
       count(*) FILTER (WHERE decision = 'REJECT')::BIGINT AS reject_pairs,
       0.95::DOUBLE AS high_conf_threshold, 0.8::DOUBLE AS med_conf_threshold,
       'mdm_matching_dedup' AS job_name, {NOW} AS generated_at_utc
FROM ({ZONE_MATCH_PAIRS})
"""

MDM_SCORECARD = f"""
SELECT 'lake-run-0001' AS run_id, 'taxi_zones' AS domain, 'duplicate_candidates_rate' AS metric,
       'Bad master data causes incorrect joins → wrong zone reporting and broken downstream analytics' AS business_impact,
       'MDM Steward' AS owner, '<= 2%' AS threshold, 'Trigger steward review workflow' AS action_on_failure,
       total_zone_rows AS total_records, total_pairs_compared AS pairs_compared, auto_merge_pairs, steward_review_pairs,
       reject_pairs,
       CASE WHEN total_pairs_compared = 0 THEN NULL
            ELSE (auto_merge_pairs + steward_review_pairs)::DOUBLE / total_pairs_compared END AS duplicate_candidates_rate,
       {NOW} AS generated_at_utc
FROM ({ZONE_MATCH_AUDIT})
"""

MATCH_DECISIONS_BY_BOROUGH = f"""
WITH r AS (SELECT borough_norm, count(*) AS records FROM ({ZONE_MATCH_KEYS}) GROUP BY borough_norm),
p AS (SELECT borough, count(*) AS pairs,
             count(*) FILTER (WHERE decision = 'AUTO_MERGE') AS auto_merge,
             count(*) FILTER (WHERE decision = 'STEWARD_REVIEW') AS steward_review,
             count(*) FILTER (WHERE decision = 'REJECT') AS reject
      FROM ({ZONE_MATCH_PAIRS}) GROUP BY borough)
SELECT r.borough_norm, records::BIGINT AS records, coalesce(pairs, 0)::BIGINT AS pairs,
       coalesce(auto_merge, 0)::BIGINT AS auto_merge, coalesce(steward_review, 0)::BIGINT AS steward_review,
       coalesce(reject, 0)::BIGINT AS reject
FROM r LEFT JOIN p ON r.borough_norm = p.borough
"""

AUTO_MERGE_CLUSTERS = f"""
WITH RECURSIVE
nodes AS (SELECT DISTINCT LocationID AS node FROM zone_lookup WHERE LocationID IS NOT NULL),
e AS (
  SELECT id_a AS s, id_b AS d FROM ({ZONE_MATCH_PAIRS}) WHERE decision = 'AUTO_MERGE'
  UNION SELECT id_b, id_a FROM ({ZONE_MATCH_PAIRS}) WHERE decision = 'AUTO_MERGE'
),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.d FROM reach r JOIN e ON r.other = e.s
),
c AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS location_id, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_size FROM c
"""
