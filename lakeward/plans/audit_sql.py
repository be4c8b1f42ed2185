"""Reference SQL (DuckDB dialect) for the run ledger and table-history queries."""

from lakeward.plans.lake_sql import NOW

JOB_RUN_LEDGER = """
WITH s AS (
  SELECT run_id, event_at, job_name, trigger_type, data_owner,
         row_number() OVER (PARTITION BY run_id ORDER BY event_at, job_name NULLS FIRST, trigger_type NULLS FIRST,
                            data_owner NULLS FIRST) AS rn
  FROM run_events WHERE event_type = 'STARTED'
),
a AS (
  SELECT run_id, job_name, trigger_type, data_owner,
         row_number() OVER (PARTITION BY run_id ORDER BY event_at, job_name NULLS FIRST, trigger_type NULLS FIRST,
                            data_owner NULLS FIRST) AS rn
  FROM run_events
),
f AS (
  SELECT run_id, event_type, event_at, error_message,
         row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, (event_type = 'FAILED') DESC,
                            error_message DESC NULLS LAST) AS rn
  FROM run_events WHERE event_type IN ('SUCCEEDED', 'FAILED')
),
ids AS (SELECT DISTINCT run_id FROM run_events)
SELECT ids.run_id,
       coalesce(s.job_name, a.job_name) AS job_name,
       CASE WHEN s.run_id IS NOT NULL THEN s.trigger_type ELSE a.trigger_type END AS trigger_type,
       CASE WHEN s.run_id IS NOT NULL THEN s.data_owner ELSE a.data_owner END AS data_owner,
       coalesce(f.event_type, 'STARTED') AS status, s.event_at AS started_at, f.event_at AS ended_at, f.error_message
FROM ids
LEFT JOIN s ON s.run_id = ids.run_id AND s.rn = 1
LEFT JOIN a ON a.run_id = ids.run_id AND a.rn = 1
LEFT JOIN f ON f.run_id = ids.run_id AND f.rn = 1
"""

RUN_OUTCOME_STATS = f"""
SELECT job_name, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'SUCCEEDED')::BIGINT AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'STARTED')::BIGINT AS unfinished,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS avg_duration_s,
       max((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS max_duration_s
FROM ({JOB_RUN_LEDGER}) GROUP BY job_name
"""

STUCK_RUNS = f"""
SELECT run_id, job_name, started_at, (epoch_us({NOW}) - epoch_us(started_at)) / 3600000000.0 AS hours_open
FROM ({JOB_RUN_LEDGER})
WHERE status = 'STARTED' AND started_at IS NOT NULL
  AND epoch_us(started_at) < epoch_us({NOW}) - 24 * 3600000000
"""

TABLE_HISTORY_AUDIT = f"""
SELECT *, '/lake/' || table_name AS table_path, 'mdm_lifecycle_audit_orphans' AS job_name, {NOW} AS captured_at_utc
FROM table_history
"""

TABLE_COMMIT_ACTIVITY = """
WITH t AS (SELECT table_name, max(version) AS max_version, count(DISTINCT version) AS versions FROM table_history GROUP BY table_name)
SELECT h.table_name, h.operation, count(*)::BIGINT AS commits, min(commit_ts) AS first_commit, max(commit_ts) AS last_commit,
       sum(num_output_rows)::BIGINT AS rows_written, any_value(t.max_version)::BIGINT AS max_version,
       (any_value(t.max_version) + 1 - any_value(t.versions))::BIGINT AS version_gaps
FROM table_history h JOIN t USING (table_name) GROUP BY h.table_name, h.operation
"""

OVERDUE_RUNS = """
WITH s AS (SELECT run_id, min(event_at) AS started_at FROM run_events WHERE event_type = 'STARTED' GROUP BY run_id),
named AS (
  SELECT s.run_id, min(e.job_name) AS job_name, any_value(s.started_at) AS started_at, any_value(s.started_at) + INTERVAL 24 HOUR AS deadline
  FROM s JOIN run_events e ON e.run_id = s.run_id AND e.event_type = 'STARTED' AND e.event_at = s.started_at GROUP BY s.run_id
)
SELECT * FROM named
WHERE deadline < (SELECT max(event_at) FROM run_events)
  AND NOT EXISTS (FROM run_events e WHERE e.run_id = named.run_id AND e.event_type IN ('SUCCEEDED', 'FAILED') AND e.event_at <= deadline)
"""
