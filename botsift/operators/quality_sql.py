"""Reference SQL (DuckDB dialect) for the quality checks."""

from __future__ import annotations

_DAY = "CAST(make_timestamp(event_timestamp) AS DATE)"
_RANGE = "DATE '2024-10-30' AND DATE '2025-10-29'"

DERIVE_EVENT_DATE_SQL = f"SELECT event_uuid, event_timestamp, {_DAY} AS event_date FROM decisions"
DAILY_COUNTS_SQL = f"SELECT {_DAY} AS event_date, CAST(count(*) AS BIGINT) AS rows FROM decisions GROUP BY 1 ORDER BY 1"
EXPERIMENT_COVERAGE_SQL = (
    "SELECT experiment_key, CAST(count(*) AS BIGINT) AS rows FROM decisions GROUP BY 1 ORDER BY rows DESC"
)
RECONCILE_DAILY_COUNTS_SQL = f"""
WITH s AS (SELECT account_id, 'decisions' AS export_type, event_uuid, {_DAY} AS event_date FROM decisions
           UNION ALL
           SELECT account_id, 'events', event_uuid, {_DAY} FROM tracked_events),
a AS (SELECT account_id, export_type, event_date, CAST(count(DISTINCT event_uuid) AS BIGINT) AS actual_rows
      FROM s WHERE event_uuid IS NOT NULL AND event_date BETWEEN {_RANGE} GROUP BY ALL),
e AS (SELECT account_id, export_type, event_date, reported_rows AS expected_rows FROM reported_counts
      WHERE event_date BETWEEN {_RANGE})
SELECT coalesce(a.account_id, e.account_id) AS account_id, coalesce(a.export_type, e.export_type) AS export_type,
  coalesce(a.event_date, e.event_date) AS event_date, actual_rows, CAST(expected_rows AS BIGINT) AS expected_rows,
  CAST(actual_rows - expected_rows AS BIGINT) AS diff,
  CASE WHEN actual_rows IS NULL THEN 'missing_actual' WHEN expected_rows IS NULL THEN 'missing_expected'
       WHEN actual_rows = expected_rows THEN 'match' ELSE 'mismatch' END AS status
FROM a FULL OUTER JOIN e ON a.account_id = e.account_id AND a.export_type = e.export_type
  AND a.event_date = e.event_date
"""
MISSING_DATES_SQL = f"""
WITH acc AS (SELECT DISTINCT account_id FROM decisions),
cal AS (SELECT account_id, CAST(d AS DATE) AS missing_day
        FROM acc, generate_series(DATE '2024-10-30', DATE '2025-10-29', INTERVAL 1 DAY) g(d)),
p AS (SELECT DISTINCT account_id, {_DAY} AS day FROM decisions)
SELECT account_id, missing_day FROM cal
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.account_id IS NOT DISTINCT FROM cal.account_id AND p.day = cal.missing_day)
"""
COVERAGE_RANGE_CHECK_SQL = f"""
WITH d AS (SELECT account_id, 'decisions' AS source, {_DAY} AS event_date FROM decisions
           UNION ALL SELECT account_id, 'events', {_DAY} FROM tracked_events)
SELECT account_id, source, min(event_date) AS first_day, max(event_date) AS last_day,
  CAST(count(DISTINCT event_date) FILTER (WHERE event_date BETWEEN {_RANGE}) AS BIGINT) AS days_covered,
  CAST(365 - count(DISTINCT event_date) FILTER (WHERE event_date BETWEEN {_RANGE}) AS BIGINT) AS days_missing,
  count(DISTINCT event_date) FILTER (WHERE event_date BETWEEN {_RANGE}) = 365 AS complete
FROM d GROUP BY account_id, source
"""
DUPLICATE_UUID_AUDIT_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM decisions WHERE event_uuid IS NOT NULL GROUP BY ALL)
SELECT event_uuid, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS versions,
  min(export_date) AS first_export_date, max(export_date) AS last_export_date,
  list_sort(list_distinct(list(export_type))) AS export_types
FROM v GROUP BY event_uuid HAVING sum(n) > 1
"""
APPLY_RERUN_CORRECTIONS_SQL = f"""
WITH d AS (SELECT *, {_DAY} AS event_date FROM decisions),
reruns AS (SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY export_date DESC, process_timestamp DESC,
                                        event_timestamp DESC, variation_id DESC) AS place
           FROM d WHERE export_type = 'decisions-rerun')
SELECT event_uuid, event_date, export_type, export_date, process_timestamp, variation_id FROM reruns
WHERE place = 1 OR event_uuid IS NULL
UNION ALL
SELECT event_uuid, event_date, export_type, export_date, process_timestamp, variation_id FROM d
WHERE export_type = 'decisions' AND NOT EXISTS (SELECT 1 FROM reruns WHERE reruns.event_uuid = d.event_uuid)
"""
