"""Reference SQL (DuckDB dialect) for the listing analysis, over ``export_listing`` and ``load_ledger``."""

from __future__ import annotations

_KEY = r"^v1/account_id=([^/]*)/type=([^/]*)/date=([^/]*)/(.*)$"

MANIFEST_SUMMARY_SQL = rf"""
WITH p AS (SELECT key, size, TRY_CAST(regexp_extract(key, '{_KEY}', 1) AS BIGINT) AS account_id,
                  regexp_extract(key, '{_KEY}', 2) AS export_type,
                  TRY_CAST(regexp_extract(key, '{_KEY}', 3) AS DATE) AS day,
                  regexp_extract(key, '{_KEY}', 4) AS rest
           FROM export_listing WHERE regexp_matches(key, '{_KEY}')),
pairs AS (SELECT DISTINCT account_id, export_type FROM p),
cal AS (SELECT account_id, export_type, CAST(d AS DATE) AS day
        FROM pairs, generate_series(DATE '2024-10-30', DATE '2025-10-29', INTERVAL 1 DAY) g(d)),
f AS (SELECT account_id, export_type, day, bool_or(rest = '_SUCCESS') AS ok,
             count(*) FILTER (WHERE suffix(rest, '.parquet')) AS files,
             coalesce(sum(size) FILTER (WHERE suffix(rest, '.parquet')), 0) AS bytes
      FROM p WHERE day IS NOT NULL GROUP BY ALL),
j AS (SELECT cal.*, CASE WHEN NOT coalesce(f.ok, false) THEN 'no_success'
                         WHEN coalesce(f.files, 0) = 0 THEN 'no_parquet' ELSE 'ready' END AS status,
             f.files, f.bytes
      FROM cal LEFT JOIN f ON cal.account_id IS NOT DISTINCT FROM f.account_id
        AND cal.export_type = f.export_type AND cal.day = f.day)
SELECT account_id, export_type, day, status,
  CAST(CASE WHEN status = 'ready' THEN files ELSE 0 END AS BIGINT) AS parquet_files,
  CAST(CASE WHEN status = 'ready' THEN bytes ELSE 0 END AS BIGINT) AS parquet_bytes
FROM j
"""

PLAN_INGEST_SQL = """
WITH k AS (SELECT key, arg_max(size, (loaded_at, size)) AS known FROM load_ledger WHERE status = 'ok' GROUP BY key)
SELECT l.key, l.size, CASE WHEN k.known = l.size THEN 'skip' ELSE 'load' END AS action
FROM export_listing l LEFT JOIN k ON l.key = k.key WHERE suffix(l.key, '.parquet')
"""

EXPORT_BACKLOG_SQL = rf"""
WITH m AS ({MANIFEST_SUMMARY_SQL}), p AS ({PLAN_INGEST_SQL}),
w AS (SELECT TRY_CAST(regexp_extract(key, '{_KEY}', 1) AS BIGINT) AS account_id, regexp_extract(key, '{_KEY}', 2) AS export_type,
        TRY_CAST(regexp_extract(key, '{_KEY}', 3) AS DATE) AS day, size
      FROM p WHERE action = 'load' AND regexp_matches(key, '{_KEY}')),
l AS (SELECT account_id, export_type, count(*) AS left_files, sum(size) AS left_bytes
      FROM w JOIN m USING (account_id, export_type, day) WHERE status = 'ready' GROUP BY ALL)
SELECT account_id, export_type, count_if(status = 'ready') AS ready_days, count_if(status = 'no_success') AS no_success_days,
  count_if(status = 'no_parquet') AS no_parquet_days, sum(parquet_files) AS files, sum(parquet_bytes) AS bytes,
  coalesce(any_value(left_files), 0) AS left_files, coalesce(any_value(left_bytes), 0) AS left_bytes
FROM m LEFT JOIN l USING (account_id, export_type) GROUP BY ALL
"""
