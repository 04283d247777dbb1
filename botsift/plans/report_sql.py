"""Reference SQL (DuckDB dialect) for the traffic reports.

Written independently of the DataFrame code, over views named
``decisions`` and ``tracked_events``. DuckDB's regular expressions are RE2,
whose ``\\b`` and ``\\s`` already have the ASCII meanings the rules need.
DuckDB lower-cases ``İ`` to a bare ``i``; Unicode full lower-casing gives
``i`` followed by U+0307, so the SQL spells that out before ``lower``.
"""

from __future__ import annotations

WINDOW = "DATE '2024-10-30' AND DATE '2025-10-29'"


def _lower(col: str) -> str:
    return f"lower(replace(coalesce({col}, ''), 'İ', 'i' || chr(775)))"


def _base(table: str, source: str, extra: str = "") -> str:
    return (
        f"SELECT '{source}' AS source, visitor_id, \"timestamp\" AS ts, "
        f"CAST(date_trunc('month', CAST(timezone('UTC', \"timestamp\") AS DATE)) AS DATE) AS month_start, "
        f"{_lower('user_agent')} AS ua, {_lower('referer')} AS ref, "
        f"CAST(timezone('UTC', \"timestamp\") AS DATE) AS day{extra} FROM {table}"
    )


TRAFFIC_SQL = f"({_base('decisions', 'decisions', ', event_uuid')} UNION ALL {_base('tracked_events', 'events', ', event_uuid')})"

FULL_FAMILY_SQL = r"""CASE
  WHEN regexp_matches(ua, 'google-read[- ]?aloud') THEN 'google-read-aloud'
  WHEN regexp_matches(ua, 'read[- ]?aloud|speechify') THEN 'tts-reader'
  WHEN regexp_matches(ref, 'translate\.google|translate\.goog|googleweblight|webcache\.googleusercontent') THEN 'google-translation/proxy'
  WHEN regexp_matches(ref, 'translatetheweb\.com|translate\.bing\.com') THEN 'microsoft-translation/proxy'
  WHEN regexp_matches(ua, '\bgooglebot\b') THEN 'googlebot'
  WHEN regexp_matches(ua, '\bbingbot\b') THEN 'bingbot'
  WHEN regexp_matches(ua, '\bbingpreview\b') THEN 'bingpreview'
  WHEN regexp_matches(ua, '\bduckduckbot\b') THEN 'duckduckbot'
  WHEN regexp_matches(ua, '\byandex(bot)?\b') THEN 'yandexbot'
  WHEN regexp_matches(ua, '\bahrefs\b') THEN 'ahrefs'
  WHEN regexp_matches(ua, '\bsemrush\b') THEN 'semrush'
  WHEN regexp_matches(ua, '\bmj12\b') THEN 'mj12bot'
  WHEN regexp_matches(ua, '\bpetalbot\b') THEN 'petalbot'
  WHEN regexp_matches(ua, 'screaming\s?frog') THEN 'screaming-frog'
  WHEN regexp_matches(ua, '\bapplebot\b') THEN 'applebot'
  WHEN regexp_matches(ua, '\bphantomjs\b') THEN 'phantomjs'
  WHEN regexp_matches(ua, '\bheadlesschrome\b') THEN 'headlesschrome'
  WHEN regexp_matches(ua, '\bpuppeteer|playwright\b') THEN 'headless-automation'
  WHEN regexp_matches(ua, '\bpython-requests|aiohttp|urllib\b') THEN 'python-http'
  WHEN regexp_matches(ua, '\bokhttp\b') THEN 'okhttp'
  WHEN regexp_matches(ua, '\bnode\.js|axios\b') THEN 'node-http'
  WHEN regexp_matches(ua, '\bhttpclient|libwww\b') THEN 'httpclient'
  WHEN regexp_matches(ua, '\bcurl\b') THEN 'curl'
  WHEN regexp_matches(ua, '\bwget\b') THEN 'wget'
  WHEN regexp_matches(ua, '\bgo-http-client\b') THEN 'go-http-client'
  WHEN regexp_matches(ua, '\b(bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch)\b') THEN 'other-bot-generic'
END"""

COMPACT_FAMILY_SQL = r"""CASE
  WHEN regexp_matches(ua, 'google-read[- ]?aloud') THEN 'google-read-aloud'
  WHEN regexp_matches(ref, 'translate\.google|translate\.goog|googleweblight|webcache\.googleusercontent') THEN 'google-translation/proxy'
  WHEN contains(ua, 'googlebot') THEN 'googlebot'
  WHEN contains(ua, 'bingbot') THEN 'bingbot'
  WHEN contains(ua, 'bingpreview') THEN 'bingpreview'
  WHEN contains(ua, 'duckduckbot') THEN 'duckduckbot'
  WHEN contains(ua, 'yandexbot') THEN 'yandexbot'
  WHEN contains(ua, 'ahrefs') THEN 'ahrefs'
  WHEN contains(ua, 'semrush') THEN 'semrush'
  WHEN contains(ua, 'mj12') THEN 'mj12bot'
  WHEN contains(ua, 'petalbot') THEN 'petalbot'
  WHEN regexp_matches(ua, 'screaming\s?frog') THEN 'screaming-frog'
  WHEN contains(ua, 'python-requests') THEN 'python-requests'
  WHEN contains(ua, 'curl') THEN 'curl'
  WHEN contains(ua, 'httpclient') THEN 'httpclient'
  WHEN contains(ua, 'phantomjs') THEN 'phantomjs'
  WHEN contains(ua, 'headlesschrome') THEN 'headlesschrome'
  WHEN regexp_matches(ua, '\b(bot|crawl|spider|slurp|crawler)\b') THEN 'other-bot-generic'
END"""

FLAT_LIKELY_SQL = (
    "(ua <> '' AND (regexp_matches(ua, 'petalbot|headlesschrome|google-read[- ]?aloud|phantomjs|ahrefs|semrush|mj12') "
    "OR regexp_matches(ua, 'bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch')))"
)


def _reach(keys: str, rows: str) -> str:
    """Per group of ``keys``: totals over its visitor-months, which are formed first, then over its visitors."""
    return f"""
SELECT {keys}, CAST(sum(n) AS BIGINT) AS n, CAST(sum(n_d) AS BIGINT) AS n_d, CAST(sum(n - n_d) AS BIGINT) AS n_e,
  CAST(coalesce(sum(months) FILTER (visitor_id IS NOT NULL), 0) AS BIGINT) AS vm,
  CAST(coalesce(sum(months_d) FILTER (visitor_id IS NOT NULL), 0) AS BIGINT) AS vm_d,
  CAST(coalesce(sum(months_e) FILTER (visitor_id IS NOT NULL), 0) AS BIGINT) AS vm_e,
  count(visitor_id) AS v, count(visitor_id) FILTER (months_d > 0) AS v_d, count(visitor_id) FILTER (months_e > 0) AS v_e,
  min(lo) AS lo, max(hi) AS hi
FROM (
  SELECT {keys}, visitor_id, count(*) AS months, count_if(n_d > 0) AS months_d, count_if(n_d < n) AS months_e,
    sum(n) AS n, sum(n_d) AS n_d, min(lo) AS lo, max(hi) AS hi
  FROM (
    SELECT {keys}, visitor_id, month_start, count(*) AS n, count_if(source = 'decisions') AS n_d, min(ts) AS lo, max(ts) AS hi
    FROM ({rows}) GROUP BY ALL)
  GROUP BY ALL)
GROUP BY ALL"""


_IN_WINDOW = f"SELECT * FROM {TRAFFIC_SQL} t WHERE day BETWEEN {WINDOW}"


def _labelled(family_sql: str, rows: str = _IN_WINDOW) -> str:
    return f"SELECT *, {family_sql} AS bot_family FROM ({rows})"


def _family_report(bots: str) -> str:
    return f"""
WITH few AS (
  SELECT bot_family, ua FROM (SELECT DISTINCT bot_family, ua FROM ({bots}))
  QUALIFY row_number() OVER (PARTITION BY bot_family ORDER BY ua) <= 3),
samples AS (SELECT bot_family, string_agg(ua, ' | ' ORDER BY ua) AS sample_uas FROM few GROUP BY bot_family)
SELECT bot_family, vm AS visitor_months_impacted, v AS distinct_visitors_bw, n AS rows_flagged, n_d AS rows_decisions,
  n_e AS rows_events, vm_d AS vm_decisions, vm_e AS vm_events, v_d AS visitors_decisions, v_e AS visitors_events,
  lo AS first_seen, hi AS last_seen, sample_uas
FROM ({_reach("bot_family", bots)}) JOIN samples USING (bot_family)
ORDER BY vm DESC, bot_family
"""


_FULL_BOTS = f"SELECT * FROM ({_labelled(FULL_FAMILY_SQL)}) WHERE bot_family IS NOT NULL AND ua <> ''"
_COMPACT_BOTS = f"SELECT * FROM ({_labelled(COMPACT_FAMILY_SQL)}) WHERE bot_family IS NOT NULL AND visitor_id IS NOT NULL"

FAMILY_REPORT_FULL_SQL = _family_report(_FULL_BOTS)
FAMILY_REPORT_COMPACT_SQL = _family_report(_COMPACT_BOTS)

TOP_USER_AGENTS_PER_FAMILY_SQL = f"""
SELECT bot_family, ua AS user_agent, n AS hits, vm AS visitor_months FROM ({_reach("bot_family, ua", _FULL_BOTS)})
QUALIFY row_number() OVER (PARTITION BY bot_family ORDER BY vm DESC, n DESC, ua) <= 50
"""

FLAT_BOT_USER_AGENTS_SQL = f"""
SELECT ua AS user_agent, n AS hits, vm AS visitor_months, lo AS first_seen, hi AS last_seen
FROM ({_reach("ua", f"{_IN_WINDOW} AND {FLAT_LIKELY_SQL}")})
ORDER BY vm DESC, n DESC, ua LIMIT 2000
"""

DISTINCT_REACH_SQL = f"""
SELECT bot_family, vm AS visitor_months, v AS visitors, n AS rows FROM ({_reach("bot_family", _labelled(FULL_FAMILY_SQL))})
"""

SOURCE_BREAKDOWN_SQL = f"""
WITH base AS (SELECT * FROM {TRAFFIC_SQL} t WHERE day BETWEEN {WINDOW})
SELECT month_start,
  CAST(count_if(source = 'decisions') AS BIGINT) AS rows_decisions,
  CAST(count_if(source = 'events') AS BIGINT) AS rows_events,
  CAST(count(DISTINCT CASE WHEN source = 'decisions' THEN visitor_id || '|' || CAST(month_start AS VARCHAR) END) AS BIGINT) AS vm_decisions,
  CAST(count(DISTINCT CASE WHEN source = 'events' THEN visitor_id || '|' || CAST(month_start AS VARCHAR) END) AS BIGINT) AS vm_events,
  CAST(count(DISTINCT CASE WHEN source = 'decisions' THEN visitor_id END) AS BIGINT) AS visitors_decisions,
  CAST(count(DISTINCT CASE WHEN source = 'events' THEN visitor_id END) AS BIGINT) AS visitors_events
FROM base GROUP BY month_start ORDER BY month_start
"""

ACTIVITY_SPAN_SQL = f"""
SELECT ua, CAST(count(*) AS BIGINT) AS rows, min(ts) AS first_seen, max(ts) AS last_seen
FROM {TRAFFIC_SQL} t GROUP BY ua
"""

SAMPLE_USER_AGENTS_SQL = f"""
WITH bots AS (SELECT * FROM (SELECT *, {FULL_FAMILY_SQL} AS bot_family FROM {TRAFFIC_SQL} t)
              WHERE bot_family IS NOT NULL AND ua <> '')
SELECT bot_family, array_to_string(list_slice(list_sort(list_distinct(list(ua))), 1, 3), ' | ') AS sample_uas,
  CAST(count(DISTINCT ua) AS BIGINT) AS n_distinct
FROM bots GROUP BY bot_family
"""

VISITOR_INFLATION_SUMMARY_SQL = f"""
WITH base AS (SELECT *, ({FULL_FAMILY_SQL}) IS NOT NULL AND ua <> '' AS is_bot
              FROM {TRAFFIC_SQL} t WHERE day BETWEEN {WINDOW}),
vm AS (SELECT visitor_id, month_start, bool_or(is_bot) AS bot FROM base
       WHERE visitor_id IS NOT NULL GROUP BY ALL),
t AS (SELECT CAST(count(*) AS BIGINT) AS total_vm, CAST(count_if(bot) AS BIGINT) AS bot_vm FROM vm),
r AS (SELECT CAST(count(*) AS BIGINT) AS rows_total, CAST(count_if(is_bot) AS BIGINT) AS rows_bot FROM base)
SELECT total_vm, bot_vm, total_vm - bot_vm AS human_vm,
  CASE WHEN total_vm > 0 THEN bot_vm / total_vm END AS bot_share, rows_total, rows_bot FROM t, r
"""

BOT_SHARE_BY_MONTH_SQL = f"""
WITH base AS (SELECT *, {FULL_FAMILY_SQL} AS bot_family FROM {TRAFFIC_SQL} t WHERE day BETWEEN {WINDOW}),
tot AS (SELECT month_start, CAST(count(DISTINCT visitor_id) AS BIGINT) AS total_vm FROM base GROUP BY ALL),
fam AS (SELECT month_start, bot_family, CAST(count(DISTINCT visitor_id) AS BIGINT) AS family_vm,
               CAST(count(*) AS BIGINT) AS family_rows
        FROM base WHERE bot_family IS NOT NULL AND ua <> '' GROUP BY ALL)
SELECT fam.month_start, bot_family, family_vm, family_rows, total_vm, family_vm / total_vm AS share
FROM fam JOIN tot USING (month_start)
"""

EXPERIMENT_BOT_EXPOSURE_SQL = f"""
WITH base AS (
  SELECT experiment_key, visitor_id,
    CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS month_start,
    {_lower('user_agent')} AS ua, {_lower('referer')} AS ref
  FROM decisions WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN {WINDOW}),
flagged AS (SELECT *, ({FULL_FAMILY_SQL}) IS NOT NULL AND ua <> '' AS is_bot FROM base)
SELECT experiment_key, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(is_bot) AS BIGINT) AS bot_rows,
  CAST(count(DISTINCT visitor_id || '|' || CAST(month_start AS VARCHAR)) AS BIGINT) AS vm,
  CAST(count(DISTINCT CASE WHEN is_bot THEN visitor_id || '|' || CAST(month_start AS VARCHAR) END) AS BIGINT) AS bot_vm,
  CASE WHEN count(DISTINCT visitor_id || '|' || CAST(month_start AS VARCHAR)) > 0 THEN
    count(DISTINCT CASE WHEN is_bot THEN visitor_id || '|' || CAST(month_start AS VARCHAR) END)
    / count(DISTINCT visitor_id || '|' || CAST(month_start AS VARCHAR)) END AS bot_vm_share
FROM flagged GROUP BY experiment_key
"""

PROFILE_DISAGREEMENT_SQL = f"""
WITH per_ua AS (SELECT ua, '' AS ref, CAST(count(*) AS BIGINT) AS rows FROM {TRAFFIC_SQL} t GROUP BY ua),
l AS (SELECT ua, rows,
        {FULL_FAMILY_SQL} AS full_family,
        {COMPACT_FAMILY_SQL} AS compact_family,
        {FLAT_LIKELY_SQL} AS flat
      FROM per_ua)
SELECT ua, rows, full_family, compact_family, flat FROM l
WHERE full_family IS DISTINCT FROM compact_family OR flat <> (full_family IS NOT NULL)
"""

CLASSIFY_FULL_SQL = f"SELECT source, event_uuid, ua, ref, {FULL_FAMILY_SQL} AS bot_family FROM {TRAFFIC_SQL} t"
CLASSIFY_COMPACT_SQL = f"SELECT source, event_uuid, ua, ref, {COMPACT_FAMILY_SQL} AS bot_family FROM {TRAFFIC_SQL} t"
KEEP_BOTS_FULL_SQL = (
    f"SELECT source, event_uuid, visitor_id, ua, bot_family FROM "
    f"(SELECT *, {FULL_FAMILY_SQL} AS bot_family FROM {TRAFFIC_SQL} t) WHERE bot_family IS NOT NULL AND ua <> ''"
)
KEEP_BOTS_COMPACT_SQL = (
    f"SELECT source, event_uuid, visitor_id, ua, bot_family FROM "
    f"(SELECT *, {COMPACT_FAMILY_SQL} AS bot_family FROM {TRAFFIC_SQL} t) "
    f"WHERE bot_family IS NOT NULL AND visitor_id IS NOT NULL"
)
FILTER_LIKELY_BOTS_SQL = f"SELECT source, event_uuid, visitor_id, ua FROM {TRAFFIC_SQL} t WHERE {FLAT_LIKELY_SQL}"
UNION_SOURCES_SQL = f"SELECT source, visitor_id, ts, month_start, ua, ref FROM {TRAFFIC_SQL} t"
NORMALIZE_TRAFFIC_SQL = (
    f"SELECT source, visitor_id, ts, month_start, ua, ref FROM ({_base('tracked_events', 'events')}) t"
)
FILTER_WINDOW_SQL = """
SELECT event_uuid, "timestamp", visitor_id, user_agent FROM decisions
WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2024-10-30' AND least(DATE '2025-10-29', DATE '2025-06-30')
"""
BOT_FREE_DECISIONS_SQL = f"""
WITH base AS (
  SELECT event_uuid, visitor_id, experiment_key, variation_id, "timestamp", user_agent,
         {_lower('user_agent')} AS ua, {_lower('referer')} AS ref
  FROM decisions WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN {WINDOW})
SELECT event_uuid, visitor_id, experiment_key, variation_id, "timestamp", user_agent FROM base
WHERE NOT (({FULL_FAMILY_SQL}) IS NOT NULL AND ua <> '')
"""
