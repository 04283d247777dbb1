"""Reference SQL (DuckDB dialect) for the request verdicts, over ``http_requests``."""

from __future__ import annotations

from botsift.plans.report_sql import FULL_FAMILY_SQL

_UA = "coalesce(user_agent, '')"
_REF = "coalesce(referer, '')"

UA_LOOKS_BOT_SQL = (
    f"(regexp_matches({_UA}, '(^|[^a-z])petalbot([^a-z]|$)', 'i') OR regexp_matches({_UA}, 'headlesschrome', 'i') "
    f"OR regexp_matches({_UA}, 'google-read[- ]?aloud', 'i') OR regexp_matches({_UA}, 'phantomjs', 'i') "
    f"OR regexp_matches({_UA}, '(ahrefs|semrush|mj12)', 'i') "
    f"OR regexp_matches({_UA}, '\\b(bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch)\\b', 'i'))"
)
REF_LOOKS_PROXY_SQL = (
    f"regexp_matches({_REF}, 'translate\\.google|translate\\.goog|googleweblight|webcache\\.googleusercontent"
    f"|translatetheweb\\.com|translate\\.bing\\.com', 'i')"
)
BY_SCORE_SQL = "coalesce(bot_score IS NOT NULL AND bot_score < 30 AND NOT coalesce(verified_bot, false), false)"
ASSET_SQL = "(contains(coalesce(uri_path, ''), '/abtest') OR contains(coalesce(uri_query, ''), 'abtest'))"
NAMED_SQL = (
    f"(contains(lower({_UA}), 'petalbot') OR contains(lower({_UA}), 'headlesschrome') "
    f"OR contains(lower({_UA}), 'google-read-aloud') OR contains(lower({_REF}), 'translate.google') "
    f"OR contains(lower({_REF}), 'googleweblight') OR contains(lower({_REF}), 'webcache.googleusercontent') "
    f"OR contains(lower({_REF}), 'translatetheweb.com') OR contains(lower({_REF}), 'translate.bing.com'))"
)
KNOWN_SQL = f"({BY_SCORE_SQL} OR {UA_LOOKS_BOT_SQL} OR {REF_LOOKS_PROXY_SQL})"

FLAG_HEURISTIC_SQL = (
    f"SELECT request_id, {UA_LOOKS_BOT_SQL} AS ua_looks_bot, {REF_LOOKS_PROXY_SQL} AS ref_looks_proxy, "
    f"{UA_LOOKS_BOT_SQL} OR {REF_LOOKS_PROXY_SQL} AS is_known_bot FROM http_requests"
)
FLAG_SCORED_SQL = f"SELECT request_id, {BY_SCORE_SQL} AS by_score, {KNOWN_SQL} AS is_known_bot FROM http_requests"
ASSET_RULE_SCORED_SQL = f"SELECT request_id, {BY_SCORE_SQL} AND {ASSET_SQL} AS flagged FROM http_requests"
ASSET_RULE_SUBSTRING_SQL = f"SELECT request_id, {ASSET_SQL} AND {NAMED_SQL} AS flagged FROM http_requests"
REQUEST_BOT_VERDICTS_SQL = (
    f"SELECT request_id, {UA_LOOKS_BOT_SQL} AS ua_looks_bot, {REF_LOOKS_PROXY_SQL} AS ref_looks_proxy, "
    f"{KNOWN_SQL} AS is_known_bot, {BY_SCORE_SQL} AND {ASSET_SQL} AS rule_scored, "
    f"{ASSET_SQL} AND {NAMED_SQL} AS rule_substring FROM http_requests"
)
ASSET_BLOCK_DAILY_SQL = f"""
WITH a AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, {BY_SCORE_SQL} AND {ASSET_SQL} AS s,
                  {ASSET_SQL} AND {NAMED_SQL} AS x
           FROM http_requests WHERE {ASSET_SQL})
SELECT day, CAST(count(*) AS BIGINT) AS asset_requests, CAST(count_if(s) AS BIGINT) AS blocked_scored,
  CAST(count_if(x) AS BIGINT) AS blocked_substring, CAST(count_if(s AND x) AS BIGINT) AS blocked_both,
  CAST(count_if(s OR x) AS BIGINT) AS blocked_any
FROM a GROUP BY day ORDER BY day
"""
EDGE_RULE_BACKTEST_SQL = f"""
WITH r AS (SELECT lower(replace({_UA}, 'İ', 'i' || chr(775))) AS ua,
                  lower(replace({_REF}, 'İ', 'i' || chr(775))) AS ref, {KNOWN_SQL} AS is_known_bot,
                  coalesce(verified_bot, false) AS v, coalesce(bot_score < 30, false) AS low
           FROM http_requests)
SELECT {FULL_FAMILY_SQL} AS bot_family, is_known_bot, CAST(count(*) AS BIGINT) AS requests,
  CAST(count_if(v) AS BIGINT) AS verified, CAST(count_if(low) AS BIGINT) AS low_score
FROM r GROUP BY ALL
"""

_LITERAL = UA_LOOKS_BOT_SQL.replace("\\b", "\\x08")
REQUEST_BOUNDARY_AUDIT_SQL = f"""
SELECT lower(replace({_UA}, chr(304), 'i' || chr(775))) AS ua, count(*) AS requests,
  count(*) FILTER (WHERE {KNOWN_SQL} AND NOT ({BY_SCORE_SQL} OR {_LITERAL} OR {REF_LOOKS_PROXY_SQL})) AS lost
FROM http_requests WHERE {UA_LOOKS_BOT_SQL} <> {_LITERAL} GROUP BY 1
"""
