"""Reference SQL (DuckDB dialect) for the jobs on what bots and bot rules change."""

from __future__ import annotations

from botsift.operators.verdict_sql import FLAG_SCORED_SQL
from botsift.plans.report_sql import FULL_FAMILY_SQL, TRAFFIC_SQL, WINDOW, _lower

_IS_BOT = f"(({FULL_FAMILY_SQL}) IS NOT NULL AND ua <> '')"
_MONTH = "CAST(date_trunc('month', CAST(timezone('UTC', {}) AS DATE)) AS DATE)"
_DECISIONS = f"""d AS (SELECT *, {_IS_BOT} AS bot FROM (
  SELECT account_id, experiment_id, variation_id, visitor_id, "timestamp" AS ts, {_MONTH.format('"timestamp"')} AS month_start,
    {_lower('user_agent')} AS ua, {_lower('referer')} AS ref
  FROM decisions WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN {WINDOW}))"""
_TRAFFIC = f"t AS (SELECT *, {_IS_BOT} AS bot FROM {TRAFFIC_SQL} x WHERE day BETWEEN {WINDOW})"

#: Without the probability, for which there is no function.
BOT_VARIATION_BALANCE_SQL = f"""
WITH {_DECISIONS},
v AS (SELECT account_id, experiment_id, visitor_id, bool_or(bot) AS bot, list_distinct(list(variation_id)) AS into_all
      FROM d WHERE visitor_id IS NOT NULL GROUP BY ALL),
c AS (SELECT account_id, experiment_id, variation_id, count_if(bot) AS b, count_if(NOT bot) AS h
      FROM (SELECT * EXCLUDE into_all, unnest(into_all) AS variation_id FROM v) GROUP BY ALL),
s AS (SELECT *, sum(b) OVER e AS bs, sum(h) OVER e AS hs, bs + hs AS n FROM c WINDOW e AS (PARTITION BY account_id, experiment_id)),
x AS (SELECT account_id, experiment_id, count(*) AS variations,
        CASE WHEN count(*) > 1 AND any_value(bs) > 0 AND any_value(hs) > 0 THEN
          sum((b - (b + h) * bs / n) ** 2 / nullif((b + h) * bs / n, 0) + (h - (b + h) * hs / n) ** 2 / nullif((b + h) * hs / n, 0)) END AS chi2
      FROM s GROUP BY ALL)
SELECT account_id, experiment_id, variations, count(*) AS visitors, count_if(bot) AS bots, chi2, variations - 1 AS dof
FROM v JOIN x USING (account_id, experiment_id) GROUP BY ALL
"""

BOT_FREE_EXPERIMENT_METRICS_SQL = f"""
WITH {_DECISIONS},
k AS (SELECT DISTINCT account_id, experiment_id, variation_id FROM d),
f AS (SELECT account_id, experiment_id, variation_id, visitor_id, min(ts) AS a, min(ts) FILTER (NOT bot) AS h
      FROM d WHERE visitor_id IS NOT NULL GROUP BY ALL),
e AS (SELECT account_id, visitor_id, "timestamp" AS ts FROM tracked_events
      WHERE event_name = 'purchase' AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN {WINDOW}),
s AS (SELECT *, EXISTS (FROM e WHERE e.account_id = f.account_id AND e.visitor_id = f.visitor_id AND e.ts >= f.a) AS ca,
        EXISTS (FROM e WHERE e.account_id = f.account_id AND e.visitor_id = f.visitor_id AND e.ts >= f.h) AS ch FROM f),
n AS (SELECT account_id, experiment_id, variation_id, count(visitor_id) AS visitors_all, count(*) FILTER (ca) AS converted_all,
        count(h) AS visitors_free, count(*) FILTER (ch) AS converted_free
      FROM k LEFT JOIN s USING (account_id, experiment_id, variation_id) GROUP BY ALL)
SELECT *, converted_all / nullif(visitors_all, 0) AS rate_all, converted_free / nullif(visitors_free, 0) AS rate_free,
  converted_free / nullif(visitors_free, 0) - converted_all / nullif(visitors_all, 0) AS rate_change
FROM n
"""

EDGE_RULE_EXPERIMENT_IMPACT_SQL = f"""
WITH {_DECISIONS},
m AS (SELECT account_id, experiment_id, variation_id, visitor_id, month_start, bool_or(bot) AS r
      FROM d WHERE visitor_id IS NOT NULL GROUP BY ALL),
q AS (SELECT visitor_id, {_MONTH.format('ts')} AS month_start, bool_or(is_known_bot) AS e
      FROM http_requests JOIN request_visitors USING (request_id) JOIN ({FLAG_SCORED_SQL}) USING (request_id) GROUP BY ALL)
SELECT account_id, experiment_id, variation_id, count(*) AS visitor_months, count(e) AS at_edge, count(*) FILTER (e) AS edge_bot,
  count(*) FILTER (r) AS report_bot, count(*) FILTER (e AND r) AS both
FROM m LEFT JOIN q USING (visitor_id, month_start) GROUP BY ALL
"""

SINGLE_HIT_AGENTS_SQL = f"""
WITH {_TRAFFIC}, s AS (SELECT visitor_id, count(DISTINCT ts) = 1 AS one FROM t WHERE visitor_id IS NOT NULL GROUP BY ALL)
SELECT ua, count(DISTINCT visitor_id) AS visitors, count(DISTINCT (visitor_id, month_start)) AS visitor_months,
  count(DISTINCT visitor_id) FILTER (one) AS single_visitors,
  count(DISTINCT visitor_id) FILTER (one) / count(DISTINCT visitor_id) AS single_share
FROM t JOIN s USING (visitor_id) WHERE NOT bot AND ua <> '' GROUP BY ua
"""

RULE_CANDIDATE_COVERAGE_SQL = f"""
WITH {_TRAFFIC}, k AS (SELECT DISTINCT {_lower('token')} AS token FROM rule_candidates WHERE token <> ''),
b AS (SELECT DISTINCT visitor_id, month_start FROM t WHERE bot AND visitor_id IS NOT NULL),
h AS (SELECT token, t.visitor_id, t.month_start, b.visitor_id IS NULL AND t.visitor_id IS NOT NULL AS fresh
      FROM k JOIN t ON contains(ua, token) AND NOT bot
      LEFT JOIN b ON b.visitor_id = t.visitor_id AND b.month_start = t.month_start),
n AS (SELECT token, count(DISTINCT (visitor_id, month_start)) FILTER (fresh) AS new_visitor_months, count(fresh) AS new_rows
      FROM k LEFT JOIN h USING (token) GROUP BY token)
SELECT *, rank() OVER (ORDER BY new_visitor_months DESC) AS impact_rank FROM n
"""

RULE_LIST_CHANGE_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS i, {FULL_FAMILY_SQL} AS old_family
           FROM {TRAFFIC_SQL} x WHERE day BETWEEN {WINDOW} AND ua <> ''),
w AS (SELECT i, arg_min(family, (priority, rule_id)) AS new_family
      FROM t JOIN ua_rules ON enabled AND regexp_matches(CASE field WHEN 'ua' THEN ua ELSE ref END, pattern, 'i') GROUP BY i)
SELECT old_family, new_family, count(*) AS rows,
  count(DISTINCT (visitor_id, month_start)) FILTER (visitor_id IS NOT NULL) AS visitor_months
FROM t LEFT JOIN w USING (i) GROUP BY ALL
"""
