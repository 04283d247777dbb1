"""Each traffic report against independently written SQL run by DuckDB."""

from __future__ import annotations

import pytest

from botsift.jobs import traffic as jobs
from botsift.plans import report_sql as sql
from conftest import assert_same_rows, duck

CASES = [
    ("family_reports_full", sql.FAMILY_REPORT_FULL_SQL, True),
    ("bot_family_report_compact", sql.FAMILY_REPORT_COMPACT_SQL, True),
    ("top_user_agents_per_family", sql.TOP_USER_AGENTS_PER_FAMILY_SQL, False),
    ("flat_bot_user_agents", sql.FLAT_BOT_USER_AGENTS_SQL, False),
    ("distinct_reach", sql.DISTINCT_REACH_SQL, False),
    ("source_breakdown", sql.SOURCE_BREAKDOWN_SQL, True),
    ("activity_span", sql.ACTIVITY_SPAN_SQL, False),
    ("sample_user_agents", sql.SAMPLE_USER_AGENTS_SQL, False),
    ("visitor_inflation_summary", sql.VISITOR_INFLATION_SUMMARY_SQL, False),
    ("bot_share_by_month", sql.BOT_SHARE_BY_MONTH_SQL, False),
    ("experiment_bot_exposure", sql.EXPERIMENT_BOT_EXPOSURE_SQL, False),
    ("profile_disagreement", sql.PROFILE_DISAGREEMENT_SQL, False),
    ("classify_full", sql.CLASSIFY_FULL_SQL, False),
    ("classify_compact", sql.CLASSIFY_COMPACT_SQL, False),
    ("keep_bots_full", sql.KEEP_BOTS_FULL_SQL, False),
    ("keep_bots_compact", sql.KEEP_BOTS_COMPACT_SQL, False),
    ("filter_likely_bots", sql.FILTER_LIKELY_BOTS_SQL, False),
    ("union_sources", sql.UNION_SOURCES_SQL, False),
    ("normalize_traffic", sql.NORMALIZE_TRAFFIC_SQL, False),
    ("filter_window", sql.FILTER_WINDOW_SQL, False),
    ("bot_free_decisions", sql.BOT_FREE_DECISIONS_SQL, False),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, query, ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, root_name, job, query, ordered):
    from conftest import data_dir
    root = data_dir(root_name)
    got = getattr(jobs, job)(spark, root)
    want = duck(root).execute(query).df()
    assert_same_rows(got, want, ordered=ordered)
