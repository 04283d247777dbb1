"""Request, quality and listing jobs against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from botsift.jobs import edge, impact, listing, quality
from botsift.operators import listing_sql, quality_sql, verdict_sql
from botsift.plans import impact_sql
from botsift.plans.impact import chi_square_tail
from conftest import assert_same_rows, data_dir, duck

CASES = [
    (edge.flag_heuristic, verdict_sql.FLAG_HEURISTIC_SQL),
    (edge.flag_scored, verdict_sql.FLAG_SCORED_SQL),
    (edge.asset_rule_scored, verdict_sql.ASSET_RULE_SCORED_SQL),
    (edge.asset_rule_substring, verdict_sql.ASSET_RULE_SUBSTRING_SQL),
    (edge.request_bot_verdicts, verdict_sql.REQUEST_BOT_VERDICTS_SQL),
    (edge.asset_block_daily, verdict_sql.ASSET_BLOCK_DAILY_SQL),
    (edge.edge_rule_backtest, verdict_sql.EDGE_RULE_BACKTEST_SQL),
    (edge.request_boundary_audit, verdict_sql.REQUEST_BOUNDARY_AUDIT_SQL),
    (quality.apply_rerun_corrections, quality_sql.APPLY_RERUN_CORRECTIONS_SQL),
    (quality.derive_event_date, quality_sql.DERIVE_EVENT_DATE_SQL),
    (quality.daily_counts, quality_sql.DAILY_COUNTS_SQL),
    (quality.experiment_coverage, quality_sql.EXPERIMENT_COVERAGE_SQL),
    (quality.reconcile_daily_counts, quality_sql.RECONCILE_DAILY_COUNTS_SQL),
    (quality.missing_dates, quality_sql.MISSING_DATES_SQL),
    (quality.coverage_range_check, quality_sql.COVERAGE_RANGE_CHECK_SQL),
    (quality.duplicate_uuid_audit, quality_sql.DUPLICATE_UUID_AUDIT_SQL),
    (listing.manifest_summary, listing_sql.MANIFEST_SUMMARY_SQL),
    (listing.plan_ingest, listing_sql.PLAN_INGEST_SQL),
    (listing.export_backlog, listing_sql.EXPORT_BACKLOG_SQL),
    (impact.bot_free_experiment_metrics, impact_sql.BOT_FREE_EXPERIMENT_METRICS_SQL),
    (impact.edge_rule_experiment_impact, impact_sql.EDGE_RULE_EXPERIMENT_IMPACT_SQL),
    (impact.single_hit_agents, impact_sql.SINGLE_HIT_AGENTS_SQL),
    (impact.rule_candidate_coverage, impact_sql.RULE_CANDIDATE_COVERAGE_SQL),
    (impact.rule_list_change, impact_sql.RULE_LIST_CHANGE_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root_name, job, query):
    root = data_dir(root_name)
    assert_same_rows(job(spark, root), duck(root).execute(query).df())


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_variation_balance(spark, root_name):
    root = data_dir(root_name)
    found = impact.bot_variation_balance(spark, root).drop("p_value")
    assert_same_rows(found, duck(root).execute(impact_sql.BOT_VARIATION_BALANCE_SQL).df())


def test_chi_square_tail_at_known_points(spark):
    """Critical values as printed in statistical tables."""
    points = spark.createDataFrame([(3.841459, 1, 0.05), (5.991465, 2, 0.05), (11.344867, 3, 0.01), (18.307038, 10, 0.05), (0.0, 1, 1.0)],
                                   "chi2 double, dof long, p double")
    assert all(abs(r.p - r.found) < 1e-7 for r in points.withColumn("found", chi_square_tail("chi2", "dof")).collect())
