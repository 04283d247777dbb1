"""Approximate reach against exact counts, and the bot model against a majority guess."""

from __future__ import annotations

from botsift.jobs import edge, traffic
from conftest import data_dir


def _within(est, exact):
    return est == exact == 0 or abs(est - exact) <= 0.05 * exact


def test_family_reach_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = {r.bot_family: r for r in traffic.approx_family_reach(spark, root).collect()}
    exact = {r.bot_family: r for r in traffic.family_reports_full(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for fam, e in exact.items():
        a = approx[fam]
        assert a.rows_flagged == e.rows_flagged
        assert _within(a.est_visitor_months, e.visitor_months_impacted), fam
        assert _within(a.est_visitors, e.distinct_visitors_bw), fam


def test_monthly_reach_within_five_percent(spark):
    from pyspark.sql import functions as F
    from botsift.operators import traffic as T
    from botsift import tables
    root = data_dir("sf0.01")
    approx = {(r.month_start, r.source): r for r in traffic.approx_monthly_reach(spark, root).collect()}
    union = T.union_sources(tables.load(spark, root, "decisions"), tables.load(spark, root, "tracked_events"))
    exact = union.groupBy("month_start", "source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("visitor_id").alias("v")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.month_start, r.source)]
        assert a.rows == r.rows and _within(a.est_visitors, r.v)


def test_bot_model_beats_majority_guess(spark):
    row = edge.ua_classifier_accuracy(spark, data_dir("sf0.1")).first()
    assert row.held_out_requests > 0
    assert row.accuracy >= row.majority_baseline
