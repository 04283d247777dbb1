"""Traffic and bot-report jobs over a dataset folder.

Each job takes ``(spark, root)``, reads ``decisions`` and/or
``tracked_events`` from ``root`` and returns a DataFrame over the default
analysis window (2024-10-30 to 2025-10-29) unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift import tables
from botsift.operators import reach as R
from botsift.operators import traffic as T
from botsift.plans import family_store, pace, reach_store, reports


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.load(spark, root, "decisions"), tables.load(spark, root, "tracked_events")


def family_reports_full(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship: write the full family report and its top-50 user agents.

    The labelled bot rows are collapsed once to (family, ua, visitor, month,
    source) and stored in the shared folder; both outputs are computed from
    that table. Returns the family report read back, in report order.
    """
    decisions, events = _sources(spark, root)
    out = out or tables.new_folder(spark, "family-report-full")
    bots = reports.labelled_bots(decisions, events, "full")
    detail = tables.materialize(reports.bot_detail(bots), "bot-detail")
    reports.family_report_from(detail, weight="n").write.parquet(f"{out}/family_report")
    reports.top_user_agents_from(detail, 50, weight="n").write.parquet(f"{out}/top_user_agents")
    report = spark.read.parquet(f"{out}/family_report")
    return report.orderBy(F.col("visitor_months_impacted").desc(), F.col("bot_family").asc())


def refresh_family_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring a stored full family report up to date, one export month at a time; months it has are not read again."""
    return family_store.apply_export_months(spark, store or tables.new_folder(spark, "family-store"), *_sources(spark, root))


def bot_family_report_compact(spark: SparkSession, root: str) -> DataFrame:
    decisions, events = _sources(spark, root)
    return reports.bot_family_report(decisions, events, "compact")


def top_user_agents_per_family(spark: SparkSession, root: str) -> DataFrame:
    decisions, events = _sources(spark, root)
    return reports.top_user_agents_per_family(decisions, events)


def flat_bot_user_agents(spark: SparkSession, root: str) -> DataFrame:
    decisions, events = _sources(spark, root)
    return reports.flat_bot_user_agents(decisions, events)


def filter_window(spark: SparkSession, root: str, today=dt.date(2025, 6, 30)) -> DataFrame:
    """Decisions of the window with its end capped at ``today``."""
    decisions = tables.load(spark, root, "decisions")
    return T.filter_window(decisions, today=today).select(
        "event_uuid", "timestamp", "visitor_id", "user_agent")


def normalize_traffic(spark: SparkSession, root: str) -> DataFrame:
    return T.normalize_traffic(tables.load(spark, root, "tracked_events"), "events")


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    return T.union_sources(*_sources(spark, root))


def _labelled(spark: SparkSession, root: str, profile: str) -> DataFrame:
    traffic = T.union_sources(*_sources(spark, root), keep=["event_uuid"])
    return T.classify(traffic, profile)


def classify_full(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root, "full").select("source", "event_uuid", "ua", "ref", "bot_family")


def classify_compact(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root, "compact").select("source", "event_uuid", "ua", "ref", "bot_family")


def keep_bots_full(spark: SparkSession, root: str) -> DataFrame:
    return T.keep_bots(_labelled(spark, root, "full"), "full").select(
        "source", "event_uuid", "visitor_id", "ua", "bot_family")


def keep_bots_compact(spark: SparkSession, root: str) -> DataFrame:
    return T.keep_bots(_labelled(spark, root, "compact"), "compact").select(
        "source", "event_uuid", "visitor_id", "ua", "bot_family")


def filter_likely_bots(spark: SparkSession, root: str) -> DataFrame:
    traffic = T.union_sources(*_sources(spark, root), keep=["event_uuid"])
    return T.filter_likely_bots(traffic).select("source", "event_uuid", "visitor_id", "ua")


def distinct_reach(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_reach(*_sources(spark, root))


def source_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_breakdown(*_sources(spark, root))


def activity_span(spark: SparkSession, root: str) -> DataFrame:
    return R.activity_span(T.union_sources(*_sources(spark, root)))


def sample_user_agents(spark: SparkSession, root: str) -> DataFrame:
    return reports.sample_user_agents(*_sources(spark, root))


def visitor_inflation_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.visitor_inflation_summary(*_sources(spark, root))


def bot_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.bot_share_by_month(*_sources(spark, root))


def experiment_bot_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.experiment_bot_exposure(tables.load(spark, root, "decisions"))


def bot_free_decisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write bot-free decisions partitioned by event date; return them read back."""
    out = out or tables.new_folder(spark, "bot-free-decisions")
    reports.write_bot_free_decisions(tables.load(spark, root, "decisions"), out)
    return spark.read.parquet(out).select(
        "event_uuid", "visitor_id", "experiment_key", "variation_id", "timestamp", "user_agent")


def profile_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_disagreement(*_sources(spark, root))


def approx_family_reach(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_family_reach(*_sources(spark, root))


def approx_monthly_reach(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_monthly_reach(*_sources(spark, root))


def reach_for_any_window(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Visitors per bot family in the 7, 28 and 91 days up to each month's end, from daily summaries that are stored first."""
    store = store or tables.new_folder(spark, "daily-reach")
    reach_store.add_traffic(store, *_sources(spark, root))
    return reach_store.windows_reach(spark, store, reach_store.month_end_windows(spark, "2024-12-01", "2025-11-01"))


def fast_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The most hits that each visitor outside the bot report made within one minute."""
    return pace.fast_visitors(*_sources(spark, root))
