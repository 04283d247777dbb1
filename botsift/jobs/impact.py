"""Jobs on what bots and bot rules change, over a dataset folder.

Inputs are ``decisions``, ``tracked_events``, ``http_requests``,
``request_visitors``, ``rule_candidates`` and ``ua_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift import tables
from botsift.plans import impact


def _load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [tables.load(spark, root, name) for name in names]


def bot_variation_balance(spark: SparkSession, root: str) -> DataFrame:
    return impact.bot_variation_balance(*_load(spark, root, "decisions"))


def bot_free_experiment_metrics(spark: SparkSession, root: str) -> DataFrame:
    return impact.bot_free_experiment_metrics(*_load(spark, root, "decisions", "tracked_events"))


def edge_rule_experiment_impact(spark: SparkSession, root: str) -> DataFrame:
    return impact.edge_rule_experiment_impact(*_load(spark, root, "decisions", "http_requests", "request_visitors"))


def single_hit_agents(spark: SparkSession, root: str) -> DataFrame:
    return impact.single_hit_agents(*_load(spark, root, "decisions", "tracked_events"))


def rule_candidate_coverage(spark: SparkSession, root: str) -> DataFrame:
    return impact.rule_candidate_coverage(*_load(spark, root, "rule_candidates", "decisions", "tracked_events"))


def rule_list_change(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the rule table with the full rules; also write the family report under the rule table to ``out``."""
    inputs = _load(spark, root, "ua_rules", "decisions", "tracked_events")
    impact.own_family_report(*inputs).write.parquet(out or tables.new_folder(spark, "family-report-own"))
    return impact.rule_list_change(*inputs)
