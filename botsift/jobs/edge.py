"""Edge request jobs over a dataset folder: verdicts, firewall rules, HTML, rules.

Inputs are ``http_requests``, ``html_responses``, ``ua_rules`` and the two
traffic tables. The experiment script's marker is ``abtest`` and the bot
score threshold 30.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift import tables
from botsift.operators import traffic as T
from botsift.operators import verdicts as V
from botsift.plans import classifier, edge


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "http_requests")


def flag_heuristic(spark: SparkSession, root: str) -> DataFrame:
    return V.flag_heuristic(_requests(spark, root))


def flag_scored(spark: SparkSession, root: str) -> DataFrame:
    return V.flag_scored(_requests(spark, root))


def asset_rule_scored(spark: SparkSession, root: str) -> DataFrame:
    return V.asset_rule_scored(_requests(spark, root))


def asset_rule_substring(spark: SparkSession, root: str) -> DataFrame:
    return V.asset_rule_substring(_requests(spark, root))


def request_bot_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return V.request_verdicts(_requests(spark, root))


def edge_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    return V.edge_rule_backtest(_requests(spark, root))


def asset_block_daily(spark: SparkSession, root: str) -> DataFrame:
    return V.asset_block_daily(_requests(spark, root))


def strip_experiment_scripts(spark: SparkSession, root: str) -> DataFrame:
    return V.strip_experiment_scripts(tables.load(spark, root, "html_responses"), _requests(spark, root))


def strip_scripts_external_only(spark: SparkSession, root: str) -> DataFrame:
    return V.strip_experiment_scripts(tables.load(spark, root, "html_responses"), _requests(spark, root),
                                      inline=False)


def _traffic(spark: SparkSession, root: str) -> DataFrame:
    return T.union_sources(tables.load(spark, root, "decisions"), tables.load(spark, root, "tracked_events"))


def rule_freshness(spark: SparkSession, root: str) -> DataFrame:
    return edge.rule_freshness(_traffic(spark, root), tables.load(spark, root, "ua_rules"))


def monthly_rule_rebuild(spark: SparkSession, root: str) -> DataFrame:
    return edge.monthly_rule_rebuild(_traffic(spark, root), tables.load(spark, root, "ua_rules"))


def learn_ua_bot_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Rule candidates: tokens the edge-score model ties to bots that no regex catches."""
    return classifier.rule_candidates(_requests(spark, root))


def ua_classifier_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return classifier.held_out_accuracy(_requests(spark, root))


def request_boundary_audit(spark: SparkSession, root: str) -> DataFrame:
    """Agents and requests that the bot patterns miss where their word edges were stored as backspaces."""
    return V.boundary_audit(_requests(spark, root))
