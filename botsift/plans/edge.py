"""Maintenance of the edge rule list from observed traffic.

The edge rule table (``rule_id, priority, field, family, pattern,
added_on, enabled``) is a small, fixed configuration. It is compiled into a
single CASE expression, so matching traffic against it is a map-only step;
only the per-rule counts are aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions import dates
from botsift.functions.rules import Rule
from botsift.operators import reach as R
from botsift.operators import rule_index
from botsift.operators import traffic as T

RULE_FRESHNESS_AS_OF = dt.date(2025, 11, 30)
RULE_STALE_DAYS = 60
#: More rules than this are looked up by the text they need instead of tried in turn.
LONG_LIST = 100


def load_rules(rule_table: DataFrame, enabled_only: bool = True) -> list[tuple[int, Rule]]:
    """The rule table, written by people, as ordered ``(rule_id, Rule)`` pairs."""
    rows = rule_table.filter(F.col("enabled")) if enabled_only else rule_table
    ordered = rows.orderBy("priority", "rule_id").select("rule_id", "field", "family", "pattern").collect()
    return [(r.rule_id, Rule(r.field, r.family, r.pattern)) for r in ordered]


def winning_rule(rule_list: list[tuple[int, Rule]], family: bool = False):
    """Column: ``rule_id``, or else ``family``, of the first rule matching a normalized row."""
    from botsift.functions.regex import to_java

    fields = {"ua": F.col("ua"), "ref": F.col("ref")}
    expr = None
    for rule_id, rule in rule_list:
        cond = fields[rule.field].rlike("(?i)" + to_java(rule.pattern))
        value = F.lit(rule.family if family else rule_id)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string" if family else "bigint")


def rule_hits(traffic: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Per winning rule: hits and last hit over normalized traffic rows."""
    rules = load_rules(rule_table)
    if len(rules) > LONG_LIST:
        return rule_index.hits_per_rule(traffic, rules)
    winner = winning_rule(rules)
    won = traffic.select(F.explode(F.array(winner)).alias("rule_id"), "ts").filter(F.col("rule_id").isNotNull())
    return won.groupBy("rule_id").agg(F.count(F.lit(1)).alias("hits"), F.max("ts").alias("last_hit"))


def rule_freshness(traffic: DataFrame, rule_table: DataFrame, as_of=RULE_FRESHNESS_AS_OF,
                   stale_days: int = RULE_STALE_DAYS) -> DataFrame:
    """Hits and last hit per rule, flagging disabled, unused and stale rules."""
    cutoff = dates.utc_midnight(dates.as_date(as_of) - dt.timedelta(days=stale_days))
    hits = rule_hits(traffic, rule_table)
    out = rule_table.select("rule_id", "family", "enabled").join(hits, "rule_id", "left")
    n = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    stale = ~F.col("enabled") | (n == 0) | (F.col("last_hit") < F.lit(cutoff))
    return out.select("rule_id", "family", n.alias("hits"), "last_hit",
                      F.coalesce(stale, F.lit(True)).alias("stale"))


def uncovered_bot_agents(traffic: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Likely-bot user agents that no enabled edge rule matches, with their reach."""
    winner = winning_rule(load_rules(rule_table))
    likely = T.filter_likely_bots(traffic).select(
        "ua", "visitor_id", "month_start", "ts", F.explode(F.array(winner)).alias("_rule"))
    uncovered = likely.filter(F.col("_rule").isNull())
    return R.reach(uncovered, ["ua"], span=True).select(
        F.col("ua").alias("user_agent"), F.col("rows").alias("hits"), "visitor_months",
        F.col("last_seen").alias("last_hit"))


def monthly_rule_rebuild(traffic: DataFrame, rule_table: DataFrame, as_of=RULE_FRESHNESS_AS_OF,
                         stale_days: int = RULE_STALE_DAYS) -> DataFrame:
    """The monthly review of the edge rules, as one table.

    ``kind = 'rule'`` rows give each enabled rule's hits, last hit and
    staleness; ``kind = 'candidate'`` rows give likely-bot user agents that
    no enabled rule covers, as material for new rules.
    """
    fresh = rule_freshness(traffic, rule_table, as_of, stale_days)
    enabled = rule_table.filter(F.col("enabled")).select("rule_id", "pattern")
    rules_part = fresh.join(enabled, "rule_id").select(
        F.lit("rule").alias("kind"), "rule_id", "family", "pattern",
        F.lit(None).cast("string").alias("user_agent"), "hits",
        F.lit(None).cast("bigint").alias("visitor_months"), "last_hit", "stale")
    cand = uncovered_bot_agents(traffic, rule_table).select(
        F.lit("candidate").alias("kind"), F.lit(None).cast("bigint").alias("rule_id"),
        F.lit(None).cast("string").alias("family"), F.lit(None).cast("string").alias("pattern"),
        "user_agent", "hits", "visitor_months", "last_hit", F.lit(None).cast("boolean").alias("stale"))
    return rules_part.unionByName(cand)
