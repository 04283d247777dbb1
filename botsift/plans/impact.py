"""What bots, and rules against them, change: experiment results, and who a new rule would catch.

Rows are those of the analysis window. A row is a bot's if the full report
counts it. Repeated rows change no count of visitors or visitor-months.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from botsift.functions import dates
from botsift.operators import reach as R
from botsift.operators import traffic as T
from botsift.operators import verdicts as V
from botsift.plans import edge, reports

VARIATION = ("account_id", "experiment_id", "variation_id")


def _flagged(traffic: DataFrame) -> DataFrame:
    """Add ``is_bot``; behind a generator, so that each row meets the rules once."""
    return traffic.select("*", F.explode(F.array(T.full_bot_flag())).alias("is_bot"))


def _decisions(decisions: DataFrame, start, end) -> DataFrame:
    return _flagged(T.normalize_traffic(T.filter_window(decisions, start, end), "decisions", VARIATION))


@F.pandas_udf(DoubleType())
def chi_square_tail(chi2: pd.Series, dof: pd.Series) -> pd.Series:
    """Probability of at least ``chi2`` with ``dof`` degrees of freedom, by the finite sum for whole degrees."""
    def tail(x: float, k: float) -> float | None:
        if math.isnan(x):
            return None
        half, odd = x / 2, int(k) % 2
        if half <= 0:
            return 1.0
        terms = (math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in (i + odd / 2 for i in range(int(k) // 2)))
        return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))

    return pd.Series([tail(x, k) for x, k in zip(chi2.astype("float64"), dof)], dtype="float64")


def bot_variation_balance(decisions: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Per experiment: do bots fall unevenly on its variations? By Pearson's chi-square test of independence.

    A visitor is a bot in an experiment if any of their rows there is a bot's,
    and counts once in each variation they were decided into. ``chi2`` and
    ``p_value`` are NULL with one variation, without bots or without humans.
    """
    experiment = ["account_id", "experiment_id"]
    visitors = (_decisions(decisions, start, end).where("visitor_id is not null").groupBy(*experiment, "visitor_id")
                .agg(F.max("is_bot").alias("is_bot"), F.collect_set("variation_id").alias("into")))
    once = F.col("at") == 0
    cells = (visitors.select(*experiment, "is_bot", F.posexplode("into").alias("at", "variation_id"))
             .groupBy(*VARIATION).agg(
                 F.count("*").alias("n"), F.count_if("is_bot").alias("b"),
                 F.count_if(once).alias("visitors"), F.count_if(once & F.col("is_bot")).alias("bots")))
    table = cells.groupBy(*experiment).agg(
        F.count("*").alias("variations"), F.sum("visitors").alias("visitors"), F.sum("bots").alias("bots"),
        F.sum("n").cast("double").alias("all_n"), F.sum("b").cast("double").alias("all_b"),
        F.array_sort(F.collect_list(F.struct("n", "b"))).alias("cells"))
    share = F.col("all_b") / F.col("all_n")
    off = F.aggregate("cells", F.lit(0.0), lambda total, c: total + F.pow(c["b"] - c["n"] * share, F.lit(2.0)) / c["n"])
    testable = (F.col("variations") > 1) & (F.col("all_b") > 0) & (F.col("all_b") < F.col("all_n"))
    dof = F.col("variations") - 1
    return (table.withColumn("chi2", F.when(testable, off / (share * (1 - share))))
            .select(*experiment, "variations", "visitors", "bots", "chi2", dof.alias("dof"),
                    chi_square_tail("chi2", dof).alias("p_value")))


def bot_free_experiment_metrics(decisions: DataFrame, events: DataFrame, goal: str = "purchase",
                                start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Per variation: visitors and those who reach ``goal``, over all decisions and over those of humans.

    A visitor converts with a ``goal`` event at or after their first decision
    for the variation, so their latest such event settles it.
    """
    firsts = _decisions(decisions, start, end).groupBy(*VARIATION, "visitor_id").agg(
        F.min("ts").alias("first_all"), F.min(F.when(~F.col("is_bot"), F.col("ts"))).alias("first_free"))
    goals = (T.filter_window(events, start, end).where((F.col("event_name") == goal) & F.col("visitor_id").isNotNull())
             .groupBy("account_id", "visitor_id").agg(F.max("timestamp").alias("last_goal")))
    known = F.col("visitor_id").isNotNull()
    counts = []
    for name in ("all", "free"):
        first = F.col(f"first_{name}")
        counts += [F.count_if(known & first.isNotNull()).alias(f"visitors_{name}"),
                   F.count_if(known & (F.col("last_goal") >= first)).alias(f"converted_{name}")]
    rate = lambda name: F.try_divide(f"converted_{name}", f"visitors_{name}").alias(f"rate_{name}")
    return (firsts.join(goals, ["account_id", "visitor_id"], "left").groupBy(*VARIATION).agg(*counts)
            .select(*VARIATION, "visitors_all", "converted_all", rate("all"), "visitors_free", "converted_free", rate("free"))
            .withColumn("rate_change", F.col("rate_free") - F.col("rate_all")))


def edge_rule_experiment_impact(decisions: DataFrame, requests: DataFrame, request_visitors: DataFrame,
                                start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Per variation: visitor-months seen at the edge, called a bot there, and labelled by the bot report."""
    month = ["visitor_id", "month_start"]
    decided = (_decisions(decisions, start, end).where("visitor_id is not null")
               .groupBy(*VARIATION, *month).agg(F.max("is_bot").alias("report_bot")))
    at_edge = (requests.select("request_id", dates.month_start(dates.utc_date(F.col("ts"))).alias("month_start"),
                               V.is_known_bot().alias("edge_bot"))
               .join(request_visitors.where("visitor_id is not null"), "request_id")
               .groupBy(*month).agg(F.max("edge_bot").alias("edge_bot")))
    return decided.join(at_edge, month, "left").groupBy(*VARIATION).agg(
        F.count("*").alias("visitor_months"), F.count("edge_bot").alias("at_edge"), F.count_if("edge_bot").alias("edge_bot"),
        F.count_if("report_bot").alias("report_bot"), F.count_if(F.col("edge_bot") & F.col("report_bot")).alias("both"))


def single_hit_agents(decisions: DataFrame, events: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Per unlabelled user agent: visitors, and how many of them were seen at one moment only, whatever the agent."""
    traffic = T.traffic_in_window(decisions, events, start, end).where("visitor_id is not null")
    spans = traffic.groupBy("visitor_id").agg((F.min("ts") == F.max("ts")).alias("single"))
    per_visitor = (_flagged(traffic.where("ua != ''")).where("not is_bot")
                   .groupBy("ua", "visitor_id", "month_start").agg(F.lit(1).alias("one"))
                   .groupBy("ua", "visitor_id").agg(F.count("*").alias("months")))
    return (per_visitor.join(spans, "visitor_id").groupBy("ua").agg(
                F.count("*").alias("visitors"), F.sum("months").alias("visitor_months"), F.count_if("single").alias("single_visitors"))
            .withColumn("single_share", F.col("single_visitors") / F.col("visitors")))


#: Leading characters by which tokens and user agents are matched before the whole token is looked for.
STEM = 4


def matching_agents(agents: DataFrame, tokens: DataFrame) -> DataFrame:
    """Pairs of ``token`` and ``ua`` where the user agent contains the token.

    The two meet on the token's first characters, at most ``STEM``, so no
    token is tried on user agents that don't even hold its beginning.
    """
    starts = tokens.withColumn("stem", F.substring("token", 1, STEM))
    pieces = F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("ua")),
        lambda at: F.transform(F.sequence(F.lit(1), F.lit(STEM)), lambda n: F.substr(F.col("ua"), at, n)))))
    return (agents.where("ua != ''").select("ua", F.explode(pieces).alias("stem"))
            .join(starts, "stem").where(F.col("ua").contains(F.col("token"))).select("token", "ua"))


def rule_candidate_coverage(candidates: DataFrame, decisions: DataFrame, events: DataFrame,
                            start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Per proposed token: the visitor-months and rows that a rule for it would newly label, ranked by visitor-months.

    A visitor-month is new if no row of it is a bot's. Each token is judged alone.
    """
    tokens = candidates.select(F.lower("token").alias("token")).where("token != ''").distinct()
    detail = _flagged(T.traffic_in_window(decisions, events, start, end)).groupBy("ua", "visitor_id", "month_start").agg(
        F.count_if(~F.col("is_bot")).alias("free_rows"), F.max("is_bot").alias("is_bot"))
    rows = detail.groupBy("ua").agg(F.sum("free_rows").alias("free_rows"))
    matches = matching_agents(rows.select("ua"), tokens)
    new_rows = matches.join(rows, "ua").groupBy("token").agg(F.sum("free_rows").alias("new_rows"))

    month = ["visitor_id", "month_start"]
    caught = detail.where("is_bot and visitor_id is not null").select(*month).distinct()
    fresh = detail.where("visitor_id is not null").select("ua", *month).join(caught, month, "left_anti")
    new_months = (fresh.join(matches, "ua").select("token", *month).distinct()
                  .groupBy("token").agg(F.count("*").alias("new_visitor_months")))
    found = tokens.join(new_months, "token", "left").join(new_rows, "token", "left").na.fill(0)
    # Ranks come from the distinct counts, which are few, not from all tokens in one task.
    ranks = (found.groupBy("new_visitor_months").agg(F.count("*").alias("n"))
             .withColumn("impact_rank", 1 + F.coalesce(F.sum("n").over(
                 Window.orderBy(F.desc("new_visitor_months")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return found.join(ranks, "new_visitor_months").select("token", "new_visitor_months", "new_rows", "impact_rank")


def under_own_rules(traffic: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Add ``bot_family`` by an own rule table: the first enabled rule by priority, then id."""
    family = edge.winning_rule(edge.load_rules(rule_table), family=True)
    return traffic.select("*", F.explode(F.array(family)).alias("bot_family"))


def own_family_report(rule_table: DataFrame, decisions: DataFrame, events: DataFrame,
                      start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """The bot family report under an own rule table."""
    traffic = T.traffic_in_window(decisions, events, start, end)
    return reports.family_report_from(T.keep_bots(under_own_rules(traffic, rule_table), "full"))


def rule_list_change(rule_table: DataFrame, decisions: DataFrame, events: DataFrame,
                     start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Rows and visitor-months per pair of family under the full rules and family under an own rule table."""
    traffic = T.traffic_in_window(decisions, events, start, end).where("ua != ''")
    both = under_own_rules(T.classify_full(traffic).withColumnRenamed("bot_family", "old_family"), rule_table)
    return R.reach(both.withColumnRenamed("bot_family", "new_family"), ["old_family", "new_family"], span=False).select(
        "old_family", "new_family", "rows", "visitor_months")
