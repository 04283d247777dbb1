"""Per-request bot verdicts of the edge handler and its firewall rules.

Every verdict depends on one request only, so each is a column expression
over the request log: it runs inside whole-stage code generation, needs no
shuffle, and works unchanged on a streaming DataFrame.

* ``ua_looks_bot``: the user agent matches one of the handler's patterns.
* ``ref_looks_proxy``: the referer is a translation or cache proxy.
* ``by_score``: a bot score below the threshold, not a verified bot.
* ``is_known_bot``: any of the three. Verification never excuses a pattern.
* ``rule_scored`` / ``rule_substring``: the two firewall rules that block a
  bot fetching the experiment script.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions import rules

MARKER = "abtest"
SCORE_THRESHOLD = 30


def header(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def ua_looks_bot(ua: Column | None = None, boundary: str = "word") -> Column:
    """``boundary="literal"`` reads the word edges of the patterns as backspace characters, as some copies of them have."""
    ua = header("user_agent") if ua is None else ua
    edge = {"word": r"\b", "literal": r"\x08"}[boundary]
    tests = [rules.matches(ua, p.replace(r"\b", edge), case_insensitive=True) for p in rules.REQUEST_UA_PATTERNS]
    return reduce(lambda a, b: a | b, tests)


def ref_looks_proxy(ref: Column | None = None) -> Column:
    ref = header("referer") if ref is None else ref
    return rules.matches(ref, rules.REQUEST_REF_PATTERN, case_insensitive=True)


def by_score(threshold: int = SCORE_THRESHOLD) -> Column:
    """Present score below ``threshold`` and not a verified bot (NULL is unverified)."""
    score = F.col("bot_score")
    verified = F.coalesce(F.col("verified_bot"), F.lit(False))
    return F.coalesce(score.isNotNull() & (score < threshold) & ~verified, F.lit(False))


def is_known_bot(threshold: int = SCORE_THRESHOLD, boundary: str = "word") -> Column:
    return by_score(threshold) | ua_looks_bot(boundary=boundary) | ref_looks_proxy()


def asset_path(marker: str = MARKER) -> Column:
    """The request fetches the experiment script (case-sensitive)."""
    return header("uri_path").contains("/" + marker) | header("uri_query").contains(marker)


def rule_scored(marker: str = MARKER, threshold: int = SCORE_THRESHOLD) -> Column:
    return by_score(threshold) & asset_path(marker)


def rule_substring(marker: str = MARKER) -> Column:
    ua = F.lower(header("user_agent"))
    ref = F.lower(header("referer"))
    named = rules.any_contains(ua, rules.FIREWALL_UA_SUBSTRINGS) | rules.any_contains(
        ref, rules.FIREWALL_REF_SUBSTRINGS)
    return asset_path(marker) & named


def flag_heuristic(requests: DataFrame, boundary: str = "word") -> DataFrame:
    return requests.select(
        "request_id",
        ua_looks_bot(boundary=boundary).alias("ua_looks_bot"),
        ref_looks_proxy().alias("ref_looks_proxy"),
    ).withColumn("is_known_bot", F.col("ua_looks_bot") | F.col("ref_looks_proxy"))


def flag_scored(requests: DataFrame, threshold: int = SCORE_THRESHOLD, boundary: str = "word") -> DataFrame:
    return requests.select(
        "request_id",
        by_score(threshold).alias("by_score"),
        is_known_bot(threshold, boundary).alias("is_known_bot"),
    )


def boundary_audit(requests: DataFrame, threshold: int = SCORE_THRESHOLD) -> DataFrame:
    """User agents that count as bots only if the patterns' edges are read as word edges.

    One row per lower-cased agent: its ``requests``, and how many of them are
    ``lost`` with the literal reading, as neither score nor referer gives them away.
    """
    agents = requests.groupBy(F.lower(header("user_agent")).alias("ua")).agg(
        F.count("*").alias("requests"), F.count_if(~by_score(threshold) & ~ref_looks_proxy()).alias("lost"))
    differs = ua_looks_bot(F.col("ua")) != ua_looks_bot(F.col("ua"), "literal")
    # Behind a generator, the patterns run once per agent: a filter on them would move below the aggregate.
    return (agents.withColumn("differs", F.explode(F.array(differs)))
            .where("differs").drop("differs"))


def asset_rule_scored(requests: DataFrame, marker: str = MARKER,
                      threshold: int = SCORE_THRESHOLD) -> DataFrame:
    return requests.select("request_id", rule_scored(marker, threshold).alias("flagged"))


def asset_rule_substring(requests: DataFrame, marker: str = MARKER) -> DataFrame:
    return requests.select("request_id", rule_substring(marker).alias("flagged"))


def request_verdicts(requests: DataFrame, marker: str = MARKER,
                     threshold: int = SCORE_THRESHOLD, keep=()) -> DataFrame:
    """All verdicts per request; ``keep`` carries further request columns."""
    return requests.select(
        "request_id", *keep,
        ua_looks_bot().alias("ua_looks_bot"),
        ref_looks_proxy().alias("ref_looks_proxy"),
        by_score(threshold).alias("_by_score"),
        rule_scored(marker, threshold).alias("rule_scored"),
        rule_substring(marker).alias("rule_substring"),
    ).select(
        "request_id", *keep, "ua_looks_bot", "ref_looks_proxy",
        (F.col("_by_score") | F.col("ua_looks_bot") | F.col("ref_looks_proxy")).alias("is_known_bot"),
        "rule_scored", "rule_substring",
    )


def asset_block_daily(requests: DataFrame, marker: str = MARKER,
                      threshold: int = SCORE_THRESHOLD) -> DataFrame:
    """Per UTC day: script requests and how many each firewall rule blocks."""
    from botsift.functions.dates import utc_date

    scored = rule_scored(marker, threshold)
    substring = rule_substring(marker)
    assets = requests.filter(asset_path(marker)).select(
        utc_date(F.col("ts")).alias("day"), scored.alias("s"), substring.alias("x"))
    return assets.groupBy("day").agg(
        F.count(F.lit(1)).alias("asset_requests"),
        F.count_if("s").alias("blocked_scored"),
        F.count_if("x").alias("blocked_substring"),
        F.count_if(F.col("s") & F.col("x")).alias("blocked_both"),
        F.count_if(F.col("s") | F.col("x")).alias("blocked_any"),
    ).orderBy("day")


def strip_experiment_scripts(responses: DataFrame, requests: DataFrame, marker: str = MARKER,
                             inline: bool = True, threshold: int = SCORE_THRESHOLD) -> DataFrame:
    """Pages served to known bots, without the experiment script's elements.

    Each response is matched to its request's ``is_known_bot`` verdict by
    ``request_id``. Only HTML responses to known bots are rewritten; every
    other page is returned as it is, byte for byte. ``removed`` counts the
    removed elements.
    """
    verdicts = requests.select("request_id", is_known_bot(threshold).alias("_bot"))
    return strip_with_verdicts(responses.join(verdicts, "request_id", "left"), marker, inline)


def strip_with_verdicts(joined: DataFrame, marker: str = MARKER, inline: bool = True) -> DataFrame:
    """The rewrite of :func:`strip_experiment_scripts` on responses that carry ``_bot``."""
    from botsift.functions import html as H

    target = F.coalesce(F.col("_bot"), F.lit(False)) & F.coalesce(
        F.col("content_type"), F.lit("")).contains("text/html")
    tokens = joined.select(
        "request_id", "html", target.alias("_target"),
        F.when(target, F.regexp_extract_all(F.col("html"), F.lit(H.TOKEN), 0)).alias("_tokens"))
    marked = tokens.select(
        "request_id", "html", "_target",
        F.transform("_tokens", lambda t: F.struct(
            t.alias("t"), H.is_target(t, marker, inline).alias("hit"))).alias("_marks"))
    return marked.select(
        "request_id",
        F.when(F.col("_target"), F.array_join(
            F.transform("_marks", lambda m: F.when(m["hit"], F.lit("")).otherwise(m["t"])), ""))
        .otherwise(F.col("html")).alias("html_out"),
        F.when(F.col("_target"), F.size(F.filter("_marks", lambda m: m["hit"])))
        .otherwise(F.lit(0)).cast("int").alias("removed"),
    )


def edge_rule_backtest(requests: DataFrame, threshold: int = SCORE_THRESHOLD) -> DataFrame:
    """Cross-tabulation of the handler's known-bot verdict against the full-rule family."""
    ua = F.lower(header("user_agent"))
    ref = F.lower(header("referer"))
    labelled = requests.select(
        rules.first_match(rules.FULL_RULES, ua, ref).alias("bot_family"),
        is_known_bot(threshold).alias("is_known_bot"),
        F.coalesce(F.col("verified_bot"), F.lit(False)).alias("_verified"),
        F.coalesce(F.col("bot_score") < threshold, F.lit(False)).alias("_low"),
    )
    return labelled.groupBy("bot_family", "is_known_bot").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("_verified").alias("verified"),
        F.count_if("_low").alias("low_score"),
    )
