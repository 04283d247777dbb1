"""Normalized traffic rows and their bot labels.

Decisions and tracked events share one normalized shape::

    source, visitor_id, ts, month_start, ua, ref

``ua`` and ``ref`` are the lower-cased user agent and referer with NULL read
as the empty string; ``month_start`` is the first day of the UTC month of
``ts``. Everything here is a narrow, map-only transformation: no operator in
this module shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions import dates, rules

TRAFFIC_COLUMNS = ("source", "visitor_id", "ts", "month_start", "ua", "ref")


def lower_or_empty(column: Column) -> Column:
    """Unicode lower-case of a header, with NULL read as ``''``."""
    return F.lower(F.coalesce(column, F.lit("")))


def filter_window(df: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END,
                  cap_at_today: bool = True, today=None, ts_col: str = "timestamp") -> DataFrame:
    """Rows whose UTC date of ``ts_col`` lies in ``[start, min(end, today)]``.

    The test is a range on the raw timestamp, so Parquet scans prune row
    groups with it. Rows with a NULL timestamp are dropped.
    """
    last = dates.effective_end(end, cap_at_today, today)
    return df.filter(dates.in_utc_days(F.col(ts_col), start, last))


def normalize_traffic(df: DataFrame, source: str, keep=(), ts_col: str = "timestamp",
                      ua_col: str = "user_agent", ref_col: str = "referer") -> DataFrame:
    """Tag ``df`` with its source and derive the normalized traffic columns.

    ``keep`` names further input columns to carry along unchanged.
    """
    ts = F.col(ts_col)
    return df.select(
        F.lit(source).alias("source"),
        F.col("visitor_id"),
        ts.alias("ts"),
        dates.month_start(dates.utc_date(ts)).alias("month_start"),
        lower_or_empty(F.col(ua_col)).alias("ua"),
        lower_or_empty(F.col(ref_col)).alias("ref"),
        *[F.col(c) for c in keep],
    )


def union_sources(decisions: DataFrame, events: DataFrame, keep=()) -> DataFrame:
    """Bag union of normalized decisions and tracked events; repeats stay."""
    return normalize_traffic(decisions, "decisions", keep).unionByName(
        normalize_traffic(events, "events", keep))


def traffic_in_window(decisions: DataFrame, events: DataFrame, start=dates.WINDOW_START,
                      end=dates.WINDOW_END, cap_at_today: bool = True, today=None,
                      keep=()) -> DataFrame:
    """Window filter on each source (pushed into each scan), then the union."""
    return union_sources(
        filter_window(decisions, start, end, cap_at_today, today),
        filter_window(events, start, end, cap_at_today, today),
        keep,
    )


def family_column(profile: str = "full", boundary: str = "word") -> Column:
    """The bot family of a normalized row under a named rule profile, or an own sequence of rules."""
    rule_set = rules.PROFILES[profile] if isinstance(profile, str) else tuple(profile)
    if boundary == "literal":
        rule_set = rules.literal_boundaries(rule_set)
    elif boundary != "word":
        raise ValueError(f"unknown boundary mode {boundary!r}")
    return rules.first_match(rule_set, F.col("ua"), F.col("ref"))


def classify(traffic: DataFrame, profile: str = "full", boundary: str = "word") -> DataFrame:
    """Add ``bot_family``: the first matching rule of the profile, else NULL.

    The label is produced by a generator over a one-element array so that a
    later filter on ``bot_family`` reads the computed value instead of
    re-evaluating every regular expression a second time.
    """
    return traffic.select("*", F.explode(F.array(family_column(profile, boundary))).alias("bot_family"))


def classify_full(traffic: DataFrame, boundary: str = "word") -> DataFrame:
    """Label rows under the 26 ordered full rules."""
    return classify(traffic, "full", boundary)


def classify_compact(traffic: DataFrame) -> DataFrame:
    """Label rows under the 18 ordered compact rules."""
    return classify(traffic, "compact")


def keep_bots(labelled: DataFrame, profile: str) -> DataFrame:
    """Rows a report counts.

    ``full`` keeps labelled rows with a non-empty user agent, so a row found
    only through its referer but without a user agent is dropped. ``compact``
    keeps labelled rows with a visitor id, empty user agents included. Own
    rules keep what ``full`` keeps.
    """
    labelled_rows = F.col("bot_family").isNotNull()
    if profile == "full" or not isinstance(profile, str):
        return labelled.filter(labelled_rows & (F.col("ua") != ""))
    if profile == "compact":
        return labelled.filter(labelled_rows & F.col("visitor_id").isNotNull())
    raise ValueError(f"unknown profile {profile!r}")


def full_bot_flag(ua: Column = None, ref: Column = None) -> Column:
    """Boolean column: the full report would count this normalized row."""
    ua = F.col("ua") if ua is None else ua
    ref = F.col("ref") if ref is None else ref
    return rules.first_match(rules.FULL_RULES, ua, ref).isNotNull() & (ua != "")


def likely_bot(ua: Column = None) -> Column:
    """Non-empty user agent naming a crawler or holding a generic bot word."""
    ua = F.col("ua") if ua is None else ua
    return (ua != "") & (rules.matches(ua, rules.FLAT_NAMED) | rules.matches(ua, rules.FLAT_GENERIC))


def filter_likely_bots(traffic: DataFrame) -> DataFrame:
    """Rows whose user agent looks like a bot; the referer is ignored."""
    return traffic.filter(likely_bot())
