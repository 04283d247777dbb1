"""Bot traffic reports over decisions and tracked events.

Each report is a lazy DataFrame built from the normalized traffic of
:mod:`botsift.operators.traffic`. The window filter sits in each source's
branch of the union, so it reaches both Parquet scans as a pushed filter;
labels are computed once per row; and every distinct count goes through
:func:`botsift.operators.reach.reach`, which never expands rows per
distinct expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions import dates, rules
from botsift.operators import reach as R
from botsift.operators import traffic as T
from botsift.plans import reach_store

REPORT_COLUMNS = (
    "bot_family", "visitor_months_impacted", "distinct_visitors_bw", "rows_flagged",
    "rows_decisions", "rows_events", "vm_decisions", "vm_events",
    "visitors_decisions", "visitors_events", "first_seen", "last_seen", "sample_uas",
)


def labelled_bots(decisions: DataFrame, events: DataFrame, profile: str = "full",
                  start=dates.WINDOW_START, end=dates.WINDOW_END, today=None,
                  boundary: str = "word", cap_at_today: bool = True) -> DataFrame:
    """The rows a family report counts, with their ``bot_family``.

    The compact profile drops rows without a visitor before labelling; the
    full profile keeps them and drops empty user agents instead.
    """
    traffic = T.traffic_in_window(decisions, events, start, end, cap_at_today, today)
    if profile == "compact":
        traffic = traffic.filter(F.col("visitor_id").isNotNull())
        labelled = T.classify_compact(traffic)
    else:
        labelled = T.classify_full(traffic, boundary)
    return T.keep_bots(labelled, profile)


def family_report_from(bots: DataFrame, weight: str | None = None) -> DataFrame:
    """The 13-column family report from labelled bot rows.

    ``weight`` supports pre-aggregated input (see :func:`bot_detail`).
    """
    stats = R.reach(bots, ["bot_family"], R.source_segments(), span=True, weight=weight)
    samples = R.sample_values(bots, "bot_family", "ua", 3, " | ", alias="sample_uas")
    report = stats.join(samples, "bot_family", "left").select(
        "bot_family",
        F.col("visitor_months").alias("visitor_months_impacted"),
        F.col("visitors").alias("distinct_visitors_bw"),
        F.col("rows").alias("rows_flagged"),
        "rows_decisions", "rows_events", "vm_decisions", "vm_events",
        "visitors_decisions", "visitors_events", "first_seen", "last_seen", "sample_uas",
    )
    return report.orderBy(F.col("visitor_months_impacted").desc(), F.col("bot_family").asc())


def bot_family_report(decisions: DataFrame, events: DataFrame, profile: str = "full",
                      start=dates.WINDOW_START, end=dates.WINDOW_END, today=None,
                      boundary: str = "word") -> DataFrame:
    """Per bot family: rows and distinct visitor-months per source.

    Ordered by visitor-months descending, then family. ``profile`` is
    ``"full"`` (26 rules, user agent required) or ``"compact"`` (18 rules,
    visitor required, referer-only matches kept).
    """
    bots = labelled_bots(decisions, events, profile, start, end, today, boundary)
    return family_report_from(bots)


def top_user_agents_from(bots: DataFrame, k: int = 50, weight: str | None = None) -> DataFrame:
    """Up to ``k`` user agents per family by visitor-months, hits, then name."""
    per_ua = R.reach(bots, ["bot_family", "ua"], span=False, weight=weight)
    ranked = R.top_per_group(
        per_ua, "bot_family",
        [F.col("visitor_months").desc(), F.col("rows").desc(), F.col("ua").asc()], k)
    return ranked.select(
        "bot_family", F.col("ua").alias("user_agent"),
        F.col("rows").alias("hits"), "visitor_months")


def top_user_agents_per_family(decisions: DataFrame, events: DataFrame, k: int = 50,
                               start=dates.WINDOW_START, end=dates.WINDOW_END, today=None,
                               boundary: str = "word") -> DataFrame:
    """Exemplar user agents per full-rule family, for writing edge rules."""
    bots = labelled_bots(decisions, events, "full", start, end, today, boundary)
    return top_user_agents_from(bots, k)


def bot_detail(bots: DataFrame) -> DataFrame:
    """Labelled bot rows collapsed to (family, ua, visitor, month, source).

    Both the family report and the exemplar list can be computed from this
    table, so a job that writes both reads and labels the raw rows once.
    """
    return bots.groupBy("bot_family", "ua", "visitor_id", "month_start", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def flat_bot_user_agents(decisions: DataFrame, events: DataFrame, limit: int = 2000,
                         start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Global top likely-bot user agents by visitor-months, then hits.

    No family labels, no referer rules and no cap at today.
    """
    traffic = T.traffic_in_window(decisions, events, start, end, cap_at_today=False)
    per_ua = R.reach(T.filter_likely_bots(traffic), ["ua"], span=True)
    return (per_ua.orderBy(F.col("visitor_months").desc(), F.col("rows").desc(), F.col("ua").asc())
            .limit(limit)
            .select(F.col("ua").alias("user_agent"), F.col("rows").alias("hits"),
                    "visitor_months", "first_seen", "last_seen"))


def distinct_reach(decisions: DataFrame, events: DataFrame, start=dates.WINDOW_START,
                   end=dates.WINDOW_END, today=None) -> DataFrame:
    """Per full-rule family, unlabelled rows included as the NULL family."""
    traffic = T.traffic_in_window(decisions, events, start, end, today=today)
    labelled = T.classify_full(traffic)
    return R.reach(labelled, ["bot_family"], span=False).select(
        "bot_family", "visitor_months", "visitors", "rows")


def source_breakdown(decisions: DataFrame, events: DataFrame, start=dates.WINDOW_START,
                     end=dates.WINDOW_END, today=None) -> DataFrame:
    """Per calendar month: rows, visitor-months and visitors for each source."""
    traffic = T.traffic_in_window(decisions, events, start, end, today=today)
    out = R.reach(traffic, ["month_start"], R.source_segments(), span=False)
    return out.select("month_start", "rows_decisions", "rows_events", "vm_decisions", "vm_events",
                      "visitors_decisions", "visitors_events").orderBy("month_start")


def sample_user_agents(decisions: DataFrame, events: DataFrame, n: int = 3) -> DataFrame:
    """Per full-rule family: the ``n`` smallest distinct user agents and their count."""
    bots = T.keep_bots(T.classify_full(T.union_sources(decisions, events)), "full")
    distinct = R.distinct_values(bots, "bot_family", "ua")
    counts = distinct.groupBy("bot_family").agg(F.count(F.lit(1)).alias("n_distinct"))
    top = R.smallest_values(distinct, "bot_family", "ua", n)
    samples = top.groupBy("bot_family").agg(
        F.array_join(F.array_sort(F.collect_list("ua")), " | ").alias("sample_uas"))
    return samples.join(counts, "bot_family").select("bot_family", "sample_uas", "n_distinct")


def visitor_inflation_summary(decisions: DataFrame, events: DataFrame, start=dates.WINDOW_START,
                              end=dates.WINDOW_END, today=None) -> DataFrame:
    """Total, bot and human visitor-months over the window, and the bot share.

    A visitor-month is a bot visitor-month when any of its rows is one the
    full report counts.
    """
    traffic = T.traffic_in_window(decisions, events, start, end, today=today)
    flagged = traffic.withColumn("is_bot", T.full_bot_flag())
    out = R.reach(flagged, [], {"bot": F.col("is_bot")}, span=False)
    return out.select(
        F.col("visitor_months").alias("total_vm"),
        F.col("vm_bot").alias("bot_vm"),
        (F.col("visitor_months") - F.col("vm_bot")).alias("human_vm"),
        F.when(F.col("visitor_months") > 0, F.col("vm_bot") / F.col("visitor_months")).alias("bot_share"),
        F.col("rows").alias("rows_total"),
        F.col("rows_bot").alias("rows_bot"),
    )


def bot_share_by_month(decisions: DataFrame, events: DataFrame, start=dates.WINDOW_START,
                       end=dates.WINDOW_END, today=None) -> DataFrame:
    """Per month and family: the family's visitors against all visitors of the month."""
    traffic = T.traffic_in_window(decisions, events, start, end, today=today)
    totals = traffic.select("month_start", "visitor_id").distinct().groupBy("month_start").agg(
        F.count("visitor_id").alias("total_vm"))
    bots = T.keep_bots(T.classify_full(traffic), "full")
    per_family = bots.groupBy("month_start", "bot_family", "visitor_id").agg(
        F.count(F.lit(1)).alias("n")).groupBy("month_start", "bot_family").agg(
        F.count("visitor_id").alias("family_vm"), F.sum("n").cast("bigint").alias("family_rows"))
    return per_family.join(totals, "month_start").select(
        "month_start", "bot_family", "family_vm", "family_rows", "total_vm",
        F.try_divide("family_vm", "total_vm").alias("share"),
    ).orderBy("month_start", "bot_family")


def experiment_bot_exposure(decisions: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END,
                            today=None) -> DataFrame:
    """Per experiment key: decision rows and visitor-months, all and from bots."""
    rows = T.filter_window(decisions, start, end, today=today)
    traffic = T.normalize_traffic(rows, "decisions", keep=["experiment_key"])
    flagged = traffic.withColumn("is_bot", T.full_bot_flag())
    out = R.reach(flagged, ["experiment_key"], {"bot": F.col("is_bot")}, span=False)
    return out.select(
        "experiment_key", "rows", F.col("rows_bot").alias("bot_rows"),
        F.col("visitor_months").alias("vm"), F.col("vm_bot").alias("bot_vm"),
        F.when(F.col("visitor_months") > 0, F.col("vm_bot") / F.col("visitor_months")).alias("bot_vm_share"),
    )


def bot_free_decisions(decisions: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END,
                       today=None) -> DataFrame:
    """Decision rows of the window that the full report would not count as bots.

    All input columns are kept, plus ``event_date`` (UTC date of the row's
    timestamp) for partitioning the written table.
    """
    rows = T.filter_window(decisions, start, end, today=today)
    ua = T.lower_or_empty(F.col("user_agent"))
    ref = T.lower_or_empty(F.col("referer"))
    is_bot = T.full_bot_flag(ua, ref)
    return rows.filter(~is_bot).withColumn("event_date", dates.utc_date(F.col("timestamp")))


def write_bot_free_decisions(decisions: DataFrame, target: str, **window) -> int:
    """Write :func:`bot_free_decisions` partitioned by event date; return its row count."""
    out = bot_free_decisions(decisions, **window)
    out.repartition("event_date").write.mode("errorifexists").partitionBy("event_date").parquet(target)
    return out.sparkSession.read.parquet(target).count()


def profile_disagreement(decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct user agents that the full, compact and flat profiles label differently.

    Labels come from the user agent alone, with an empty referer.
    """
    traffic = T.union_sources(decisions, events)
    per_ua = traffic.groupBy("ua").agg(F.count(F.lit(1)).alias("rows"))
    empty = F.lit("")
    ua = F.col("ua")
    # Behind a generator, the filter below can't move the labelling onto the rows before they are aggregated.
    labels = F.struct(
        rules.first_match(rules.FULL_RULES, ua, empty).alias("full_family"),
        rules.first_match(rules.COMPACT_RULES, ua, empty).alias("compact_family"),
        T.likely_bot(ua).alias("flat"),
    )
    labelled = per_ua.select("ua", "rows", F.explode(F.array(labels)).alias("labels")).select("ua", "rows", "labels.*")
    differ = (~F.col("full_family").eqNullSafe(F.col("compact_family"))) | (
        F.col("flat") != F.col("full_family").isNotNull())
    return labelled.filter(differ).select("ua", "rows", "full_family", "compact_family", "flat")


def approx_family_reach(decisions: DataFrame, events: DataFrame,
                        start=dates.WINDOW_START, end=dates.WINDOW_END, today=None) -> DataFrame:
    """Estimated visitor-months and visitors per full-rule family.

    One pass builds a mergeable sketch per family and month (see
    :mod:`botsift.plans.reach_store`), so no visitor ids are shuffled. Families of up
    to 16,384 visitors are counted exactly; larger ones are off by 0.8 % on average.
    """
    bots = labelled_bots(decisions, events, "full", start, end, today)
    return reach_store.estimate(reach_store.summarize(bots), ["bot_family"]).select(
        "bot_family", "rows_flagged", "est_visitor_months", "est_visitors")


def approx_monthly_reach(decisions: DataFrame, events: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Estimated distinct visitors per month and source over all traffic."""
    traffic = T.union_sources(decisions, events)
    return traffic.groupBy("month_start", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("visitor_id", rsd).cast("double").alias("est_visitors"),
    )
