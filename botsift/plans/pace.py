"""Visitors whose pace gives them away as bots, whatever their user agent says."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions import dates
from botsift.operators import traffic as T

SPAN = 60_000_000  # one minute in microseconds


def fast_visitors(decisions: DataFrame, events: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Per visitor of traffic that the full report doesn't count as bots: hits, and the most within any minute.

    A hit is a distinct instant, so repeated rows change nothing. ``peak_hits`` is the largest number of hits
    in a minute that begins with one of them, ``peak_start`` the first hit of the earliest such
    minute, ``user_agents`` the number of distinct normalized user agents.
    """
    rows = (T.traffic_in_window(decisions, events, start, end, cap_at_today=False)
            .where(F.col("visitor_id").isNotNull() & ~T.full_bot_flag()).select("visitor_id", "ua", F.unix_micros("ts").alias("at")))
    hits = rows.select("visitor_id", "at").distinct()
    # A hit is counted with those of its own clock minute and the next, so even the busiest visitor is spread over many tasks.
    minute = F.floor(F.col("at") / SPAN)
    near = hits.select("*", F.explode(F.array(minute, minute - 1)).alias("minute"))
    following = Window.partitionBy("visitor_id", "minute").orderBy("at").rangeBetween(0, SPAN - 1)
    peaks = (near.withColumn("n", F.count("*").over(following)).where(F.col("minute") == minute)
             .groupBy("visitor_id").agg(F.count("*").alias("hits"), F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("peak")))
    agents = rows.select("visitor_id", "ua").distinct().groupBy("visitor_id").agg(F.count("*").alias("user_agents"))
    return peaks.join(agents, "visitor_id").select(
        "visitor_id", "hits", F.col("peak.n").alias("peak_hits"), F.timestamp_micros(-F.col("peak.before")).alias("peak_start"), "user_agents")
