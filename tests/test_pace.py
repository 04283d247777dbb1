"""Visitors' pace against counting every minute of every visitor."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from botsift.jobs import traffic as jobs
from botsift.operators import traffic
from botsift.plans import pace
from conftest import data_dir


def _counted(rows):
    """``rows`` are (visitor, microseconds, user agent)."""
    hits, agents = defaultdict(set), defaultdict(set)
    for visitor, at, ua in rows:
        hits[visitor].add(at)
        agents[visitor].add(ua)
    out = {}
    for visitor, found in hits.items():
        peak = max((sum(at <= other < at + 60_000_000 for other in found), -at) for at in found)
        out[visitor] = (len(found), peak[0], -peak[1], len(agents[visitor]))
    return out


def _found(df):
    return {r.visitor_id: (r.hits, r.peak_hits, r.at, r.user_agents) for r in df.withColumn("at", F.unix_micros("peak_start")).collect()}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_pace_of_all_visitors(spark, root_name):
    sources = [spark.read.parquet(f"{data_dir(root_name)}/{name}.parquet") for name in ("decisions", "tracked_events")]
    rows = traffic.traffic_in_window(*sources).where("visitor_id is not null").withColumn("bot", traffic.full_bot_flag()).where("not bot")
    wanted = _counted(map(tuple, rows.select("visitor_id", F.unix_micros("ts"), "ua").collect()))
    assert wanted and _found(jobs.fast_visitors(spark, data_dir(root_name))) == wanted


def test_minutes_are_not_those_of_the_clock(spark):
    """Made-up hits around midnight, one of them exactly a minute after the first."""
    first = dt.datetime(2025, 1, 1, 23, 59, 30, tzinfo=dt.timezone.utc)
    seconds = [0, 10, 10, 31, 59.999999, 60, 200, 201]
    rows = [("v", first + dt.timedelta(seconds=s), "Browser", None) for s in seconds]
    df = spark.createDataFrame(rows, "visitor_id string, timestamp timestamp, user_agent string, referer string")
    at = int(first.timestamp()) * 1_000_000
    assert _found(pace.fast_visitors(df, df.limit(0))) == {"v": (7, 4, at, 1)}
