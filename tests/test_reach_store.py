"""Reach in windows of days from stored summaries, against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botsift.functions import dates
from botsift.jobs import traffic as jobs
from botsift.operators import traffic
from botsift.plans import reach_store
from conftest import data_dir


def _sources(spark, root_name):
    return [spark.read.parquet(f"{data_dir(root_name)}/{name}.parquet") for name in ("decisions", "tracked_events")]


def _exact(bots, windows):
    """Rows, visitors and visitor-months by comparing every bot row with every window."""
    found = bots.join(F.broadcast(windows), bots.day.between(windows.start_day, windows.end_day))
    return {tuple(r)[:3]: tuple(r)[3:] for r in found.groupBy("start_day", "end_day", "bot_family").agg(
        F.count("*"), F.count_distinct("visitor_id"), F.count_distinct("visitor_id", "month_start")).collect()}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_windows_equal_exact_counts(spark, root_name):
    bots = traffic.keep_bots(traffic.classify_full(traffic.union_sources(*_sources(spark, root_name))), "full")
    windows = reach_store.month_end_windows(spark, "2024-12-01", "2025-11-01")
    assert windows.count() == 36
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.reach_for_any_window(spark, data_dir(root_name)).collect()}
    assert got == _exact(bots.withColumn("day", dates.utc_date(F.col("ts"))), windows)  # sketches of this size are exact


def test_late_and_repeated_rows(spark, tmp_path):
    decisions, events = _sources(spark, "odd")
    late = F.crc32(F.coalesce("visitor_id", F.lit(""))) % 3 == 0
    windows = spark.sql("select date'2024-11-15' start_day, date'2025-02-03' end_day")
    reach = lambda store: sorted(tuple(r)[2:] for r in reach_store.windows_reach(spark, store, windows).collect())
    reach_store.add_traffic(f"{tmp_path}/whole", decisions, events)
    reach_store.add_traffic(f"{tmp_path}/parts", decisions.where(~late), events)
    reach_store.add_traffic(f"{tmp_path}/parts", decisions.where(late), events.limit(0))
    assert reach(f"{tmp_path}/parts") == reach(f"{tmp_path}/whole")
    reach_store.add_traffic(f"{tmp_path}/parts", decisions, events)
    assert reach(f"{tmp_path}/parts") == [(family, 2 * rows, *others) for family, rows, *others in reach(f"{tmp_path}/whole")]
