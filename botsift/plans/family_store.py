"""A stored bot family report that is brought up to date load by load.

The store remembers which visitors each family had in which month and source, and
per load what it added to every number of the report. A load is compared only with
the stored months of its own visitors, never with earlier traffic, and the report is
the sum of what the loads added.

Layout: ``loads/<attempt>/visits`` (visitor-months that were new), ``.../families``
(additions per family), ``.../report`` (the report after the load), and ``applied``,
one row per finished load. That row is written last and makes the load count, so a
load that stopped half-way is simply run again. One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift import tables
from botsift.functions import dates
from botsift.plans import reports
from botsift.operators import reach as R
from botsift.sources import files

APPLIED = "load string, folder string, applied_at timestamp"
VISITS = "bot_family string, visitor_id string, month_start date, decisions boolean, events boolean"
_COUNTS = ("visitor_months", "visitors", "vm_decisions", "vm_events", "visitors_decisions", "visitors_events")
_FAMILIES = ("bot_family string, rows_decisions long, rows_events long, first_seen timestamp, last_seen timestamp, "
             + ", ".join(f"{c} long" for c in _COUNTS) + ", agents array<string>")


def applied_loads(spark: SparkSession, store: str) -> DataFrame:
    """Finished loads with their folders, in no order."""
    path = f"{store.rstrip('/')}/applied"
    return spark.read.schema(APPLIED).parquet(path) if files.exists(spark, path) else spark.createDataFrame([], APPLIED)


def _stored(spark: SparkSession, store: str, folders: list[str], part: str, schema: str) -> DataFrame:
    paths = [f"{store.rstrip('/')}/loads/{folder}/{part}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _visits(detail: DataFrame, stored: DataFrame) -> DataFrame:
    """Months of the load's visitors: per source, whether it was known (``had_<source>``) and whether the load has it (``has_<source>``)."""
    keys = ["bot_family", "visitor_id", "month_start"]
    known = detail.where("visitor_id is not null")
    seen = lambda source: F.bool_or(F.col("source") == source)
    arriving = known.groupBy(*keys).agg(*(seen(s).alias(f"has_{s}") for s in R.SOURCES))
    visitors = known.select("bot_family", "visitor_id").distinct()
    before = stored.join(visitors, ["bot_family", "visitor_id"], "left_semi").select(
        *keys, *(F.col(s).alias(f"had_{s}") for s in R.SOURCES))
    flag = lambda name: F.coalesce(F.bool_or(name), F.lit(False)).alias(name)
    return (arriving.unionByName(before, allowMissingColumns=True).groupBy(*keys)
            .agg(*(flag(f"{had}_{s}") for had in ("had", "has") for s in R.SOURCES)))


def _additions(detail: DataFrame, visits: DataFrame) -> DataFrame:
    """What the load adds to each number of the report, per family."""
    had_any, has_any = F.col("had_decisions") | F.col("had_events"), F.col("has_decisions") | F.col("has_events")
    months = lambda had, has, name: F.count_if(has & ~had).alias(name)
    # Whether a visitor is new is decided over all of its months.
    per_visitor = visits.groupBy("bot_family", "visitor_id").agg(
        months(had_any, has_any, "visitor_months"),
        *(months(F.col(f"had_{s}"), F.col(f"has_{s}"), f"vm_{s}") for s in R.SOURCES),
        *(F.bool_or(f"{had}_{s}").alias(f"{had}_{s}") for had in ("had", "has") for s in R.SOURCES))
    counts = per_visitor.groupBy("bot_family").agg(
        *(F.sum(c).alias(c) for c in ("visitor_months", "vm_decisions", "vm_events")), months(had_any, has_any, "visitors"),
        *(months(F.col(f"had_{s}"), F.col(f"has_{s}"), f"visitors_{s}") for s in R.SOURCES))
    rows = detail.groupBy("bot_family").agg(
        *(F.sum(F.when(F.col("source") == s, F.col("n")).otherwise(0)).alias(f"rows_{s}") for s in R.SOURCES),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    smallest = R.smallest_values(R.distinct_values(detail, "bot_family", "ua"), "bot_family", "ua")
    agents = smallest.groupBy("bot_family").agg(F.collect_list("ua").alias("agents"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rows.join(counts, "bot_family", "left").join(agents, "bot_family").select(
        "bot_family", "rows_decisions", "rows_events", "first_seen", "last_seen", *map(zero, _COUNTS), "agents")


def _report(additions: DataFrame) -> DataFrame:
    """The family report from the additions of all loads: a few rows per load and family."""
    total = lambda name: F.sum(name).cast("long")
    first_agents: Column = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("agents")))), 1, 3)
    return additions.groupBy("bot_family").agg(
        total("visitor_months").alias("visitor_months_impacted"), total("visitors").alias("distinct_visitors_bw"),
        (total("rows_decisions") + total("rows_events")).alias("rows_flagged"),
        *(total(c).alias(c) for c in ("rows_decisions", "rows_events", "vm_decisions", "vm_events", "visitors_decisions", "visitors_events")),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.array_join(first_agents, " | ").alias("sample_uas"))


def apply_load(spark: SparkSession, store: str, load: str, decisions: DataFrame, events: DataFrame,
               start=dates.WINDOW_START, end=dates.WINDOW_END) -> bool:
    """Add the rows of one load to the store; False if a load of that name has been applied before.

    The report afterwards equals :func:`reports.bot_family_report` over the rows of all
    loads, in whatever order and grouping they came. Repeated rows count as rows again.
    The window is not cut at today, as a later load would not bring the cut rows again.
    """
    done = applied_loads(spark, store).collect()
    if load in {row["load"] for row in done}:
        return False
    folders, folder = [row["folder"] for row in done], uuid.uuid4().hex
    target = f"{store.rstrip('/')}/loads/{folder}"

    bots = reports.labelled_bots(decisions, events, "full", start, end, cap_at_today=False)
    detail = tables.materialize(reports.bot_detail(bots), "load-detail")
    visits = tables.materialize(_visits(detail, _stored(spark, store, folders, "visits", VISITS)), "load-visits")
    added = [F.col(f"has_{s}") & ~F.col(f"had_{s}") for s in R.SOURCES]
    (visits.where(added[0] | added[1])
     .select("bot_family", "visitor_id", "month_start", *(a.alias(s) for a, s in zip(added, R.SOURCES)))
     .write.parquet(f"{target}/visits"))
    _additions(detail, visits).coalesce(1).write.parquet(f"{target}/families")
    _report(_stored(spark, store, [*folders, folder], "families", _FAMILIES)).coalesce(1).write.parquet(f"{target}/report")
    (spark.createDataFrame([(load, folder)], "load string, folder string").withColumn("applied_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/applied"))
    return True


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """The report after the latest load, in the order and with the columns of :func:`reports.bot_family_report`."""
    latest = applied_loads(spark, store).orderBy(F.desc("applied_at")).first()
    if latest is None:
        raise FileNotFoundError(f"no load has been applied to {store}")
    report = spark.read.parquet(f"{store.rstrip('/')}/loads/{latest['folder']}/report")
    return report.select(*reports.REPORT_COLUMNS).orderBy(F.desc("visitor_months_impacted"), "bot_family")


def apply_export_months(spark: SparkSession, store: str, decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Apply each calendar month of ``export_date`` that the store lacks, in order, and return the report."""
    month = lambda df: df.select(F.trunc("export_date", "month").alias("month"))
    waiting = month(decisions).union(month(events)).distinct().orderBy("month").collect()
    done = {row["load"] for row in applied_loads(spark, store).collect()}
    for first in (row["month"] for row in waiting):
        if str(first) not in done:
            days = (F.col("export_date") >= F.lit(first)) & (F.col("export_date") < F.add_months(F.lit(first), 1))
            apply_load(spark, store, str(first), decisions.where(days), events.where(days))
    return read_report(spark, store)
