"""Daily summaries of bot traffic that answer how many visitors a family had in any range of days.

A summary holds, per UTC day and bot family, the number of rows and a theta sketch of
the visitors. Sketches of different days merge without counting a visitor twice. They
are exact up to 2^14 visitors, and beyond that off by 0.8 % on average. Late rows are
summarised like any others and simply add a summary to their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions import dates
from botsift.operators import traffic as T

#: Logarithm of the number of visitors up to which a sketch is exact; one takes 128 KB at most.
SKETCH_SIZE = 14


def summarize(bots: DataFrame, keys=("bot_family",)) -> DataFrame:
    """Rows and visitors of labelled traffic per ``keys`` and month: ``rows_flagged`` and ``visitors``, a sketch."""
    visitor = F.concat(F.lit("v"), "visitor_id")  # a sketch ignores empty text
    return bots.groupBy(*keys, "month_start").agg(
        F.count("*").alias("rows_flagged"), F.theta_sketch_agg(visitor, SKETCH_SIZE).alias("visitors"))


def estimate(summaries: DataFrame, keys) -> DataFrame:
    """Per ``keys``: ``rows_flagged``, ``est_visitors`` and ``est_visitor_months`` from summaries that hold these keys and ``month_start``."""
    union = F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors")
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")
    months = summaries.groupBy(*keys, "month_start").agg(F.sum("rows_flagged").alias("rows_flagged"), union)
    return (months.withColumn("months", count("visitors")).groupBy(*keys)
            .agg(F.sum("rows_flagged").alias("rows_flagged"), union, F.sum("months").alias("est_visitor_months"))
            .select(*keys, "rows_flagged", count("visitors").alias("est_visitors"), "est_visitor_months"))


def add_traffic(store: str, decisions: DataFrame, events: DataFrame) -> None:
    """Summarise new traffic, of whatever days, and add it to the store. Adding the same rows again changes only row counts."""
    bots = T.keep_bots(T.classify_full(T.union_sources(decisions, events)), "full")
    days = summarize(bots.where("ts is not null").withColumn("day", dates.utc_date(F.col("ts"))), ["day", "bot_family"])
    days.coalesce(8).write.mode("append").parquet(store)


def windows_reach(spark: SparkSession, store: str, windows: DataFrame) -> DataFrame:
    """Reach per family in each window ``start_day`` to ``end_day``, both included, from the summaries alone.

    Windows in which a family has no traffic have no row for it.
    """
    days = windows.select("start_day", "end_day", F.explode(F.sequence("start_day", "end_day")).alias("day"))
    return estimate(spark.read.parquet(store).join(days, "day"), ["start_day", "end_day", "bot_family"])


def month_end_windows(spark: SparkSession, first: str, last: str, lengths=(7, 28, 91)) -> DataFrame:
    """Windows of the given numbers of days that end on the last day of each month from ``first`` to ``last``."""
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    ends = spark.range(1).select(F.explode(months).alias("month")).select(F.last_day("month").alias("end_day"))
    return ends.select(F.explode(F.array(*map(F.lit, lengths))).alias("days"), "end_day").select(
        F.date_sub("end_day", F.col("days") - 1).alias("start_day"), "end_day")
