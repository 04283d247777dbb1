"""Completeness and consistency checks of stored export rows.

Event dates are UTC calendar dates of ``event_timestamp`` (epoch
microseconds). Calendars are generated per account with ``sequence`` over
the requested range, so they never need a join against a date table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions import dates


def with_event_date(df: DataFrame, micros_col: str = "event_timestamp") -> DataFrame:
    return df.withColumn("event_date", dates.utc_date_from_micros(F.col(micros_col)))


def derive_event_date(df: DataFrame, micros_col: str = "event_timestamp") -> DataFrame:
    return df.select("event_uuid", micros_col, dates.utc_date_from_micros(F.col(micros_col)).alias("event_date"))


def daily_counts(df: DataFrame) -> DataFrame:
    """Rows per UTC event day, in date order."""
    return with_event_date(df).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows")).orderBy("event_date")


def experiment_coverage(df: DataFrame) -> DataFrame:
    """Rows per experiment key (NULL is a group), largest first."""
    return df.groupBy("experiment_key").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("rows").desc())


def _calendar(keys: DataFrame, start, end) -> DataFrame:
    start, end = dates.check_range(start, end)
    return keys.withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end))))


def reconcile_daily_counts(stored: DataFrame, expected: DataFrame, start=dates.WINDOW_START,
                           end=dates.WINDOW_END) -> DataFrame:
    """Distinct stored UUIDs per account, type and day against reported counts.

    ``stored`` has ``account_id``, ``export_type``, ``event_uuid`` and
    ``event_timestamp``; ``expected`` has ``account_id``, ``export_type``,
    ``event_date`` and ``reported_rows``.
    """
    start, end = dates.check_range(start, end)
    keys = ["account_id", "export_type", "event_date"]
    actual = (with_event_date(stored)
              .filter(dates.micros_in_utc_days(F.col("event_timestamp"), start, end) & F.col("event_uuid").isNotNull())
              .select(*keys, "event_uuid").distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("actual_rows")))
    reported = (expected.filter(F.col("event_date").between(F.lit(start), F.lit(end)))
                .select(*keys, F.col("reported_rows").alias("expected_rows")))
    joined = actual.join(reported, keys, "full_outer")
    a, e = F.col("actual_rows"), F.col("expected_rows")
    return joined.select(
        *keys, a.cast("bigint").alias("actual_rows"), e.cast("bigint").alias("expected_rows"),
        (a - e).cast("bigint").alias("diff"),
        F.when(a.isNull(), "missing_actual").when(e.isNull(), "missing_expected")
        .when(a == e, "match").otherwise("mismatch").alias("status"),
    )


def missing_dates(df: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END,
                  key: str = "account_id") -> DataFrame:
    """Days of the range on which an account has no rows."""
    start, end = dates.check_range(start, end)
    present = (with_event_date(df)
               .filter(dates.micros_in_utc_days(F.col("event_timestamp"), start, end))
               .select(key, F.col("event_date").alias("day")).distinct())
    calendar = _calendar(df.select(key).distinct(), start, end)
    return calendar.join(present, [key, "day"], "left_anti").select(key, F.col("day").alias("missing_day"))


def coverage_range_check(sources: dict[str, DataFrame], start=dates.WINDOW_START,
                         end=dates.WINDOW_END) -> DataFrame:
    """Per account and source: first and last day, and days covered in the range."""
    start, end = dates.check_range(start, end)
    total = dates.day_count(start, end)
    parts = [with_event_date(df).select("account_id", F.lit(name).alias("source"), "event_date")
             for name, df in sources.items()]
    days = parts[0]
    for p in parts[1:]:
        days = days.unionByName(p)
    per_day = days.distinct()
    in_range = F.col("event_date").between(F.lit(start), F.lit(end))
    out = per_day.groupBy("account_id", "source").agg(
        F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"),
        F.count_if(in_range).alias("days_covered"))
    return out.select(
        "account_id", "source", "first_day", "last_day", "days_covered",
        (F.lit(total) - F.col("days_covered")).cast("bigint").alias("days_missing"),
        (F.col("days_covered") == total).alias("complete"))


def duplicate_uuid_audit(df: DataFrame) -> DataFrame:
    """Every non-NULL UUID held by more than one row, with its distinct versions.

    Rows are compared on every column (lists included). The first aggregate
    collapses exact repeats map-side, so only distinct versions travel.
    """
    keyed = df.filter(F.col("event_uuid").isNotNull())
    versions = keyed.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("event_uuid").agg(
        F.sum("_n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("versions"),
        F.min("export_date").alias("first_export_date"),
        F.max("export_date").alias("last_export_date"),
        F.array_sort(F.collect_set("export_type")).alias("export_types"),
    ).filter(F.col("occurrences") > 1)
