"""Quality and completeness jobs over a dataset folder.

Inputs are ``decisions``, ``tracked_events``, the vendor's ``reported_counts``
and the lines of its JSON export, ``export_lines``; the range is the default
analysis window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift import tables
from botsift.functions import dates
from botsift.operators import json_profile, merge, quality as Q
from botsift.sources import sinks


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "decisions")


def derive_event_date(spark: SparkSession, root: str) -> DataFrame:
    return Q.derive_event_date(_decisions(spark, root))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.daily_counts(_decisions(spark, root))


def experiment_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Q.experiment_coverage(_decisions(spark, root))


def reconcile_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    stored = _decisions(spark, root).select(
        "account_id", F.lit("decisions").alias("export_type"), "event_uuid", "event_timestamp"
    ).unionByName(tables.load(spark, root, "tracked_events").select(
        "account_id", F.lit("events").alias("export_type"), "event_uuid", "event_timestamp"))
    return Q.reconcile_daily_counts(stored, tables.load(spark, root, "reported_counts"))


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    return Q.missing_dates(_decisions(spark, root))


def coverage_range_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.coverage_range_check({
        "decisions": _decisions(spark, root),
        "events": tables.load(spark, root, "tracked_events"),
    })


def duplicate_uuid_audit(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_uuid_audit(_decisions(spark, root))


def apply_rerun_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Replace decisions by their latest re-exported version; write the table by event date and return it."""
    rows = _decisions(spark, root).withColumn("event_date", dates.utc_date_from_micros(F.col("event_timestamp")))
    of_type = lambda name: rows.where(F.col("export_type") == name)
    target = tables.new_folder(spark, "corrected-decisions")
    sinks.write_clustered(merge.apply_corrections(of_type("decisions"), of_type("decisions-rerun")), target)
    return spark.read.parquet(target).select(
        "event_uuid", "event_date", "export_type", "export_date", "process_timestamp", "variation_id")


def jsonl_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which fields the JSON-lines export has, and of which types, before a schema is settled."""
    return json_profile.schema_profile(tables.load(spark, root, "export_lines"))
