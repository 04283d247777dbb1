"""The warehouse load of export files: stage, merge, lay out, validate.

``load_files_to_canonical`` is the batch job behind the daily load:

1. append the raw export rows to a staging table partitioned by ingestion
   day (a plain append; reruns are visible there, not in the canonical table),
2. find the rows that the canonical table lacks, by ``event_uuid``,
3. append them to it, partitioned by event date and clustered by experiment
   key; rows already stored are neither changed nor rewritten,
4. store three checks of the table: daily counts against the vendor's reported
   counts, days of the range without rows, and rows per experiment key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift import tables
from botsift.functions import dates
from botsift.operators import merge, quality
from botsift.sources import files, jsonl, sinks


@dataclass
class CanonicalLoad:
    table: DataFrame
    inserted: int
    reconciliation: DataFrame
    missing_days: DataFrame
    coverage: DataFrame


def store(rows: DataFrame, target: str) -> int:
    """Append decision rows to a canonical table in its layout, or start one; return its row count."""
    return sinks.write_clustered(quality.with_event_date(rows), target, "event_date", ("experiment_key",),
                                 tiebreak="event_uuid", mode="append")


def load_files_to_canonical(spark: SparkSession, raw_root: str, canonical: str, work: str,
                            reported: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END,
                            ingest_date=None) -> CanonicalLoad:
    """Load the Parquet files under ``raw_root`` into the table at ``canonical`` (see :func:`store`).

    ``work`` is a folder that receives the staging table ``staging`` and one new
    folder of checks per load, ``checks-<id>``.
    """
    raw = spark.read.option("mergeSchema", "true").parquet(raw_root)
    sinks.load_append(raw, f"{work}/staging", ingest_date)
    stored = spark.read.parquet(canonical)
    columns = [c for c in stored.columns if c != "event_date"]
    inserted = tables.materialize(merge.merge_insert_new(stored.select(*columns), raw.select(*columns)), "inserted")
    store(inserted, canonical)

    table = spark.read.parquet(canonical)
    decisions = table.select("account_id", F.lit("decisions").alias("export_type"), "event_uuid", "event_timestamp")
    checks = {
        "reconciliation": quality.reconcile_daily_counts(
            decisions, reported.filter(F.col("export_type") == "decisions"), start, end),
        "missing_days": quality.missing_dates(table, start, end),
        "coverage": quality.experiment_coverage(table),
    }
    folder = f"{work}/checks-{uuid.uuid4().hex}"
    for name, check in checks.items():
        check.write.parquet(f"{folder}/{name}")
    return CanonicalLoad(table, inserted.count(), **{name: spark.read.parquet(f"{folder}/{name}") for name in checks})


def load_jsonl_to_canonical(spark: SparkSession, path: str, canonical: str, quarantine: str,
                            schema: T.StructType = jsonl.DECISIONS_WITH_ATTRIBUTES) -> int:
    """Merge a JSON-lines export into a decision table partitioned by event date; return the number of rows added.

    ``schema`` needs ``event_uuid`` and ``timestamp`` (epoch microseconds) and may have nested
    fields. Of the lines that share a UUID, the first by file and place is stored, unless the
    table has that UUID; lines without one are always added. Lines that don't fit the schema
    go to ``quarantine``. The first load starts the table.
    """
    parsed = jsonl.parse_lines(jsonl.read_lines(spark, path), schema)
    jsonl.write_quarantine(parsed, quarantine)
    rows = parsed.where("valid").select("source_file", "position", "record.*")
    order = [F.regexp_replace("source_file", r"\.gz$", ""), F.col("position")]
    firsts = merge.first_per_key(rows, "event_uuid", order).drop("source_file", "position")
    dated = firsts.withColumn("event_date", dates.utc_date_from_micros(F.col("timestamp")))
    stored = files.glob(spark, f"{canonical.rstrip('/')}/_SUCCESS")
    new = merge.new_rows(dated, spark.read.parquet(canonical)) if stored else dated
    new = tables.materialize(new, "inserted")
    (new.repartitionByRange("event_date", "event_uuid").write.mode("append").options(**merge.write_options())
     .partitionBy("event_date").parquet(canonical))
    return new.count()
