"""Loads that append: what they add, what a rerun adds, and what they leave alone. All rows are made up for the tests."""

from __future__ import annotations

import os
import threading

from pyspark.sql import functions as F

from botsift.operators import merge
from botsift.sources import  sinks
from botsift.streaming import ingest

COLUMNS = "event_uuid string, process_timestamp long, export_date string, variation_id long"


def test_a_second_merge_adds_only_rows_without_uuid(spark, tmp_path):
    target = f"{tmp_path}/canonical"
    spark.createDataFrame([("a", 1, "d", 1)], COLUMNS).write.parquet(target)
    raw = spark.createDataFrame([("a", 2, "d", 2), ("b", 2, "d", 3), ("b", 1, "d", 4), (None, 1, "d", 5)], COLUMNS)
    assert sorted(r.variation_id for r in merge.merge_into(target, raw, dedupe_source=True).collect()) == [4, 5]
    assert [r.variation_id for r in merge.merge_into(target, raw, dedupe_source=True).collect()] == [5]
    assert sorted(r.variation_id for r in spark.read.parquet(target).collect()) == [1, 4, 5, 5]


def test_ingest_resumes_after_a_stop_and_runs_dry(spark, tmp_path, monkeypatch):
    root, target, ledger = (f"{tmp_path}/{name}" for name in ("root", "target", "ledger"))
    spark.range(6).withColumn("day", F.col("id")).repartition("day").write.partitionBy("day").parquet(root)
    found = sorted((tmp_path / "root").glob("*/*.parquet"))
    manifest = spark.createDataFrame([(str(f.relative_to(root)), f.stat().st_size) for f in found], "key string, size long")

    def run(**options):
        return {r.status for r in sinks.ingest_incremental(spark, manifest, ledger, target, root, 2, **options).collect()}

    assert run(dry_run=True) == {"ok"} and not (tmp_path / "target").exists()
    append, calls = sinks._append_ledger, []

    def stop_at_the_third(*args):
        calls.append(args)
        if len(calls) == 3:  # the unreadable files and one batch are recorded, the second batch is only written
            raise KeyboardInterrupt
        append(*args)

    monkeypatch.setattr(sinks, "_append_ledger", stop_at_the_third)
    try:
        run()
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(sinks, "_append_ledger", append)
    assert run() == {"ok", "skipped"} and run() == {"skipped"}
    assert sorted(r.id for r in sinks.read_ingested(spark, target, ledger).collect()) == list(range(6))


def test_corrections_replace_rows_and_apply_once(spark):
    columns = "event_uuid string, export_date string, process_timestamp long, event_timestamp long, variation_id long"
    canonical = spark.createDataFrame([("a", "1", 1, 1, 1), ("a", "1", 1, 1, 1), ("b", "1", 1, 1, 2), ("b", "1", 1, 1, 2), (None, "1", 1, 1, 3)], columns)
    reruns = spark.createDataFrame([("a", "2", 9, 1, 4), ("a", "3", 1, 1, 5), ("c", "2", 1, 1, 6), ("c", "2", 1, 1, 7), (None, "2", 1, 1, 8)], columns)
    once = merge.apply_corrections(canonical, reruns)
    assert sorted(r.variation_id for r in once.collect()) == [2, 2, 3, 5, 7, 8]
    assert sorted(r.variation_id for r in merge.apply_corrections(once, reruns).collect()) == [2, 2, 3, 5, 7, 8, 8]


def _rows_scanned(df) -> int:
    """Rows that the scans of a query gave, without the row groups they skipped."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_small_merge_skips_files_without_its_keys(spark, tmp_path):
    target = f"{tmp_path}/canonical"
    rows = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("event_uuid"), F.lit(1).alias("process_timestamp"),
                                      F.lit("d").alias("export_date"), F.lit(1).alias("variation_id"))
    rows.repartition(20).write.options(**merge.write_options()).parquet(target)
    known = [r.event_uuid for r in rows.limit(2).collect()]
    raw = spark.createDataFrame([(u, 2, "d", 2) for u in [*known, "new", None]], rows.schema)
    with merge._keys_reach_the_files(spark):
        found = merge.stored_rows_with(spark.read.parquet(target), raw)
        assert 2 <= _rows_scanned(found.select("event_uuid")) <= 3 * 2000
    assert sorted(str(r.event_uuid) for r in merge.merge_into(target, raw).collect()) == ["None", "new"]
    assert merge.merge_into(target, rows).count() == 0  # many keys are compared by a join


def test_a_streamed_batch_reads_only_its_buckets(spark, tmp_path):
    columns = COLUMNS.replace("export_date string", "export_date long")
    rows = spark.range(300).selectExpr("string(id) event_uuid", "id process_timestamp", "id export_date", "id variation_id")
    ingest.merge_batch(rows.union(spark.createDataFrame([(None, 1, 1, 1)], columns)), 0, str(tmp_path))
    batch = spark.createDataFrame([("7", 9, 9, 9), ("7", 1, 1, 1), (None, 2, 2, 2)], columns)
    stored = ingest.stored_keys(batch, str(tmp_path))
    assert "bucket" in stored._jdf.queryExecution().executedPlan().toString().split("PartitionFilters:")[1].split("]")[0]
    assert 1 <= _rows_scanned(stored) < 40
    ingest.merge_batch(batch, 1, str(tmp_path))
    table = ingest.read_canonical(spark, str(tmp_path), batch.schema)
    assert table.count() == 302 and table.where("event_uuid = '7'").first().process_timestamp == 1
