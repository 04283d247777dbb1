"""Tables that keep values in folder names, with values of changing look. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botsift.sources import sinks

EVENTS = ["view [x]", "a{b}", "c*?", "back\\slash", "50%", "123"]


def test_batches_whose_folder_values_look_different_stay_readable(spark, tmp_path):
    root, target, ledger = (f"{tmp_path}/{name}" for name in ("root", "target", "ledger"))
    for number, event in enumerate(["123", "view", "2025-01-01"]):
        spark.range(2).write.parquet(f"{root}/account_id=7/date=2025-01-0{number + 1}/event={event}")
        found = sorted((tmp_path / "root").glob("*/*/*/*.parquet"))
        manifest = spark.createDataFrame([(str(f.relative_to(root)), f.stat().st_size) for f in found], "key string, size long")
        assert "failed" not in {r.status for r in sinks.ingest_incremental(spark, manifest, ledger, target, root).collect()}
    rows = sinks.read_ingested(spark, target, ledger)
    assert sorted({(r.account_id, str(r.date), r.event) for r in rows.collect()}) == [
        (7, "2025-01-01", "123"), (7, "2025-01-02", "view"), (7, "2025-01-03", "2025-01-01")]
    assert rows.count() == 6


@pytest.mark.parametrize("days", [["2025-01-01", "2025-01-02", None], ["01", "1", "x"]])
def test_compaction_keeps_columns_in_folder_names(spark, tmp_path, days):
    source, target = f"{tmp_path}/source", f"{tmp_path}/target"
    rows = spark.createDataFrame([(i, days[i % 3]) for i in range(60)], "id long, day string")
    rows.repartition(8).write.partitionBy("day").parquet(source)
    sinks.compact_files(spark, source, target)
    read = lambda path: sorted((r.id, str(r.day)) for r in spark.read.parquet(path).collect())
    assert read(target) == read(source)
    assert len(list((tmp_path / "target").glob("*/*.parquet"))) == 3


def test_compaction_of_an_appended_table(spark, tmp_path):
    for day in ("2025-01-01", "2025-01-02"):
        sinks.load_append(spark.range(5), f"{tmp_path}/raw", day)
    sinks.compact_files(spark, f"{tmp_path}/raw", f"{tmp_path}/compact")
    assert spark.read.parquet(f"{tmp_path}/compact").agg(F.count_distinct("ingest_date")).first()[0] == 2
