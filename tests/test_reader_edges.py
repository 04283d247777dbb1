"""Inputs that differ from the usual export: drifting columns, late rows, odd markup, own rules.

All rows and pages here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botsift.functions import html, regex, rules
from botsift.operators import listing, traffic
from botsift.sources import sinks
from botsift.streaming import ingest


def test_compaction_keeps_columns_that_only_some_files_have(spark, tmp_path):
    source = f"{tmp_path}/source"
    spark.range(2).coalesce(1).write.parquet(source)
    spark.range(2).withColumn("late", F.lit(1)).coalesce(1).write.mode("append").parquet(source)
    sinks.compact_files(spark, source, f"{tmp_path}/target")
    assert spark.read.parquet(f"{tmp_path}/target").agg(F.sum("late")).first()[0] == 2


def test_ingest_keeps_folder_columns_and_survives_a_damaged_page(spark, tmp_path):
    root = tmp_path / "root"
    spark.range(50_000).coalesce(1).write.parquet(f"{root}/account_id=1")
    spark.range(50_000).coalesce(1).write.parquet(f"{root}/account_id=2")
    files = sorted(root.glob("*/*.parquet"))
    data = bytearray(files[1].read_bytes())
    data[4:2000] = bytes(1996)  # the footer stays readable
    files[1].write_bytes(data)
    for crc in root.glob("*/.*.crc"):
        crc.rename(crc.with_suffix(".old"))
    manifest = spark.createDataFrame([(str(f.relative_to(root)), f.stat().st_size) for f in files], "key string, size long")
    done = {r.key: r.status for r in sinks.ingest_incremental(
        spark, manifest, f"{tmp_path}/ledger", f"{tmp_path}/target", str(root)).collect()}
    assert sorted(done.values()) == ["failed", "ok"]
    assert [r[0] for r in sinks.read_ingested(spark, f"{tmp_path}/target", f"{tmp_path}/ledger").select("account_id").distinct().collect()] == [1]


def test_streaming_load_with_new_checkpoint_and_earlier_late_row(spark, tmp_path):
    schema = "event_uuid string, process_timestamp int, export_date int, variation_id int"
    load = lambda n: ingest.stream_ingest(spark, f"{tmp_path}/in{n}", frame.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint{n}").awaitTermination()
    frame = spark.createDataFrame([("a", 5, 1, 1), ("b", 5, 1, 1)], schema)
    frame.write.parquet(f"{tmp_path}/in1")
    load(1)
    spark.createDataFrame([("a", 3, 1, 2), ("b", 9, 1, 2), ("c", 1, 1, 2), (None, 1, 1, 2)], schema).write.parquet(f"{tmp_path}/in2")
    load(2)
    rows = {(r.event_uuid, r.process_timestamp) for r in ingest.read_canonical(spark, f"{tmp_path}/out", frame.schema).collect()}
    assert rows == {("a", 3), ("b", 5), ("c", 1), (None, 1)}


@pytest.mark.parametrize("page, kept, removed", [
    ('<a title="<script src=abtest.js></script>">x</a>', '<a title="<script src=abtest.js></script>">x</a>', 0),
    ("<p>a<script data-n=it's src=abtest.js></script>b", "<p>ab", 1),
    ('<script src="x.js" title="a > b">abtest</script>', '<script src="x.js" title="a > b">abtest</script>', 0),
    ("a < b <script>AbTest()</script>", "a < b ", 1),
])
def test_scripts_in_odd_markup(spark, page, kept, removed):
    out = spark.createDataFrame([(page,)], "page string").select(*html.strip_scripts(F.col("page"), "abtest")).first()
    assert tuple(out) == (kept, removed)


def test_boundary_before_an_optional_character(spark):
    row = spark.createDataFrame([("a -y",)], "t string").select(rules.matches(F.col("t"), r"\bx?-y")).first()
    assert row[0] is False


@pytest.mark.parametrize("pattern, literals", [
    (r"\byandex(bot)?\b", ["yandex"]), (r"\b(bot|scrap(e|er))\b", None), (r"node\.js|axios", ["node.js", "axios"]),
    (r"foo|[a-z]+", None), (r"a((bcdef|x)y)?zzz", ["zzz"]), (r"colou?r", ["colo"]), (r"(?i)abc", None),
])
def test_required_literals(pattern, literals):
    got = regex.required_literals(pattern)
    assert got == (["bot", "scrap"] if "scrap" in pattern else literals)


def test_own_rules_label_traffic(spark):
    rows = spark.createDataFrame([("mytool/1", ""), ("curl/8", "")], "ua string, ref string")
    own = (rules.Rule("ua", "my-tool", "mytool"), *rules.FULL_RULES)
    assert [r.bot_family for r in traffic.classify(rows, own).collect()] == ["my-tool", "curl"]


def test_lineage_of_keys_without_date_or_event(spark):
    keys = spark.createDataFrame([("a/b.parquet",), ("v1/date=2025-01-02/event=my view/c.parquet",), ("x.txt",)], "key string")
    assert [tuple(r) for r in listing.path_lineage(keys).collect()] == [
        ("a/b.parquet", "unknown", "unknown", "unknown_unknown_b.parquet"),
        ("v1/date=2025-01-02/event=my view/c.parquet", "2025-01-02", "my_view", "2025-01-02_my_view_c.parquet")]
