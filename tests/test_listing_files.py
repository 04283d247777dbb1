"""Listing whole trees, and choosing files by the dates in their keys. All files are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from botsift.operators import listing


def test_keys_with_a_date_in_range(spark):
    keys = {"a/2025/01/31/x": True, "a/2025-02-01": False, "2025-02-30_2025-01-05": True, "120250105": False, "2025_0106.parquet": True,
            "2025-13-01": False, "": False}
    found = listing.filter_keys_by_date(spark.createDataFrame([(k,) for k in keys], "key string"), "2025-01-05", "2025-01-31")
    assert {r.key for r in found.select(F.col("key")).collect()} == {k for k, hit in keys.items() if hit}
