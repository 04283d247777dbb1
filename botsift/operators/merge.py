"""Merges of raw export rows into a canonical table, by event UUID.

A raw row is new when its UUID is NULL or matches no canonical UUID; new
rows are appended and existing rows are never changed. Only corrections
replace rows: a re-exported row takes the place of all that share its UUID. A merge is a
left anti-join, so it shuffles both sides by UUID once (or broadcasts the
canonical keys when they are small) and never collects keys on the driver.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift import tables

DEFAULT_ORDER = ("process_timestamp", "export_date", "variation_id")


def new_rows(raw: DataFrame, canonical: DataFrame, key: str = "event_uuid") -> DataFrame:
    """Raw rows whose key is NULL or absent from ``canonical``; repeats all kept."""
    keys = canonical.select(key).filter(F.col(key).isNotNull())
    # Rows without a key need no join, in which they would all meet in one task.
    return raw.filter(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*raw.columns).unionByName(
        raw.filter(F.col(key).isNull()))


def first_per_key(df: DataFrame, key: str = "event_uuid", order=DEFAULT_ORDER) -> DataFrame:
    """One row per non-NULL key, the first in ``order`` (names, or columns with a direction); NULL-key rows all kept."""
    order_cols: list[Column] = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    keyed = df.filter(F.col(key).isNotNull())
    w = Window.partitionBy(key).orderBy(*order_cols)
    firsts = keyed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    return firsts.unionByName(df.filter(F.col(key).isNull()))


def merge_insert_new(canonical: DataFrame, raw: DataFrame, key: str = "event_uuid",
                     dedupe_source: bool = False, order=DEFAULT_ORDER) -> DataFrame:
    """Rows to append to ``canonical``.

    With ``dedupe_source`` one raw row is kept per new key (the first in
    ``order``); without it every raw row of a new key is inserted, as a
    plain warehouse ``MERGE ... WHEN NOT MATCHED THEN INSERT`` would.
    NULL-key rows are inserted on every run either way.
    """
    candidates = first_per_key(raw, key, order) if dedupe_source else raw
    return new_rows(candidates, canonical, key)


#: Up to so many incoming keys, a merge looks them up in the files instead of reading all stored keys.
SMALL_MERGE = 400


def write_options(key: str = "event_uuid") -> dict[str, str]:
    """Parquet options of a table that merges look up by ``key``: a Bloom filter per row group tells which hold a key."""
    return {f"parquet.bloom.filter.enabled#{key}": "true"}


@contextlib.contextmanager
def _keys_reach_the_files(spark: SparkSession):
    """Push whole lists of keys down to the Parquet reader, which otherwise gets only their smallest and largest."""
    name = "spark.sql.parquet.pushdown.inFilterThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, str(SMALL_MERGE))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored_rows_with(canonical: DataFrame, raw: DataFrame, key: str = "event_uuid") -> DataFrame:
    """``canonical``, reduced to the keys of ``raw`` if those are few, so that most files are skipped."""
    keys = [row[0] for row in raw.where(F.col(key).isNotNull()).select(key).distinct().limit(SMALL_MERGE + 1).collect()]
    return canonical if len(keys) > SMALL_MERGE else canonical.where(F.col(key).isin(keys))


def merge_into(target: str, raw: DataFrame, key: str = "event_uuid", dedupe_source: bool = False,
               order=DEFAULT_ORDER) -> DataFrame:
    """Append the new rows of ``raw`` to the canonical Parquet table at ``target``; return the rows that were added.

    Merging the same rows again adds only those without a key.
    """
    spark = raw.sparkSession
    with _keys_reach_the_files(spark):
        canonical = stored_rows_with(spark.read.parquet(target), raw, key)
        inserted = tables.materialize(merge_insert_new(canonical, raw, key, dedupe_source, order), "inserted")
    inserted.write.mode("append").options(**write_options(key)).parquet(target)
    return inserted


#: Latest export first.
LATEST = ("export_date", "process_timestamp", "event_timestamp", "variation_id")


def apply_corrections(canonical: DataFrame, reruns: DataFrame, key: str = "event_uuid", latest=LATEST) -> DataFrame:
    """``canonical`` with the latest rerun row of each key in place of all rows that have that key.

    Keys that ``canonical`` lacks are added by the same choice. Rerun rows
    without a key are all added; every other row stays, repeats included.
    Applying the same reruns again adds only the rows without a key.
    """
    order = [F.col(c).desc_nulls_last() for c in latest]
    return new_rows(canonical, reruns, key).unionByName(first_per_key(reruns, key, order))
