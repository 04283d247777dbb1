"""Moving and storing rows: large groups in blocks, joins that leave most rows where they are, tables that change in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from botsift import tables


def pair_blocks(df: DataFrame, keys: list[str], row_id: str, limit: int) -> DataFrame:
    """Copy rows so that any two of a group meet in one of its blocks.

    A group of up to ``limit`` rows stays as it is. A larger one is dealt into
    parts of about that size, and each pair of parts becomes a block. Adds ``parts``
    (1 for a group that stays whole), ``part``, and ``low`` and ``high``, the
    parts that meet in the block.
    """
    parts = F.ceil(F.count("*") / limit).cast("int").alias("parts")
    large = tables.materialize(df.groupBy(*keys).agg(parts).where("parts > 1"), "parts")
    return (df.join(large, keys, "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64(row_id), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("other"))


def _maybe_listed(df: DataFrame, ids: DataFrame, key: str, bits: int) -> DataFrame:
    """Add ``maybe``: false for rows whose ``key`` is surely not in ``ids``.

    A bitmap of the listed keys' hashes, ``bits`` bits in all (4 MB), goes to
    every task. It never grows; the more keys are listed, the more rows are unsure.
    """
    place = lambda: F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(place()).alias("map_no")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place())).alias("map"))
    position = F.bitmap_bit_position(place())
    byte = F.conv(F.hex(F.substr("map", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.withColumn("map_no", F.bitmap_bucket_number(place())).join(F.broadcast(maps), "map_no", "left")
            .withColumn("maybe", F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))).drop("map_no", "map"))


def keep_listed(df: DataFrame, ids: DataFrame, key: str, bits: int = 2**25) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``, without shuffling most of the others."""
    return _maybe_listed(df, ids, key, bits).where("maybe").drop("maybe").join(ids, key, "left_semi")


def drop_listed(df: DataFrame, ids: DataFrame, key: str, bits: int = 2**25) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``ids``; most of them aren't shuffled."""
    marked = _maybe_listed(df, ids, key, bits)
    return marked.where("not maybe").drop("maybe").union(marked.where("maybe").drop("maybe").join(ids, key, "left_anti").select(*df.columns))


class Rounds:
    """A table that is written anew in every round, of which only the latest version stays on disk."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label, self._latest = spark, label, None

    def store(self, df: DataFrame) -> DataFrame:
        """Write the next version and read it back; the version before it, written here too, is removed."""
        before, self._latest = self._latest, tables.new_folder(self._spark, self._label)
        df.write.parquet(self._latest)
        if before:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.parquet(self._latest)
