"""Checkpointed streaming load of export files into the canonical table.

New files are picked up by the file source (a bounded number per trigger);
each micro-batch keeps one row per UUID (the earliest by the given order)
and appends it unless the table already holds that UUID with an earlier or
equal row. Readers take the first row per UUID, so files may arrive late.

Exactly-once without deleting anything: each micro-batch writes to its own
folder ``epoch=<id>-<query>-<attempt>``, and Spark's job commit writes ``_SUCCESS``
last. Readers take only folders with ``_SUCCESS``, and a replayed epoch
(after a stop between the write and the checkpoint commit) is skipped when
a committed folder for it already exists. The query's id belongs to its
checkpoint, so a load with a new checkpoint never takes an older load's
batches for its own.

Each folder is divided into buckets by a hash of the UUID. A micro-batch reads the
stored keys of its own buckets only, and never the rows without a UUID.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from botsift.operators import merge
from botsift.sources import files


def _epoch_prefix(spark: SparkSession, epoch_id: int) -> str:
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"epoch={epoch_id:012d}-{query}-"


def committed_batches(spark: SparkSession, target: str) -> list[str]:
    done = files.glob(spark, f"{target.rstrip('/')}/epoch=*/_SUCCESS")
    return sorted(p.rsplit("/", 1)[0] for p in done)


#: Buckets of the table. Rows of a UUID are only looked for in its bucket, so this can't change for a stored table.
BUCKETS = 32


def _bucket(key: str) -> Column:
    """The bucket of a row; those without a key have one of their own."""
    return F.when(F.col(key).isNull(), -1).otherwise(F.pmod(F.xxhash64(key), F.lit(BUCKETS))).cast("int")


def _stored(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All committed rows with their ``bucket``."""
    with_bucket = StructType([*schema.fields, StructField("bucket", IntegerType())])
    batches = committed_batches(spark, target)
    if not batches:
        return spark.createDataFrame([], with_bucket)
    return spark.read.schema(with_bucket).option("basePath", target).parquet(*batches).select(*with_bucket.names)


def read_canonical(spark: SparkSession, target: str, schema: StructType, key: str = "event_uuid",
                   order=merge.DEFAULT_ORDER) -> DataFrame:
    """The canonical table: the first row per key of all committed micro-batches."""
    return merge.first_per_key(_stored(spark, target, schema).drop("bucket"), key, order)


def stored_keys(batch: DataFrame, target: str, key: str = "event_uuid", order=merge.DEFAULT_ORDER) -> DataFrame:
    """``key`` and ``order`` of the stored rows in the buckets that ``batch`` has keys in."""
    found = batch.where(F.col(key).isNotNull()).select(_bucket(key).alias("bucket")).distinct().collect()
    stored = _stored(batch.sparkSession, target, batch.schema)
    return stored.where(F.col("bucket").isin([row["bucket"] for row in found])).select(key, *order)


def merge_batch(batch: DataFrame, epoch_id: int, target: str, key: str = "event_uuid",
                order=merge.DEFAULT_ORDER) -> None:
    spark = batch.sparkSession
    done = files.glob(spark, f"{target.rstrip('/')}/{_epoch_prefix(spark, epoch_id)}*/_SUCCESS")
    if done:
        return
    firsts = merge.first_per_key(batch, key, order).withColumn("_new", F.lit(1))
    # Of the table, only the keys of this batch matter.
    stored = (stored_keys(batch, target, key, order)
              .join(firsts.select(key), key, "left_semi").withColumn("_new", F.lit(0)))
    new = merge.first_per_key(firsts.unionByName(stored, allowMissingColumns=True), key, (*order, "_new"))
    (new.where("_new = 1").drop("_new").withColumn("bucket", _bucket(key)).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{target.rstrip('/')}/{_epoch_prefix(spark, epoch_id)}{uuid.uuid4().hex[:8]}"))


def stream_ingest(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                  max_files_per_trigger: int = 50, available_now: bool = True,
                  key: str = "event_uuid", order=merge.DEFAULT_ORDER) -> StreamingQuery:
    """Start the load; with ``available_now`` it processes what is there and stops."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: merge_batch(df, epoch, target, key, order)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
