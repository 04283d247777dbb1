"""Stateless streaming forms of the request verdicts and the script stripping.

Each output row depends only on its own input row (plus, for stripping, the
static request log), so the queries run in append mode without state. The
Parquet file sink records committed files in its metadata log, so a restart
from the checkpoint neither drops nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from botsift import tables
from botsift.operators import verdicts as V


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def _start(df: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target)


def stream_request_verdicts(spark: SparkSession, source: str, schema: StructType, target: str,
                            checkpoint: str, max_files_per_trigger: int = 100,
                            available_now: bool = True) -> StreamingQuery:
    """Append every request's verdicts (with ``ts``) to a Parquet sink."""
    requests = read_stream(spark, source, schema, max_files_per_trigger)
    return _start(V.request_verdicts(requests, keep=["ts"]), target, checkpoint, available_now)


def stream_strip_scripts(spark: SparkSession, source: str, schema: StructType, requests: DataFrame,
                         target: str, checkpoint: str, inline: bool = True,
                         max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Strip experiment scripts from streamed responses, joined to the static request log.

    The log's verdicts are formed and stored once, before the stream starts, so
    a micro-batch reads an id and a flag per request, not the log.
    """
    responses = read_stream(spark, source, schema, max_files_per_trigger)
    flags = tables.materialize(requests.select("request_id", V.is_known_bot().alias("_bot")), "request-flags")
    joined = responses.join(flags, "request_id", "left")
    return _start(V.strip_with_verdicts(joined, V.MARKER, inline), target, checkpoint, available_now)
