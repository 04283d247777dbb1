"""Newline-delimited JSON exports, read against a schema with nested fields.

Lines are parsed and checked by Spark's own variant functions, so no line passes
through Python. Spark's JSON reader isn't used, as it turns numbers into text, and
text into numbers, where a field has the wrong type.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift import tables

#: Fields of the decision export.
DECISIONS = (T.StructType().add("event_uuid", T.StringType()).add("timestamp", T.LongType()).add("visitor_id", T.StringType())
             .add("experiment_key", T.StringType()).add("variation_id", T.LongType()).add("user_agent", T.StringType()))
#: The same with the attributes of the visitor.
DECISIONS_WITH_ATTRIBUTES = T.StructType([*DECISIONS.fields, T.StructField("attributes", T.ArrayType(
    T.StructType().add("name", T.StringType()).add("value", T.StringType())))])

_SCALARS = {T.StringType: "STRING", T.LongType: "BIGINT", T.BooleanType: "BOOLEAN"}


def _fits(value: Column, kind: T.DataType) -> Column:
    """Whether a variant is absent, null or has exactly the JSON type of ``kind``, at every level. Extra fields don't matter."""
    found = F.schema_of_variant(value)
    if type(kind) in _SCALARS:
        fits = found == _SCALARS[type(kind)]
    elif isinstance(kind, T.ArrayType):
        fits = found.startswith("ARRAY<") & F.forall(
            F.try_variant_get(value, "$", "array<variant>"), lambda element: _fits(element, kind.elementType))
    elif isinstance(kind, T.StructType):
        fits = found.startswith("OBJECT<")
        for field in kind.fields:
            fits = fits & _fits(F.try_variant_get(value, f"$['{field.name}']", "variant"), field.dataType)
    else:
        raise TypeError(f"{kind.simpleString()} has no JSON type of its own; use string, long, boolean, array or struct")
    return F.coalesce(value.isNull() | (found == "VOID") | fits, F.lit(False))


@contextlib.contextmanager
def _last_repeated_key_counts(spark: SparkSession):
    """An object that repeats a key is JSON; its last value counts."""
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank lines of all text files under ``path``, plain or gzip, with ``source_file`` and their order in it, ``position``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    # Ids grow within a block of a file, which one task reads.
    position = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    return (lines.select(F.col("_metadata.file_path").alias("source_file"), position.alias("position"), F.col("value").alias("line"))
            .where(F.regexp_replace("line", "^﻿", "").rlike(r"(?U)\S")))


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``record``, the fields of ``schema``, and ``valid`` to rows with a ``line``; store the result.

    A line is valid if it is a JSON object, after a leading byte-order mark, and each field
    of the schema that is present and not null has its JSON type, nested fields included.
    Absent fields are null. Objects nested more than 1,000 levels deep are not valid.
    """
    with _last_repeated_key_counts(lines.sparkSession):
        text = F.regexp_replace("line", "^﻿", "")
        # The parser stops after the first value. Text behind it would hide the checksum that follows the line.
        check = F.xxhash64(text)
        whole = F.try_parse_json(F.concat(F.lit('{"line":'), text, F.lit(',"check":'), check.cast("string"), F.lit("}")))
        parsed = lines.select("*", F.explode(F.array(whole)).alias("whole"))
        value = F.try_variant_get("whole", "$.line", "variant")
        complete = F.try_variant_get("whole", "$.check", "long") == check
        valid = F.coalesce(complete & F.schema_of_variant(value).startswith("OBJECT<") & _fits(value, schema), F.lit(False))
        record = F.when(F.col("valid"), F.try_variant_get(value, "$", schema.simpleString()))
        return tables.materialize(parsed.withColumn("valid", valid).withColumn("record", record).drop("whole"), "json-lines")


def write_quarantine(parsed: DataFrame, target: str) -> None:
    """Write the invalid lines with their file and text."""
    parsed.where("not valid").select("source_file", "line").write.parquet(target)


def scan_jsonl(spark: SparkSession, path: str, quarantine: str | None = None, schema: T.StructType = DECISIONS) -> DataFrame:
    """The valid lines of a JSON-lines export as rows of ``schema``; all others go to ``quarantine``, if given."""
    parsed = parse_lines(read_lines(spark, path), schema)
    if quarantine:
        write_quarantine(parsed, quarantine)
    return parsed.where("valid").select("record.*")
