"""Prepares a document table for training, stage by stage.

Every stage takes ``(spark, docs, root)``, with ``docs`` as the stage before
left them, and returns the documents it keeps with their columns as they were;
the last adds token ids. ``root`` is the folder of tables that holds the labels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from botsift import tables
from botsift.llm import ngram_join, personal_data, sentencepiece_codec, source_mix, toxicity

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = [3, 1, 2]


def _set_apart(docs: DataFrame, *used: str):
    """Rename all columns but those ``used``, so that a stage can add any column; also returns what names them back."""
    names = {c: c if c in used else f"carried_{place}" for place, c in enumerate(docs.columns)}
    back = lambda df: df.select(*(F.col(name).alias(c) for c, name in names.items()))
    return docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())), back


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit(docs, tables.load(spark, root, "labels"))
    rows, back = _set_apart(docs, "doc_id", "text")
    return back(toxicity.score(rows, model).where("toxicity.score < 0.5"))


def _one_row_per_text_id(docs: DataFrame) -> DataFrame:
    """Add ``text_id``, which no two rows share: the ``doc_id``, or a number over 2^62 made from the text.

    Rows that repeat both id and text, or a text without an id, become one. Where
    an id stands for different texts, one of them keeps it.
    """
    seen = F.xxhash64("text")
    number = F.pmod(seen, F.lit(2**62)) + F.lit(2**62)
    rows = docs.withColumn("text_id", F.coalesce(F.col("doc_id").cast("long"), number))
    if rows.groupBy("text_id").count().where("count > 1").isEmpty():
        return rows
    rows = tables.materialize(rows.dropDuplicates(["text_id", "text"]), "distinct")
    first = rows.groupBy("text_id").agg(F.min(seen).alias("first_seen"))
    return tables.materialize(
        rows.join(first, "text_id").withColumn("text_id", F.when(seen == F.col("first_seen"), F.col("text_id")).otherwise(number))
        .drop("first_seen").dropDuplicates(["text_id"]), "numbered")


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies, by id, and one row of each; those without an id come last."""
    rows, back = _set_apart(docs, "doc_id", "text")
    rows = _one_row_per_text_id(rows)
    groups = ngram_join.similar_groups(rows.select(F.col("text_id").alias("doc_id"), "text"))
    copies = groups.where("component_id != doc_id").select(F.col("doc_id").alias("text_id"))
    return back(rows.join(copies, "text_id", "left_anti"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring their lengths up to date."""
    rows, back = _set_apart(docs, "doc_id", "text", "n_chars")
    clean = personal_data.redact(rows, personal_data.fit(rows))
    return back(clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents none, one or two times, so that the sources reach their target shares."""
    rows, back = _set_apart(docs, "doc_id", "text", "source", "lang")
    return back(source_mix.take_copies(rows, source_mix.mix(rows, SOURCE_WEIGHTS)))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the piece ids of every text."""
    return sentencepiece_codec.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, each on what the one before wrote."""
    docs = tables.load(spark, root, "documents")
    for name, stage in STAGES:
        docs = tables.materialize(stage(spark, docs, root), name)
    return docs
