"""Ready-to-run jobs over a folder of named tables ``<root>/<name>.parquet``.

``tokenizer_dir`` holds the vocabulary files and defaults to the environment
variable TOKENIZER_DIR; every worker must be able to read it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from botsift.llm import (centroid_clusters, exact_topk, ngram_join, personal_data, quality_rules, sentencepiece_codec, source_mix,
                         token_counts, toxicity, url_filter, vector_dedup, whitening)
from botsift.tables import load


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of ids and of the decoded text show any change of either."""
    model = _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    docs = sentencepiece_codec.encode(load(spark, root, "documents").select("doc_id", "text"), model)
    return sentencepiece_codec.decode(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = token_counts.count_tokens(load(spark, root, "documents").select("doc_id", "text"),
                                     _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: five-word shingles, Jaccard similarity of 0.75 or more."""
    return ngram_join.similar_groups(load(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return vector_dedup.near_duplicates(load(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` best matches of every ``every``-th embedding by id, among all embeddings."""
    vectors = load(spark, root, "embeddings").select(
        "vec_id", exact_topk.integer_weights("embedding", 64).alias("weights"))
    return exact_topk.top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)


def source_mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 3, 1, 2 in turn."""
    return source_mix.mix(load(spark, root, "documents"), [3, 1, 2]).drop("copies")


#: Domains and paths with a settled verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(load(spark, root, "pages"), URL_RULES)


def _held_out():
    """The fifth of all documents, by a checksum of the id, whose labels are never learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the held-out fifth of the labels."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.fit(docs, load(spark, root, "labels").where(~_held_out())))
    value = F.col("toxicity.score")
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), value.alias("score"),
                         (value >= 0.5).cast("int").alias("predicted"), "toxicity.passages")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(joined("personal.base"), 256).alias("base_sha256"), joined("personal.spans").alias("spans"))


def document_quality(spark: SparkSession, root: str, policy: str = "v1") -> DataFrame:
    """What the quality rules measure in every document, and whether the policy keeps it; ``failed`` has a bit per failed rule."""
    found = quality_rules.ledger(load(spark, root, "documents"))
    base = quality_rules.rejected("base")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
                        (~base & ~quality_rules.rejected(policy)).alias("kept"), "failed")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight directions of largest variance, each scaled to variance 1."""
    return whitening.whiten(load(spark, root, "embeddings"))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding after ten rounds of k-means with eight centroids."""
    return centroid_clusters.centroid_clusters(load(spark, root, "embeddings"))
