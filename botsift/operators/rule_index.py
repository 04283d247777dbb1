"""Finding the first matching rule of a long rule list.

A short list is one CASE expression that tries its rules in turn. With thousands of
rules that costs thousands of searches per row. Here, rules are found by a piece of
plain text that each of their matches must hold, so a header meets only the rules
that can match it, and every distinct header is looked at once.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions.regex import required_literals, to_java

GRAM = 3
_RULE = "field string, place int, rule_id long, pattern string"


def _pieces(literal: str) -> list[str]:
    return [literal[i:i + GRAM] for i in range(len(literal) - GRAM + 1)]


def _index(spark: SparkSession, rules) -> tuple[DataFrame, DataFrame]:
    """Rules by a piece of text they need, the one that the fewest rules share; and those that need none."""
    rows = [(rule.field, place, rule_id, "(?i)" + to_java(rule.pattern), required_literals(rule.pattern.lower()))
            for place, (rule_id, rule) in enumerate(rules)]
    shared = Counter(piece for *_, literals in rows for literal in literals or () for piece in set(_pieces(literal)))
    by_piece = {(min(_pieces(literal), key=lambda p: (shared[p], p)), *rule) for *rule, literals in rows for literal in literals or ()}
    return (spark.createDataFrame(sorted(by_piece), f"piece string, {_RULE}"),
            spark.createDataFrame([tuple(rule) for *rule, literals in rows if not literals], _RULE))


def first_rules(headers: DataFrame, rules) -> DataFrame:
    """The first matching rule of each distinct ``(field, value)``, as ``place`` in the list; values without one are left out.

    ``rules`` are ordered pairs of id and rule. The list is written by people and goes to every task.
    """
    by_piece, always = _index(headers.sparkSession, rules)
    headers = headers.distinct()
    pieces = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("value") - GRAM + 1), lambda i: F.substring("value", i, F.lit(GRAM))))
    found = (headers.where(F.length("value") >= GRAM).select("field", "value", F.explode(pieces).alias("piece"))
             .join(F.broadcast(by_piece), ["field", "piece"]).select("field", "value", "place", "pattern"))
    every = headers.join(F.broadcast(always), "field").select("field", "value", "place", "pattern")
    return found.union(every).where(F.expr("value rlike pattern")).groupBy("field", "value").agg(F.min("place").alias("place"))


def hits_per_rule(traffic: DataFrame, rules) -> DataFrame:
    """``rule_id``, ``hits`` and ``last_hit`` of the rules that win rows of normalized traffic."""
    rules = list(rules)
    # Repeated headers are counted first, so a hot one is a single row from here on.
    pairs = traffic.groupBy("ua", "ref").agg(F.count("*").alias("hits"), F.max("ts").alias("last_hit"))
    winner = lambda field: first_rules(pairs.select(F.lit(field).alias("field"), F.col(field).alias("value")), rules).select(
        F.col("value").alias(field), F.col("place").alias(f"{field}_place"))
    ids = traffic.sparkSession.createDataFrame([(place, rule_id) for place, (rule_id, _) in enumerate(rules)], "place int, rule_id long")
    return (pairs.join(winner("ua"), "ua", "left").join(winner("ref"), "ref", "left")
            .withColumn("place", F.least("ua_place", "ref_place")).groupBy("place")
            .agg(F.sum("hits").alias("hits"), F.max("last_hit").alias("last_hit"))
            .join(F.broadcast(ids), "place").select("rule_id", "hits", "last_hit"))
