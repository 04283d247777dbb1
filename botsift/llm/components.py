"""Connected components of a link table, by alternating large and small stars.

Every step joins links with the smallest neighbour of a node, so no node's
neighbourhood is ever gathered in one place; a hub's rows are only counted
towards a minimum, and the join on it can be split by adaptive execution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from botsift import tables


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``links`` with the smallest node they reach.

    Takes columns ``a`` and ``b`` (comparable, same type; nulls and self-links
    are ignored). Returns ``node`` and ``component``, one row per node that has
    a link and is not itself the smallest of its component.
    """
    links = tables.materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b").distinct(), "links")
    state = None
    while True:
        links = tables.materialize(_small_star(_large_star(links)).distinct(), "links")
        # A finished graph is a set of stars; then a further step changes nothing.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def local_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``size`` positions reaches over the links ``a``-``b`` of one task."""
    labels = np.arange(size)
    while True:
        before = labels.copy()
        least = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, least)
        np.minimum.at(labels, b, least)
        labels = labels[labels]
        if (labels == before).all():
            return labels
