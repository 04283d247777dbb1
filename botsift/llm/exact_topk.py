"""Exact top-k search by inner product over sparse integer vectors.

Candidates are held as postings: for each term, its weight in every candidate
of a block. A query's terms are taken one at a time, and each adds its weighted
postings to a dense array of scores. The best of the block are selected by
partition, not by sorting, and the blocks' winners are merged.

The work is queries times candidates. Both are dealt into blocks, so tasks stay
bounded; a set of queries that grows with the candidates makes the work grow
with their product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Rows per block.
CANDIDATES, QUERIES = 16_384, 4096
#: Queries whose score arrays are filled together, so that they fit the processor's cache.
TOGETHER = 16


def integer_weights(vector: str, factor: int) -> Column:
    """floor(factor * x) of every component; null if the vector or a component is null or not finite."""
    return F.when(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
        F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def _matrix(rows, terms: int) -> np.ndarray:
    out = np.zeros((len(rows), terms), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def best_of_block(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best candidates of each query: positions of the query and the candidate, and the score.

    ``ids`` ascend; of equal scores the smaller id comes first. The query's own
    row is left out: one candidate with its id and weights, whatever else has that id.
    """
    postings = np.ascontiguousarray(candidates.T)
    out = []
    for at in range(0, len(queries), TOGETHER):
        some = queries[at:at + TOGETHER]
        scores = np.zeros((len(some), len(candidates)), np.int64)
        for term in np.flatnonzero(some.any(0) & postings.any(1)):
            scores += some[:, term, None] * postings[term]
        for i, row in enumerate(scores):
            same = range(*(np.searchsorted(ids, query_ids[at + i], side) for side in ("left", "right")))
            own = next((j for j in same if (candidates[j] == some[i]).all()), -1)
            others = np.flatnonzero(np.arange(len(ids)) != own)
            row = row[others]
            if len(row) > k:
                picked = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                others, row = others[picked], row[picked]
            best = np.argsort(-row, kind="stable")[:k]
            out.append((np.full(len(best), at + i), others[best], row[best]))
    return [np.concatenate(column) for column in zip(*out)]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest inner products among all ``candidates`` but its own row.

    Both take ``vec_id`` (long) and ``weights`` (array of longs); a shorter
    vector counts as padded with zeros. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and fewer rows
    come back if there are fewer candidates. Where several rows have one id,
    each is a query and a candidate of its own. Rows with a null id or null
    weights take no part. Scores must fit 64 bits.
    """
    valid = F.col("vec_id").isNotNull() & F.col("weights").isNotNull()
    queries, candidates = (t.where(valid).select("vec_id", "weights") for t in (queries, candidates))
    queries = queries.withColumn("row", F.row_number().over(Window.partitionBy("vec_id").orderBy("weights")))
    n_queries = max(1, -(-queries.count() // QUERIES))
    n_candidates = max(1, -(-candidates.count() // CANDIDATES))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id", "weights"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "row": [], "vec_id": [], "score": []}, dtype="int64")
        held = held.sort_values("vec_id")
        terms = max(asked["weights"].str.len().max(), held["weights"].str.len().max())
        ids, query_ids = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        query, found, score = best_of_block(
            _matrix(asked["weights"], terms), _matrix(held["weights"], terms), query_ids, ids, k)
        return pd.DataFrame({"query_id": query_ids[query], "row": asked["row"].to_numpy()[query], "vec_id": ids[found], "score": score})

    blocks = ["query_block", "block"]
    found = (dealt(queries, "query_block", n_queries, "block", n_candidates).groupBy(*blocks)
             .cogroup(dealt(candidates, "block", n_candidates, "query_block", n_queries).groupBy(*blocks))
             .applyInPandas(search, "query_id long, row long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
