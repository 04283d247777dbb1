"""Exact k-means over whole-number vectors, which measures again only vectors whose cluster may have changed.

For each vector it is known how much farther the second nearest centroid was than
the nearest. As centroids move, that gap shrinks by at most a known drift, the same
for all vectors of a cluster. So each cluster keeps its vectors in a heap, ordered by
the gap plus the drift so far; only those at the top, whose gap the drift has used
up, are taken out and compared with all centroids. The rest keep their cluster.

Vectors stay in blocks of fixed size that never cross the network: a round rewrites
each block with its heaps, and only sums of the vectors that moved are gathered.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from botsift import tables
from botsift.llm.blocks import Rounds

#: Vectors in a block, about 1 MB at 64 components.
BLOCK = 4096
#: Far more than the rounding errors of distances; a gap below it counts as used up.
MARGIN = 1e-3
#: Components beyond this are refused, so that no squared distance exceeds 64 bits.
LARGEST = 2 ** 27


def whole_vectors(df: DataFrame, size: int, scale: int, column: str = "embedding") -> DataFrame:
    """``vec_id`` and the vector's components as ``floor(scale * c)`` in ``x``.

    Only vectors with ``size`` components are kept, none of them null, non-finite or beyond ``LARGEST``.
    """
    value = F.col(column)
    usable = (F.size(value) == size) & F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(scale * c.cast("double")) < LARGEST))
    # The condition guards the conversion itself, as Spark may apply filters in any order.
    whole = F.when(usable, F.transform(value, lambda c: F.floor(scale * c.cast("double")).cast("int")))
    return df.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x")).where("x is not null")


def _squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``x`` to all centroids."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class _Block:
    """The vectors of a block, the cluster of each, and one heap per cluster of (gap plus drift, place)."""

    COLUMNS = "ids array<long>, x array<int>, cluster array<int>, heap_of array<int>, gap array<double>, place array<int>, moved array<long>"

    def __init__(self, row, size: int, k: int):
        self.ids, self.x = np.asarray(row.ids), np.asarray(row.x, dtype=np.int64).reshape(-1, size)
        self.cluster = np.array(row.cluster, dtype=np.int64)
        self.heaps: list[list] = [[] for _ in range(k)]
        # Stored in heap order, so each list is a heap again.
        for c, gap, place in zip(row.heap_of, row.gap, row.place):
            self.heaps[c].append((gap, place))

    def expired(self, drift: np.ndarray) -> np.ndarray:
        """Take out all vectors whose gap may be used up; before the first round, all of them."""
        places = np.flatnonzero(self.cluster < 0).tolist()
        for heap, gone in zip(self.heaps, drift):
            while heap and heap[0][0] <= gone + MARGIN:
                places.append(heapq.heappop(heap)[1])
        return np.array(places, dtype=np.int64)

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Bring the clusters up to date; return how that changes each cluster's sums and, in the last column, its count."""
        places = self.expired(drift)
        change = np.zeros((len(centroids), self.x.shape[1] + 1), dtype=np.int64)
        if not len(places):
            return change
        squared = _squared_distances(self.x[places], centroids)
        nearest = squared.argmin(axis=1)  # of equal distances, the first
        ordered = np.sqrt(np.sort(squared, axis=1)[:, :2].astype(float))
        gaps = ordered[:, 1] - ordered[:, 0] if len(centroids) > 1 else np.full(len(places), np.inf)
        rows, before = np.column_stack([self.x[places], np.ones(len(places), dtype=np.int64)]), self.cluster[places]
        np.add.at(change, nearest, rows)
        np.subtract.at(change, before[before >= 0], rows[before >= 0])
        self.cluster[places] = nearest
        for c, gap, place in zip(nearest.tolist(), (gaps + drift[nearest]).tolist(), places.tolist()):
            heapq.heappush(self.heaps[c], (gap, place))
        return change

    def row(self, change: np.ndarray) -> tuple:
        entries = [(c, *entry) for c, heap in enumerate(self.heaps) for entry in heap]
        heap_of, gap, place = zip(*entries) if entries else ((), (), ())
        return self.ids, self.x.ravel(), self.cluster, heap_of, gap, place, change.ravel()


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["ids", "x", "cluster", "heap_of", "gap", "place", "moved"])


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors in blocks, without clusters."""

    def gather(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start:start + BLOCK]
                yield _frame([(part["vec_id"].to_numpy(), np.concatenate(part["x"].to_numpy()), np.full(len(part), -1), [], [], [], [])])

    return vectors.mapInPandas(gather, _Block.COLUMNS)


def _assign_all(blocks: DataFrame, stored: Rounds, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    k, size = centroids.shape

    def assign(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row, size, k)
                yield _frame([block.row(block.assign(centroids, drift))])

    return stored.store(blocks.mapInPandas(assign, _Block.COLUMNS))


def _moved(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Changes of sums and counts over all blocks; one row per number reaches the driver."""
    found = blocks.select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    change = np.zeros(shape[0] * (shape[1] + 1), dtype=np.int64)
    for row in found:
        change[row["pos"]] = row["total"]
    return change.reshape(shape[0], shape[1] + 1)


def cluster(vectors: DataFrame, first: np.ndarray, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors`` (``vec_id``, ``x``) to the nearest centroid after ``rounds`` rounds of k-means.

    ``first`` holds the first centroids, one per row. Each round assigns every vector to
    the nearest centroid by squared distance (of equal ones, that with the smaller
    number) and moves each centroid that has vectors to their mean, rounded down. Returns
    ``vec_id``, ``cluster`` and ``distance`` (squared), and the last centroids.
    """
    centroids = first.astype(np.int64)
    k, size = centroids.shape
    sums, drift = np.zeros((k, size + 1), dtype=np.int64), np.zeros(k)
    stored = Rounds(vectors.sparkSession, "clusters")
    blocks = _assign_all(_blocks(vectors), stored, centroids, drift)
    for _ in range(rounds):
        sums += _moved(blocks, centroids.shape)
        counts = sums[:, -1:]
        moved_to = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
        steps = np.sqrt(((moved_to - centroids) ** 2).sum(axis=1).astype(float))
        # A vector's own centroid may have moved away, and the fastest of the others towards it.
        others = np.array([np.delete(steps, c).max(initial=0.0) for c in range(k)])
        centroids, drift = moved_to, drift + steps + others
        if steps.any():
            blocks = _assign_all(blocks, stored, centroids, drift)
        else:
            break  # nothing moves any more

    def measure(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                own = np.asarray(row.cluster)
                distance = ((np.asarray(row.x, dtype=np.int64).reshape(-1, size) - centroids[own]) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": row.ids, "cluster": own, "distance": distance})

    return (blocks.select("ids", "x", "cluster").mapInPandas(measure, "vec_id long, cluster int, distance long"), centroids)


def first_centroids(vectors: DataFrame, k: int, salt: str) -> np.ndarray:
    """The ``k`` vectors whose id has the smallest SHA-256 digest after ``salt``; fewer if there are fewer."""
    digest = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select("x", digest.alias("digest")).orderBy("digest", "x").limit(k).collect()
    return np.array([row["x"] for row in chosen], dtype=np.int64)


def centroid_clusters(df: DataFrame, k: int = 8, size: int = 64, scale: int = 1024, rounds: int = 10, salt: str = "3:",
                      column: str = "embedding") -> DataFrame:
    """Clusters of the vectors in ``column``, in whole numbers, so that reruns give the same result.

    One row per usable vector (see :func:`whole_vectors`): ``vec_id``, ``cluster``,
    ``distance`` (squared, to its centroid), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256`` (digest of the centroid).
    Repeated ids are vectors of their own, null ids included. With fewer than ``k`` vectors there are as many
    clusters as vectors, some of them empty if vectors repeat; an empty table gives no rows.
    """
    vectors = whole_vectors(df, size, scale, column)
    first = first_centroids(vectors, k, salt)
    if not len(first):
        return df.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    assigned, centroids = cluster(vectors, first, rounds)
    assigned = tables.materialize(assigned, "clustered")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    number = F.col("cluster")
    return assigned.select(
        "vec_id", "cluster", "distance",
        F.array(*(F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))))[number].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.array(*map(F.lit, digests))[number].alias("centroid_sha256"))
