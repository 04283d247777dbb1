"""Whitening of embeddings: directions of largest variance, each scaled to variance 1.

Every task reduces its centred rows to a small triangular matrix (QR, block by
block), and those are reduced again to one, R. As R has the covariance of all rows,
the rest is work on a matrix of the vectors' dimension: Householder reflections
make R bidiagonal, dqds finds its singular values, and twisted factorisations
give the directions that belong to the largest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

#: Entries become whole numbers: ``floor(SCALE * entry) + OFFSET``.
SCALE, OFFSET = 1024, 100_000
#: Triangular matrices that one task reduces to one.
FAN_IN = 256


def bidiagonalize(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and V, so that ``r = U B V'`` with orthogonal U and V."""
    a, n = r.astype(float).copy(), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            u = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One dqds transformation; also returns its differences d, of which none is negative if the shift was small enough."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d[0] = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d[i] + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d[i + 1] = d[i] * ratio - shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of all singular values of a bidiagonal matrix, in falling order, by dqds."""
    tiny = np.finfo(float).eps ** 2 * float(np.sum(diagonal ** 2) + np.sum(above ** 2))
    found, parts = [], [(diagonal ** 2, above ** 2, 0.0)]
    while parts:
        q, e, total = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= np.maximum(tiny, np.finfo(float).eps ** 2 * total))
            if len(small):  # falls apart into two
                parts.append((q[:small[-1] + 1], e[:small[-1]], total))
                q, e = q[small[-1] + 1:], e[small[-1] + 1:]
                continue
            q, e, d = _qd_step(q, e, 0.0)
            # The smallest value lies between 1 / sum(1 / d) and the smallest d.
            shift = 0.999999 / np.sum(1 / d) if d.min() > 0 else 0.0
            shifted = _qd_step(q, e, shift) if shift else None
            if shifted and shifted[2].min() >= 0:
                q, e, total = shifted[0], shifted[1], total + shift
        found.append(q[0] + total)
    return np.sort(np.array(found))[::-1]


def _twisted_vector(diagonal: np.ndarray, beside: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of a symmetric tridiagonal matrix, at right angles to ``others``.

    Factorisations from the top and from the bottom meet where the matrix less
    ``value`` is closest to singular. Where that gives one of ``others`` again, as
    for equal values, the next best meeting place is taken.
    """
    n, least = len(diagonal), np.finfo(float).tiny ** 0.5 + np.finfo(float).eps ** 2 * abs(value)
    safe = lambda x: x if abs(x) > least else least
    down, up = np.empty(n), np.empty(n)
    for i in range(n):
        down[i] = safe(diagonal[i] - value - (beside[i - 1] ** 2 / down[i - 1] if i else 0.0))
        k = n - 1 - i
        up[k] = safe(diagonal[k] - value - (beside[k] ** 2 / up[k + 1] if i else 0.0))
    best, most = None, -1.0
    distance = np.abs(down + up - (diagonal - value))
    for k in np.argsort(distance, kind="stable"):
        if most > 1e-3 and distance[k] > 1e-12 * abs(value):
            break  # from here on, vectors belong to other values
        z = np.zeros(n)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -beside[i] * z[i + 1] / down[i]
        for i in range(k, n - 1):
            z[i + 1] = -beside[i] * z[i] / up[i + 1]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z = z - (other @ z) * other
        left = np.linalg.norm(z)
        if left > most:
            best, most = z / safe(left), left
        if most > 0.5:
            break
    return best


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of ``r' r``, up to ``count`` that aren't zero, and their unit eigenvectors as columns."""
    diagonal, above, v = bidiagonalize(r)
    values = squared_singular_values(diagonal, above)
    values = values[:count][values[:count] > np.finfo(float).eps * len(values) * values[0]]
    square = diagonal ** 2
    square[1:] += above ** 2
    vectors: list[np.ndarray] = []
    beside = diagonal[:-1] * above
    beside[np.abs(beside) <= 16 * np.finfo(float).eps * square.max()] = 0.0
    for value in values:
        vectors.append(_twisted_vector(square, beside, value, vectors))
    return values, v @ np.array(vectors).reshape(len(values), len(square)).T


def _matrix(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["x"].to_numpy()) if len(batch) else np.empty((0, 0), dtype=np.int64)


def _reduce_rows(x: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of a QR factorisation of all centred rows: one per task, then one per ``FAN_IN`` of those, until one is left."""
    as_rows = lambda r, part: pd.DataFrame({"part": part, "row": list(r)})

    def reduce_task(batches):
        r = np.empty((0, len(sums)))
        for batch in batches:
            if len(batch):
                # n * x - sums is a whole number, so nothing is lost before the division.
                r = np.linalg.qr(np.vstack([r, (n * _matrix(batch) - sums) / n]), mode="r")
        if len(r):
            yield as_rows(r, TaskContext.get().partitionId())

    def reduce_again(rows: pd.DataFrame) -> pd.DataFrame:
        return as_rows(np.linalg.qr(np.stack(rows["row"].to_numpy()), mode="r"), int(rows["part"].iloc[0]) // FAN_IN)

    schema, tasks = "part int, row array<double>", x.rdd.getNumPartitions()
    reduced = x.mapInPandas(reduce_task, schema)
    while tasks > 1:
        reduced = reduced.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(reduce_again, schema)
        tasks = -(-tasks // FAN_IN)
    r = np.array([row["row"] for row in reduced.select("row").collect()]).reshape(-1, len(sums))
    return np.vstack([r, np.zeros((max(0, len(sums) - len(r)), len(sums)))])


def whole_vectors(df: DataFrame, column: str) -> DataFrame:
    """``vec_id`` and the vector as whole numbers ``x``, without vectors that are null, empty or hold null or non-finite entries.

    Entries of 2^40 or more count as not finite.
    """
    value = F.col(column)
    finite = (F.size(value) > 0) & F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 40))
    # The condition guards the conversion itself, as Spark may apply filters in any order.
    whole = F.when(finite, F.transform(value, lambda c: F.floor(SCALE * c.cast("double")) + OFFSET))
    return df.select("vec_id", whole.alias("x")).where("x is not null")


def whiten(df: DataFrame, count: int = 8, column: str = "embedding") -> DataFrame:
    """Project vectors on their ``count`` directions of largest variance, scaled to variance 1.

    Takes ``vec_id`` and ``column``. One row per vector and ``component``, from 1 by
    falling variance: ``n`` (vectors), ``deviation`` (squared distance from the mean
    times n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (share of
    all variance) and ``identity_error`` (largest difference between the covariance of
    the results and the identity). Vectors that are null, empty or hold null or non-finite
    entries are left out. Vectors without variance in a direction have no component for
    it: equal vectors, a single one and an empty table give no rows. Repeated ids are
    vectors of their own. Of vectors that differ in length, only those of the most frequent
    length count (the longest, if several are).
    """
    x = whole_vectors(df, column)
    schema = ("vec_id " + x.schema["vec_id"].dataType.simpleString() + ", component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    totals = (x.select(F.size("x").alias("size"), F.posexplode("x")).groupBy("size", "pos")
              .agg(F.count("*").alias("n"), F.sum("col").alias("total")).orderBy(F.desc("n"), F.desc("size"), "pos").collect())
    empty = df.sparkSession.createDataFrame([], schema)
    if not totals:
        return empty
    n, size = totals[0]["n"], totals[0]["size"]
    sums = np.array([row["total"] for row in totals if row["size"] == size], dtype=np.int64)
    x = x.where(F.size("x") == size)

    r = _reduce_rows(x.select("x"), n, sums)
    squares = float(np.sum(r ** 2))
    if not squares:
        return empty
    values, directions = principal_directions(r, count)
    scaled = directions / np.sqrt(values / n)
    explained = values / squares

    def project(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        difference = n * _matrix(batch) - sums
        return difference, (difference / n) @ scaled

    def moments(batches):
        for batch in batches:
            if len(batch):
                _, w = project(batch)
                product = np.column_stack([w.T @ w, w.sum(axis=0)])
                yield pd.DataFrame({"place": np.arange(product.size), "value": product.ravel()})

    summed = x.select("x").mapInPandas(moments, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.array([row["value"] for row in summed.orderBy("place").collect()]).reshape(len(values), len(values) + 1) / n
    error = float(np.abs(found[:, :-1] - np.outer(found[:, -1], found[:, -1]) - np.eye(len(values))).max())

    def components(batches):
        for batch in batches:
            if not len(batch):
                continue
            difference, w = project(batch)
            exact = np.abs(difference.astype(float)) ** 2 @ np.ones(len(sums)) < 2.0 ** 62
            deviation = pd.array(np.where(exact, (difference * difference).sum(axis=1), 0), dtype="Int64")
            deviation[~exact] = pd.NA
            k = len(values)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(k), "component": np.tile(np.arange(1, k + 1), len(batch)), "n": n,
                "deviation": deviation.repeat(k), "whitened": w.ravel(), "explained": np.tile(explained, len(batch)),
                "identity_error": error})

    return x.mapInPandas(components, schema)
