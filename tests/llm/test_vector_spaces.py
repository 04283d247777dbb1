"""Whitening and clusters of vectors against direct calculations. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from botsift.llm import centroid_clusters, whitening

ROWS = "vec_id long, embedding array<float>, x string"


def _rows(vectors, first=0):
    return [(first + i, None if v is None else [None if c is None else float(c) for c in v], "kept apart") for i, v in enumerate(vectors)]


def _odd_vectors(size):
    return [None, [], [1.0] * (size - 1) + [None], [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.5] * (size + 1)]


@pytest.mark.parametrize("spread", [np.ones(6), np.array([3, 3, 3, 1, 1, 0]), np.array([5, 0, 0, 0, 0, 0]), np.logspace(0, -2, 6)])
def test_whitening_equals_eigenvectors_of_the_covariance(spark, spread):
    vectors = np.random.default_rng(3).normal(size=(300, 6)) * spread * 0.2
    df = spark.createDataFrame(_rows(vectors) + _rows(vectors[:20], 500) + _rows(_odd_vectors(6), 900), ROWS).repartition(7)
    got = whitening.whiten(df, 4).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[:20]]).astype(np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    count = min(4, int((values > 1e-9).sum()))
    ids = [*range(300), *range(500, 520)]
    table = got.set_index(["vec_id", "component"]).sort_index()
    assert len(got) == n * count and got["identity_error"].max() < 1e-9 and set(got["n"]) == {n}
    assert table.loc[(ids, 1), "deviation"].tolist() == [int(d) for d in ((n * x - sums) ** 2).sum(axis=1)]
    for c in range(count):
        mine = table.xs(c + 1, level="component")
        assert np.allclose(mine["explained"], values[c] / values.sum(), rtol=1e-9)
        if c == 0 or values[c - 1] > 1.05 * values[c] and (c + 1 == len(values) or values[c] > 1.05 * values[c + 1]):
            wanted = ((x - sums / n) @ directions[:, c] / np.sqrt(values[c]))
            found = mine.loc[ids, "whitened"].to_numpy()
            assert min(np.abs(found - wanted).max(), np.abs(found + wanted).max()) < 1e-6


@pytest.mark.parametrize("r", [
    np.eye(9), np.diag([1.0, 1, 1, 0, 0, 2, 2, 0, 3]), np.triu(np.ones((9, 9))), np.array([[2.0]]),
    np.linalg.cholesky(np.diag(np.abs(np.arange(21) - 10.0) + 5) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)).T,
])
def test_directions_of_a_matrix(r):
    values, vectors = whitening.principal_directions(r, 8)
    wanted = np.linalg.eigvalsh(r.T @ r)[::-1][:len(values)]
    assert np.allclose(values, wanted, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(r.T @ r @ vectors, vectors * values, atol=1e-12 * values[0])


def test_vectors_without_variance_have_no_components(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 5, _odd_vectors(2)[:4]):
        assert whitening.whiten(spark.createDataFrame(_rows(vectors), ROWS)).count() == 0


def _plain_clusters(rows, k, rounds):
    """k-means that compares every vector with every centroid in every round."""
    ids, x = [i for i, _ in rows], np.array([v for _, v in rows], dtype=np.int64)
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:k]
    centroids = x[first]
    for step in range(rounds + 1):
        squared = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = squared.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return nearest, squared[np.arange(len(x)), nearest], centroids


@pytest.mark.parametrize("levels, count, rounds", [(1000, 700, 10), (2, 500, 10), (3, 9, 2), (5, 3, 10), (1, 40, 4)])
def test_clusters_equal_plain_k_means(spark, levels, count, rounds):
    whole = np.random.default_rng(levels).integers(0, levels, size=(count, 4)) - levels // 2
    repeated = np.vstack([whole, whole[:5]])  # the same ids again
    ids = [*range(count), *range(min(5, count))]
    data = [(i, [float(c) / 16 for c in v], "x") for i, v in zip(ids, repeated)] + _rows(_odd_vectors(4), 5000)
    got = centroid_clusters.centroid_clusters(spark.createDataFrame(data, ROWS).repartition(3), size=4, scale=16, rounds=rounds).toPandas()
    nearest, distance, centroids = _plain_clusters(list(zip(ids, repeated)), 8, rounds)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    wanted = sorted((i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digests[c])
                    for i, c, d in zip(ids, nearest, distance))
    assert sorted(got.itertuples(index=False, name=None)) == wanted


def test_no_vectors_give_no_clusters(spark):
    assert centroid_clusters.centroid_clusters(spark.createDataFrame([], ROWS)).count() == 0
