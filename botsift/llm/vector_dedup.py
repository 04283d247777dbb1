"""Near-duplicate vectors by randomised binary codes.

Each vector is turned by random rotations and kept as one sign bit per
dimension, with a correction factor: the inner product of the vector and its
code. An inner product with another vector, divided by that factor, estimates
the true cosine without bias, and its error has a known spread. So most
candidate pairs are ruled out by their estimate, and only the others are
computed exactly, in double precision.

Candidates are pairs whose codes agree in one of several bands of bits. The
number of bands follows from the cosine: it makes a pair at the threshold miss
all of them in about one case of a thousand, and closer pairs less often.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from botsift import tables
from botsift.llm.blocks import pair_blocks
from botsift.llm.components import connected_components, local_labels

MISS = 1e-3
#: Spreads of the estimate beyond which a pair is ruled out.
SPREADS = 5.0
#: Vectors of one bucket compared in one task.
LEAF = 2000


def rotations(dims: int, bits: int, seed: int = 7) -> np.ndarray:
    """Stacked random rotations with at least ``bits`` rows that keep lengths."""
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(-(-bits // dims))]
    return np.vstack(turns) / math.sqrt(len(turns))


def usable(vector: str = "embedding"):
    """True for a vector that is not null, empty or zero and has only finite components."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists(vector, lambda x: x != 0)


def bands(n: int, cosine: float) -> tuple[int, int]:
    """Bands and bits per band for ``n`` vectors: buckets of about 16 unrelated vectors."""
    width = max(8, math.ceil(math.log2(max(2, n) / 16)))
    agree = (1 - math.acos(cosine) / math.pi) ** width
    return math.ceil(math.log(MISS) / math.log1p(-agree)), width


def _unit(packed) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(turned: np.ndarray, count: int, width: int) -> np.ndarray:
    """Band keys: the bits of each band as one number."""
    bits = (turned[:, :count * width] > 0).reshape(len(turned), count, width)
    return bits @ (1 << np.arange(width, dtype=np.int64))


def linked_pairs(unit: np.ndarray, turned: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs (first < second) with a cosine of at least ``cosine``."""
    dims = turned.shape[1]
    signs = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dims)
    factor = np.einsum("ij,ij->i", signs, turned)
    spread = np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(dims - 1)
    found = []
    for at in range(0, len(unit), 256):
        estimate = (signs[at:at + 256] @ turned.T) / factor[at:at + 256, None]
        a, b = np.nonzero(estimate + SPREADS * spread[at:at + 256, None] >= cosine)
        a += at
        a, b = a[a < b], b[a < b]
        exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
        found.append((a[exact], b[exact]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_duplicates(df: DataFrame, cosine: float = 0.95, leaf: int = LEAF) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and keep one of each component.

    Takes ``vec_id`` (long) and ``embedding`` (array of floats or doubles).
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable) and
    ``kept``. Vectors that are null, empty, zero or not finite link with
    nothing, nor do vectors of different lengths. Equal vectors are compared
    once and counted as often as they occur. A row without ``vec_id`` has no component.
    """
    df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    valid = df.where(usable() & F.col("vec_id").isNotNull())
    classes = tables.materialize(
        valid.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    count, width = bands(classes.count(), cosine)

    def code(batches):
        for batch in batches:
            for dims, part in batch.groupby(batch["embedding"].str.len()):
                packed = [np.asarray(v, np.float64).tobytes() for v in part["embedding"]]
                keys = _keys(_unit(packed) @ rotations(dims, count * width).T, count, width)
                n = len(part)
                yield pd.DataFrame({
                    "dims": dims, "band": np.tile(np.arange(count), n), "key": keys.ravel(),
                    "first_id": np.repeat(part["first_id"].to_numpy(), count),
                    "copies": np.repeat(part["copies"].to_numpy(), count),
                    "vector": np.repeat(np.array(packed, object), count)})

    coded = tables.materialize(classes.mapInPandas(
        code, "dims int, band int, key long, first_id long, copies long, vector binary"), "codes")
    # Buckets are small, so each task takes many.
    tasks = max(1, classes.count() * count // 50_000)
    bucket = ["dims", "band", "key"]

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        dims = len(part["vector"].iloc[0]) // 8
        turn = rotations(dims, count * width).T
        for (_, band, _, low, high), rows in part.groupby([*bucket, "low", "high"]).indices.items():
            if len(rows) < 2:
                continue
            rows = part.iloc[rows]
            unit = _unit(rows["vector"].tolist())
            turned = unit @ turn
            a, b = linked_pairs(unit, turned, cosine)
            side = rows["part"].to_numpy()
            keys = _keys(turned, count, width)
            # Each pair counts in its first common band, and in one block of it.
            fresh = ~(keys[a, :band] == keys[b, :band]).any(1) & ((low == high) | (side[a] != side[b]))
            a, b = a[fresh], b[fresh]
            if len(a):
                ids, copies = rows["first_id"].to_numpy(), rows["copies"].to_numpy()
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                on = links > 0
                labels = local_labels(len(ids), a, b)
                out.append(pd.DataFrame({"first_id": ids[on], "links": links[on].astype(np.int64), "other": ids[labels][on]}))
        return pd.concat(out) if out else pd.DataFrame({"first_id": [], "links": [], "other": []}, dtype="int64")

    links = tables.materialize(
        pair_blocks(coded, bucket, "first_id", leaf)
        .groupBy("dims", F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(tasks)).alias("task"))
        .applyInPandas(compare, "first_id long, links long, other long"), "links")
    joined = connected_components(links.select(F.col("first_id").alias("a"), F.col("other").alias("b")))
    groups = tables.materialize(
        classes.join(links.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
        .join(joined, F.col("first_id") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id")), "groups")
    member = df.withColumn("embedding", F.when(usable() & F.col("vec_id").isNotNull(), F.col("embedding")))
    return (member.join(groups, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
