"""Exact Jaccard self-join on word shingles, as a join in a metric space.

One minus the Jaccard similarity is a distance, so the triangle inequality
bounds where a document's neighbours can lie. The join has four steps.

1. Documents with equal sets form one class; one document stands for it.
2. Two linked documents share most of their shingles. So among the first few
   shingles of each, in one fixed order, they share several. Documents that
   share too few with all others have no neighbour and leave. The rest gather
   around pivots, the first document of each shared shingle. One between two
   pivots joins both cells, so linked documents always meet in one.
3. Each document is compared with the pivot it shares most with. Cells whose
   documents are connected by then are done.
4. A cell too large for one task is cut by further pivots: each document goes to
   the nearest, and by the triangle inequality also to every other one that a
   neighbour of it may be nearest to. Cells are cut again while that saves work;
   then the documents in them are compared, in blocks of bounded size.

Nothing is estimated: every pair of different sets that may be linked is
compared or ruled out by the bounds above.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh3_64_intdigest

from botsift import tables
from botsift.llm.blocks import Rounds, drop_listed, keep_listed, pair_blocks
from botsift.llm.components import connected_components, local_labels

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Counters of shingles, which share them by hash. Only their number is bounded: every document is counted.
COUNTERS = 2**18
#: Documents compared in one task.
LEAF = 2000
PIVOTS = 16
#: Bits by which documents with a common shingle are brought together. Different shingles that agree in them only add comparisons.
KEY_BITS = 40


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a whole text.

    A-Z count as lower case; words are separated by space, tab, line feed,
    vertical tab, form feed and carriage return. A text with fewer words has
    one shingle, all its words; a text without words has none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    # Many words of large collections occur once, so hashing each is cheaper than keeping hashes.
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) * _MIX[1]
    size = min(size, len(words))
    n = len(words) - size + 1 if size else 0
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out ^= out >> np.uint64(31)
        out *= _MIX[0]
        out += hashes[k:k + n]
    out ^= out >> np.uint64(32)
    out *= _MIX[0]
    out.sort()
    return out[np.insert(out[1:] != out[:-1], 0, True)[:n]].view(np.int64)


def _sets(df: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles, fingerprint of the set, and its first shingles, rarest first."""

    def first(found: np.ndarray) -> np.ndarray:
        n = len(found)
        found = found[np.lexsort((found, counts[found & (COUNTERS - 1)]))]
        return found[:n - (n * percent + 99) // 100 + 1 + n // 10]

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = [shingles(t, size) for t in part.column("text").to_pylist()]
                heads = [first(f) & ((1 << KEY_BITS) - 1) for f in found]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(map(len, found), pa.int64()),
                    pa.array([hashlib.blake2b(f.tobytes(), digest_size=16).digest() for f in found], pa.binary()),
                    _lists(heads)],
                    ["doc_id", "n_shingles", "fingerprint", "first"])

    return df.mapInArrow(run, "doc_id long, n_shingles long, fingerprint binary, first array<long>")


def shingle_counts(df: DataFrame, size: int) -> np.ndarray:
    """How many documents have the shingles of each counter, over all documents.

    The counts only shape the order in which shingles are looked at, never the result.
    """
    def count(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = [shingles(t, size) for t in batch.slice(at, 1000).column("text").to_pylist()]
                counts += np.bincount(np.concatenate(found) & (COUNTERS - 1), minlength=COUNTERS)
        parts = counts.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), _lists(list(parts))], ["part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [np.sum(list(rows["counts"]), axis=0)]})

    schema = "part int, counts array<long>"
    parts = df.select("text").mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema).orderBy("part").collect()
    return np.array([row["counts"] for row in parts], np.int64).ravel() if parts else np.zeros(COUNTERS, np.int64)


def _overlap(sets: list[np.ndarray]):
    """Function that gives the size of set ``i``'s intersection with every set."""
    lengths = np.array([len(s) for s in sets])
    values, dense = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    mark = np.zeros(len(values), np.int64)

    def run(i: int) -> np.ndarray:
        own = dense[starts[i]:starts[i] + lengths[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[dense], starts)
        mark[own] = 0
        return shared

    return lengths, run


def link_block(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked documents among ``sets`` (non-empty, distinct).

    Each document in turn is a pivot. Those it links to need no further look,
    unless one that it doesn't link to lies so near that they may link to it.
    """
    lengths, overlap = _overlap(sets)
    alive, links = np.ones(len(ids), bool), []
    for i in range(len(ids)):
        if not alive[i]:
            continue
        alive[i] = False
        shared = overlap(i)
        union = lengths + lengths[i] - shared
        near = 100 * shared >= percent * union
        links += [(ids[i], other) for other in ids[near & alive]]
        distance = 1 - shared / union
        if (far := alive & ~near).any():
            alive &= ~near | (distance + 1 - percent / 100 + 1e-9 >= distance[far].min())
        else:
            break
    return links


def _lists(rows: list[np.ndarray], kind=np.int64) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *rows]))


def _homes(percent: int):
    """Cells that a document belongs to: its nearest pivot's, and those where a neighbour of it may be."""
    window = 2 * (1 - percent / 100) + 1e-9

    @F.pandas_udf("array<int>")
    def run(found: pd.Series, pivots: pd.Series) -> pd.Series:
        out = []
        for own, others in zip(found, pivots):
            shared = np.array([np.intersect1d(own, p, assume_unique=True).size for p in others])
            distance = 1 - shared / (len(own) + np.array([len(p) for p in others]) - shared)
            out.append(np.flatnonzero(distance <= distance.min() + window))
        return pd.Series(out)

    return run("found", "pivots")


def _cut(cells: DataFrame, members: DataFrame, leaf: int, percent: int) -> DataFrame:
    """Cut cells larger than ``leaf`` by pivots, as long as that saves comparisons.

    Takes and returns ``cell`` and ``doc_id``; ``members`` has the shingles of each document as ``found``.
    """
    done = None
    while True:
        sizes = tables.materialize(cells.groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > leaf), "sizes")
        small = cells.join(sizes, "cell", "left_anti")
        done = small if done is None else done.union(small)
        if sizes.isEmpty():
            return done
        large = cells.join(sizes, "cell").join(members, "doc_id")
        order = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id")
        pivots = (large.withColumn("at", F.row_number().over(order)).where(F.col("at") <= PIVOTS)
                  .groupBy("cell").agg(F.collect_list("found").alias("pivots")))
        parts = tables.materialize(large.join(pivots, "cell").select("cell", "size", "doc_id", F.explode(_homes(percent)).alias("home")), "cut")
        work = parts.groupBy("cell", "size", "home").count().groupBy("cell", "size").agg(F.sum(F.col("count") * F.col("count")).alias("work"))
        worth = tables.materialize(work.where(F.col("work") < 0.7 * F.col("size") * F.col("size")).select("cell"), "worth")
        done = done.union(cells.join(sizes, "cell", "left_semi").join(worth, "cell", "left_anti"))
        cells = parts.join(worth, "cell", "left_semi").select(F.xxhash64("cell", "home").alias("cell"), "doc_id")


def _linked_to_pivot(members: DataFrame, percent: int) -> DataFrame:
    """Links of documents to their ``pivot``, where they are similar enough. A pivot's set goes to its documents, whose sets move once."""

    @F.pandas_udf("boolean")
    def similar(found: pd.Series, other: pd.Series) -> pd.Series:
        shared = np.array([np.intersect1d(a, b, assume_unique=True).size for a, b in zip(found, other)], np.int64)
        return pd.Series(100 * shared >= percent * (found.map(len).to_numpy(np.int64) + other.map(len).to_numpy(np.int64) - shared), dtype=bool)

    chosen = members.where("pivot is not null")
    pivots = keep_listed(members.select("doc_id", "found"), tables.materialize(
        chosen.select(F.col("pivot").alias("doc_id")).distinct(), "pivots"), "doc_id")
    return (chosen.join(pivots.select(F.col("doc_id").alias("pivot"), F.col("found").alias("other")), "pivot")
            .where(similar("found", "other")).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))


def similar_groups(df: DataFrame, size: int = 5, percent: int = 75, leaf: int = LEAF) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``percent`` % or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links. Null and blank texts have no
    shingles and link with nothing. Repeated rows are repeated in the result; a
    row without ``doc_id`` has no component and links nothing.
    """
    df = df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    stored = Rounds(df.sparkSession, "shingles")
    sets = stored.store(_sets(df, shingle_counts(df, size), size, percent))
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    classes = tables.materialize(usable.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")

    # Shingles that stand first in two or more classes, and the documents that have enough of them.
    # Copies are listed by id alone, so that the shingles of all others stay where they are until they are dealt by value.
    copies = tables.materialize(usable.join(classes, "fingerprint").where("doc_id != first_id").select("doc_id").distinct(), "copies")
    shared = tables.materialize(
        drop_listed(usable.select("doc_id", "first"), copies, "doc_id")
        .select("doc_id", F.explode("first").alias("shingle"))
        .withColumn("least", F.min("doc_id").over(Window.partitionBy("shingle")))
        .withColumn("most", F.max("doc_id").over(Window.partitionBy("shingle")))
        .where("least < most").select("doc_id", "shingle"), "shared")
    # The lists of shingles have done their work and are removed.
    sets = stored.store(sets.drop("first"))
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    live = (shared.groupBy("doc_id").count().join(usable.select("doc_id", "n_shingles").distinct(), "doc_id")
            .where(F.col("count") > F.floor(F.col("n_shingles") * percent / 1000)).select("doc_id"))
    # The pivot of a shingle is the first document that has it. Two linked documents share a shingle, so both are in its cell.
    near = tables.materialize(
        shared.join(live, "doc_id", "left_semi")
        .select("doc_id", F.min("doc_id").over(Window.partitionBy("shingle")).alias("cell"))
        .groupBy("doc_id", "cell").agg(F.count("*").alias("common")), "near")

    @F.arrow_udf("array<long>")
    def found(texts: pa.Array) -> pa.Array:
        return _lists([shingles(t, size) for t in texts.to_pylist()])

    # A document alone in its cells has nothing to be compared with.
    near = near.join(near.where("doc_id != cell").select("cell").distinct(), "cell", "left_semi")
    pivots = F.max_by("cell", F.when(F.col("doc_id") != F.col("cell"), F.struct("common", -F.col("cell")))).alias("pivot")
    listed = tables.materialize(near.groupBy("doc_id").agg(pivots), "listed")
    members = tables.materialize(
        keep_listed(df, listed.select("doc_id"), "doc_id").dropDuplicates(["doc_id"]).join(listed, "doc_id")
        .select("doc_id", "pivot", found("text").alias("found")), "members")
    # Most documents are linked to the pivot with which they have most in common. What that connects needs no more comparing,
    # so only cells in which unconnected documents meet are left.
    close = tables.materialize(_linked_to_pivot(members, percent), "close")
    parts = connected_components(close)
    part = F.coalesce("component", "doc_id")
    open_cells = (near.join(parts, F.col("doc_id") == F.col("node"), "left").groupBy("cell")
                  .agg(F.min(part).alias("least"), F.max(part).alias("most")).where("least < most").select("cell"))
    near = tables.materialize(near.join(open_cells, "cell", "left_semi").select("doc_id", "cell"), "open")
    members = members.select("doc_id", "found")
    cells = tables.materialize(_cut(near, members, leaf, percent), "cells")
    tasks = max(1, cells.count() // leaf)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, rows in part.groupby(["cell", "low", "high"]):
            rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
            links += link_block(rows["doc_id"].to_numpy(), list(rows["found"]), percent)
        # What a task's links connect takes one link per document, however many cells they share.
        ids, ends = np.unique(np.array(links, np.int64).reshape(-1, 2), return_inverse=True)
        ends = ends.reshape(-1, 2)
        first = ids[local_labels(len(ids), ends[:, 0], ends[:, 1])] if len(ids) else ids
        return pd.DataFrame({"a": first, "b": ids})[first != ids]

    # Cells are mostly small, so a task takes many. Two parts that meet are compared whole: none needs a block of its own.
    links = (pair_blocks(cells, ["cell"], "doc_id", leaf).where("parts = 1 or low < high").join(members, "doc_id")
             .groupBy(F.pmod(F.xxhash64("cell", "low", "high"), F.lit(tasks)).alias("task"))
             .applyInPandas(compare, "a long, b long"))
    joined = tables.materialize(connected_components(links.union(close)), "joined")
    groups = tables.materialize(
        classes.join(joined, F.col("first_id") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")), "groups")
    return (sets.select("doc_id", "n_shingles", "fingerprint").join(groups, "fingerprint", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
