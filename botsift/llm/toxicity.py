"""Toxic passages as maximum-scoring segments of word log-odds.

Words get the log-odds of standing in toxic rather than clean documents, with a
Dirichlet prior that holds rare words near zero. A word that was never seen is
judged by its first letters, which also covers inflected forms. In one linear
scan per document, all segments whose summed score can't be raised by making
them longer or shorter are found; a constant cost per word keeps them short.
Extreme-value theory says how likely chance makes such a segment in a clean text
of the same length. The evidence of all segments adds up to the document's, and
a logistic curve turns it into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from botsift import tables
from botsift.llm.recent import Recent

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings that stand for unseen words, longest first.
BEGINNINGS = (5, 4)
#: Cost of a word within a segment.
COST = 0.5
#: Texts that a task holds as Python objects at once.
TEXTS = 500


def terms(word: str) -> list[str]:
    """The word itself, then its beginnings, marked by a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    scores: dict[str, float]
    decay: float  # lambda and K of the extreme-value distribution
    scale: float
    slope: float = 1.0
    offset: float = 0.0

    def word_score(self, word: str) -> float:
        return next((self.scores[t] for t in terms(word) if t in self.scores), 0.0)

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """-log of the chance of each segment's score in a clean text, summed and damped."""
        total = 0.0
        for *_, score in segments:
            expected = self.scale * n_words * math.exp(-self.decay * score)
            total -= math.log(-math.expm1(-expected)) if expected > 1e-300 else -690.0
        return math.log1p(total)

    def probability(self, evidence):
        return 1 / (1 + np.exp(-(self.slope * evidence + self.offset)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: first position, end position (exclusive) and score.

    Linear: every candidate links to the last one before it that starts lower,
    so no candidate is passed over twice.
    """
    after = np.cumsum(scores)
    found: list[list] = []  # start, end, sum before, sum at the end, link
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, float(after[i] - scores[i]), float(after[i])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append([start, i + 1, low, high, j])
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
    return [(start, end, high - low) for start, end, low, high, _ in found]


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.known = Recent(lambda word: model.word_score(word) - COST, megabytes=40)

    def segments(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Segments in words, and the number of words."""
        words = WORD.findall(text.lower()) if text else []
        scores = np.fromiter(map(self.known.__getitem__, words), float, len(words))
        return maximal_segments(scores) if (scores > 0).any() else [], len(words)


def _decay(chance: np.ndarray, scores: np.ndarray) -> float:
    """The positive root of sum(chance * exp(x * scores)) = 1."""
    low, high = 0.0, 1.0
    total = lambda x: float(chance @ np.exp(np.minimum(x * scores, 700)))
    while total(high) < 1 and high < 64:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if total(middle) < 1 else (low, middle)
    return max(high, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method with a slight ridge."""
    features, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + np.eye(2) * 0.1
        weights -= np.linalg.solve(hessian, features.T @ (p - y) + 0.1 * weights)
    return float(weights[0]), float(weights[1])


def _sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of about ``most`` labelled documents, picked by a hash of their id.

    The labels are picked first. They are few enough to go to every task, so the texts of other documents never move.
    """
    labels = labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null")
    share = min(1.0, most / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").where("text is not null")
    return tables.materialize(texts.join(F.broadcast(picked), "doc_id").select("text", "toxic"), "labelled")


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 40_000, max_terms: int = 50_000,
        prior: float = 1000.0, significance: float = 4.0) -> ToxicityModel:
    """Learn from the documents ``doc_id``, ``text`` that ``labels`` has as ``toxic`` (0 or 1); rows with null are left out.

    About ``max_documents`` of them are read, and the ``max_terms`` most significant terms kept. ``prior`` is the
    weight of the Dirichlet prior in words. Without toxic or without clean
    documents, every text gets the share of toxic ones as its score.
    """
    sample = _sample(docs, labels, max_documents)

    def count(batches):
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                # A document counts once per term, so repeated lines weigh no more than one.
                found = Counter(t for text in texts for t in {t for w in set(WORD.findall(text.lower())) for t in terms(w)})
                found[""] = sum(found.values())
                yield pd.DataFrame({"term": found.keys(), "toxic": int(toxic), "n": found.values()})

    in_toxic = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic")
    counts = (sample.mapInPandas(count, "term string, toxic int, n long").groupBy("term")
              .agg(F.sum("n").alias("n"), in_toxic).withColumn("clean", F.col("n") - F.col("toxic")))
    whole = counts.where("term = ''").first()
    if whole is None or not whole["toxic"] or not whole["clean"]:
        part = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel({}, 1.0, 1.0, 0.0, math.log((part + 1e-3) / (1 - part + 1e-3)))

    mass = F.col("n") * (prior / whole["n"])  # of the prior, shared out by frequency
    odds = lambda side: F.ln((F.col(side) + mass) / (whole[side] + prior - F.col(side) - mass))
    # Signed root of the likelihood ratio against equal frequency; unlike a spread, it holds for zero counts.
    gain = sum(F.when(F.col(side) > 0, F.col(side) * F.ln(F.col(side) / (F.col("n") * (whole[side] / whole["n"])))).otherwise(0.0)
               for side in ("toxic", "clean"))
    table = (counts.where("term != ''").withColumn("score", odds("toxic") - odds("clean"))
             .withColumn("z", F.sqrt(F.greatest(2 * gain, F.lit(0.0))))
             .withColumn("chance", (F.col("clean") + mass) / (whole["clean"] + prior))
             .where(F.col("z") >= significance).orderBy(F.desc("z"), "term").limit(max_terms).toPandas())
    words = table[~table["term"].str.endswith("*")]
    chance, scores = words["chance"].to_numpy(), words["score"].to_numpy() - COST
    decay = _decay(np.append(chance, max(0.0, 1 - chance.sum())), np.append(scores, -COST))
    model = ToxicityModel(dict(zip(table["term"], table["score"])), decay, 1.0)

    def best(batches):
        scorer = _Scorer(model)
        for batch in batches:
            found = [scorer.segments(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"].astype("int32"), "words": [n for _, n in found],
                                "scores": [[s[2] for s in segments] for segments, _ in found]})

    seen = sample.mapInPandas(best, "toxic int, words long, scores array<double>").toPandas()
    clean = seen[(seen["toxic"] == 0) & (seen["words"] > 0)]
    top = clean["scores"].map(lambda s: max(s, default=0.0)) if len(clean) else pd.Series([0.0])
    model.scale = len(top) / max(1e-9, float((clean["words"] * np.exp(-decay * top)).sum()))
    x = np.array([model.evidence([(0, 0, s) for s in scores], n) for scores, n in zip(seen["scores"], seen["words"])])
    model.slope, model.offset = _logistic(x, seen["toxic"].to_numpy(float))
    return model


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``: ``score`` (0 to 1) and ``passages`` (start, end, score) of each whole text.

    Starts and ends are character positions in the lower-cased text. Null and
    empty texts have no passages and the lowest score. A column ``toxicity`` is replaced.
    """

    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])

    def scored(scorer: _Scorer, value: str | None) -> dict:
        segments, n = scorer.segments(value)
        at = [m.span() for m in WORD.finditer(value.lower())] if segments else []
        return {"score": float(model.probability(model.evidence(segments, n))),
                "passages": [{"start": at[a][0], "end": at[b - 1][1], "score": s} for a, b, s in segments]}

    @F.arrow_udf("struct<score: double, passages: array<struct<start: int, end: int, score: double>>>")
    def run(texts: pa.Array) -> pa.Array:
        scorer = _Scorer(model)
        # Few texts at a time, as their words and passages take far more memory as Python objects.
        parts = [pa.array([scored(scorer, value) for value in texts.slice(at, TEXTS).to_pylist()], kind)
                 for at in range(0, len(texts), TEXTS)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    # Not evaluated again for a filter on the score.
    return df.withColumn("toxicity", run.asNondeterministic()(F.col(f"`{text}`")))
