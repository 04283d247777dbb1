"""Gradient-boosted trees for a yes-or-no label, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees that ask one question per level: feature > cut. A row's answers number its leaf."""
    offset: float
    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.offset)
        for questions, leaves in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for feature, cut in questions:
                leaf = 2 * leaf + (x[:, feature] > cut)
            total += leaves[leaf]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
              ridge: float = 1.0, cuts: int = 24) -> BoostedTrees:
    """Boost the log-loss; each level takes the question with the largest second-order gain."""
    share = float(np.clip(y.mean() if len(y) else 0.0, 1e-4, 1 - 1e-4))
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    if not len(y) or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, cuts + 1)[:-1])) for f in range(x.shape[1])]
    binned = [np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)]  # cuts below the value
    total = np.full(len(y), model.offset)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        leaf, questions = np.zeros(len(y), np.int64), []
        for level in range(depth):
            best = (-1.0, 0, 0)
            for f, e in enumerate(edges):
                shape, at = (2**level, len(e) + 1), leaf * (len(e) + 1) + binned[f]
                g, h = (np.bincount(at, v, shape[0] * shape[1]).reshape(shape).cumsum(1) for v in (slope, bend))
                below, above = (g**2 / (h + ridge), (g[:, -1:] - g)**2 / (h[:, -1:] - h + ridge))
                gain = (below + above).sum(0)[:-1]
                if len(gain) and gain.max() > best[0]:
                    best = (float(gain.max()), f, int(gain.argmax()))
            _, f, cut = best
            questions.append((f, float(edges[f][cut])))
            leaf = 2 * leaf + (binned[f] > cut)
        values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + ridge)
        total += values[leaf]
        model.trees.append((questions, values))
    return model
