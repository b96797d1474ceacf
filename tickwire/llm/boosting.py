"""Histogram gradient-boosted trees for two classes, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickwire.llm.training import sigmoid


@dataclass
class Trees:
    """Complete binary trees of one depth; node i has the children 2i+1 and 2i+2."""

    start: float
    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); a value above it goes right
    leaf: np.ndarray       # (trees, leaves)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row: all rows descend a tree together."""
        raw, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            raw += leaf[node - inner]
        return sigmoid(raw)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64,
              l2: float = 1.0, min_weight: float = 2.0) -> Trees:
    """Fit by second-order boosting on histograms of up to ``bins`` quantiles a feature.

    Without rows every prediction is one half; with one class only, near it.
    """
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1)
             for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1)
    out = Trees(float(np.log(share / (1 - share))), np.zeros((trees, 2**depth - 1), np.int64),
                np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth)))
    raw = np.full(n, out.start)
    columns = np.arange(width)
    for t in range(trees):
        p = sigmoid(raw)
        slope, weight = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count = 2**level
            cell = ((node[:, None] * width + columns) * bins + binned).ravel()
            left_s, left_w = (np.bincount(cell, np.repeat(v, width), count * width * bins)
                              .reshape(count, width, bins).cumsum(2) for v in (slope, weight))
            all_s, all_w = left_s[:, :, -1:], left_w[:, :, -1:]
            gain = (left_s**2 / (left_w + l2) + (all_s - left_s)**2 / (all_w - left_w + l2) - all_s**2 / (all_w + l2))
            gain[(left_w < min_weight) | (all_w - left_w < min_weight)] = 0
            best = gain.reshape(count, -1).argmax(1)
            feature, split = best // bins, best % bins
            useful = gain.reshape(count, -1).max(1) > 1e-9
            split = np.where(useful, split, bins)
            at = slice(count - 1, 2 * count - 1)
            out.feature[t, at] = feature
            out.threshold[t, at] = [edges[f][s] if ok else np.inf for f, s, ok in zip(feature, split, useful)]
            node = 2 * node + (binned[np.arange(n), feature[node]] > split[node])
        sums, weights = (np.bincount(node, v, 2**depth) for v in (slope, weight))
        out.leaf[t] = -rate * sums / (weights + l2)
        raw += out.leaf[t][node]
    return out
