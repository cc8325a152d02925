"""Gradient-boosted trees on binned values, for a yes-or-no label.

Every tree is complete to the same depth, so all of them lie in three flat
arrays and rows walk down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold``: one row per tree, inner nodes level by
    level. ``leaf``: one row per tree. ``base``: log-odds before any tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees = np.arange(len(self.feature))
        every = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(int(np.log2(self.feature.shape[1] + 1))):
            right = rows[every, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.leaf[trees, node - self.feature.shape[1]].sum(1) + self.base
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int = 60, depth: int = 4,
          bins: int = 64, rate: float = 0.15, smoothing: float = 5.0) -> Forest:
    """Fit a forest; a row counts as often as its weight says. With a single label,
    or no row at all, every prediction is the smoothed share of label 1."""
    n, width = rows.shape
    share = (weights @ labels + 0.5) / (weights.sum() + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or labels.min() == labels.max():
        return Forest(feature, threshold, leaf, base)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)], 1)
    score = np.full(n, base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = weights * (labels - p), weights * p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count = 2**level
            cell = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
            shape = (count, width, bins)
            g = np.bincount(cell, np.repeat(slope, width), count * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(curve, width), count * width * bins).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g**2 / (h + smoothing) + (all_g - g)**2 / (all_h - h + smoothing)
                    - all_g**2 / (all_h + smoothing))[:, :, :-1].reshape(count, -1)
            best = gain.argmax(1)
            at, cut = best // (bins - 1), best % (bins - 1)
            useful = gain[np.arange(count), best] > 1e-6
            first = count - 1
            feature[tree, first:first + count] = at
            threshold[tree, first:first + count] = np.where(useful, cuts[cut, at], np.inf)
            node = 2 * node + (useful[node] & (binned[np.arange(n), at[node]] > cut[node]))
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        leaf[tree] = rate * g / (h + smoothing)
        score += leaf[tree, node]
    return Forest(feature, threshold, leaf, base)
