"""Gradient-boosted trees on binned features, kept as flat arrays and walked for all rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: the feature and threshold of each inner node, and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, smooth: float = 2.0) -> BoostedTrees:
    """Boost logistic loss. Every level of a tree is one histogram per feature over all its nodes."""
    inner = (1 << depth) - 1
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), np.log(share / (1 - share)))
    if not len(rows):
        return model
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T)])
    total = np.full(len(rows), model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            gains = np.empty((len(cuts), width, BINS))
            for feature, column in enumerate(binned):
                cell = (node - first) * BINS + column
                left_slope, left_bend = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, bend))
                all_slope, all_bend = left_slope[:, -1:], left_bend[:, -1:]
                gains[feature] = (left_slope ** 2 / (left_bend + smooth) + (all_slope - left_slope) ** 2 / (all_bend - left_bend + smooth)
                                  - all_slope ** 2 / (all_bend + smooth))
            gains[:, :, -1] = 1e-9  # no split: everything goes left
            best = gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
            feature, cut = best // BINS, best % BINS
            model.features[tree, first:first + width] = feature
            model.thresholds[tree, first:first + width] = np.where(cut < BINS - 1, cuts[feature, np.minimum(cut, BINS - 2)], np.inf)
            own = node - first
            node = 2 * node + 1 + (binned[feature[own], np.arange(len(rows))] > cut[own])
        leaf = node - inner
        sums, bends = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        model.leaves[tree] = rate * sums / (bends + smooth)
        total += model.leaves[tree][leaf]
    return model
