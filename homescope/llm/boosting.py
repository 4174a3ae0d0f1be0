"""Gradient-boosted trees for two classes, small enough to fit on a sample and to send to every task."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Level-wise trees on binned features, fitted to the logistic loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, least: float = 5.0):
        self.rounds, self.depth, self.rate, self.least = rounds, depth, rate, least
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # feature and limit of each inner node, leaf values
        self.start = 0.0

    @staticmethod
    def _edges(column: np.ndarray) -> np.ndarray:
        """Limits of the bins, half-way between values that occur."""
        values = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        return np.pad((values[1:] + values[:-1]) / 2, (0, BINS - len(values)), constant_values=np.inf)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        if not len(labels):
            return self
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.start = float(np.log(rate / (1 - rate)))
        edges = np.stack([self._edges(column) for column in features.T], axis=1)
        bins = np.stack([np.searchsorted(edges[:, f], features[:, f], "left") for f in range(features.shape[1])], axis=1)
        margin = np.full(len(labels), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = labels - chance, chance * (1 - chance)
            node, split, limit = np.zeros(len(labels), np.int64), [], []
            for level in range(self.depth):
                nodes, best = 2 ** level, None
                for f in range(features.shape[1]):
                    cell = node * BINS + bins[:, f]
                    g, h = (np.cumsum(np.bincount(cell, w, nodes * BINS).reshape(nodes, BINS), axis=1) for w in (slope, curve))
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = np.where(np.minimum(h, rest_h) > 1e-3, g ** 2 / (h + self.least) + rest_g ** 2 / (rest_h + self.least), -1)
                    top = gain.argmax(1)
                    value = gain[np.arange(nodes), top]
                    if best is None:
                        best = value.copy(), np.full(nodes, f), top
                    better = value > best[0]
                    best[0][better], best[1][better], best[2][better] = value[better], f, top[better]
                _, feature, bin_ = best
                split.append(feature)
                limit.append(np.where(bin_ < BINS - 1, edges[np.minimum(bin_, BINS - 2), feature], np.inf))
                node = 2 * node + (bins[np.arange(len(node)), feature[node]] > bin_[node])
            leaf = self.rate * np.bincount(node, slope, 2 ** self.depth) / (np.bincount(node, curve, 2 ** self.depth) + self.least)
            self.trees.append((np.concatenate(split), np.concatenate(limit), leaf))
            margin += leaf[node]
        return self

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of class 1."""
        total, rows = np.full(len(features), self.start), np.arange(len(features))
        for feature, limit, leaf in self.trees:
            node = np.zeros(len(features), np.int64)
            for level in range(self.depth):
                at = node + 2 ** level - 1
                node = 2 * node + (features[rows, feature[at]] > limit[at])
            total += leaf[node]
        return total
