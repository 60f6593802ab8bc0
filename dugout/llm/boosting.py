"""Histogram gradient-boosted trees for two classes, small enough to ship to every task.

Features are binned once, each level of a tree is grown from histograms of
gradients, and the trees are flattened into arrays of equal shape, so scoring
is a few numpy operations for each level and tree, or one SQL expression.
Fitting works on a sample that its caller bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node k of a tree leads to 2k+1, or to 2k+2 where the feature exceeds its threshold."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    def column(self, features: Sequence[Column]) -> Column:
        """The same probability as an expression of feature columns."""

        def walk(tree: int, node: int) -> Column:
            inner = self.feature.shape[1]
            if node >= inner:
                return F.lit(float(self.leaf[tree, node - inner]))
            if np.isinf(self.threshold[tree, node]):
                return walk(tree, 2 * node + 1)
            above = features[self.feature[tree, node]] > float(self.threshold[tree, node])
            return F.when(above, walk(tree, 2 * node + 2)).otherwise(walk(tree, 2 * node + 1))

        total = F.lit(self.base)
        for tree in range(len(self.feature)):
            total = total + walk(tree, 0)
        return 1 / (1 + F.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0, least: float = 1.0) -> Trees:
    """Boosted trees on the logistic loss.

    ``least`` is the smallest sum of second derivatives in a child.  With no
    rows, or rows of one class only, every score is near that class's share
    (0.5 with none).
    """
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    features = np.zeros((trees, inner), np.int64)
    thresholds, leaves = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not n:
        return Trees(base, features[:0], thresholds[:0], leaves[:0])
    edges = np.full((width, bins - 1), np.inf)
    for j in range(width):
        values = np.unique(rows[:, j])
        if len(values) >= bins:
            values = np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins)))
        edges[j, : len(values) - 1] = (values[1:] + values[:-1]) / 2
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], side="left") for j in range(width)], 1)
    slots = np.arange(width) * bins + binned
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = p - labels, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * bins + slots).ravel()
            histogram = lambda v: np.bincount(at, np.repeat(v, width), count * width * bins).reshape(count, width, bins)
            g, h = np.cumsum(histogram(gradient), 2), np.cumsum(histogram(curve), 2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            value = lambda a, b: a * a / (b + ridge)
            gain = value(g, h) + value(g_all - g, h_all - h) - value(g_all, h_all)
            gain[(h < least) | (h_all - h < least)] = 0
            gain = gain[:, :, :-1].reshape(count, -1)
            best = gain.argmax(1)
            split = gain[np.arange(count), best] > 1e-9
            features[t, first : first + count] = best // (bins - 1)
            thresholds[t, first : first + count] = np.where(split, edges[best // (bins - 1), best % (bins - 1)], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), features[t, node]] > thresholds[t, node])
        end = node - inner
        leaves[t] = -rate * np.bincount(end, gradient, inner + 1) / (np.bincount(end, curve, inner + 1) + ridge)
        total += leaves[t][end]
    return Trees(base, features, thresholds, leaves)
