"""Gradient-boosted trees with monotonic constraints, kept as numpy node arrays.

Training takes a bounded sample in memory; scoring walks all trees for all rows
with whole-array steps, so the model is a handful of small arrays that travel
to the tasks in a closure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: the children of node ``i`` are ``2i+1`` and ``2i+2``.

    ``feature`` and ``threshold`` have one row for each tree and one column for
    each inner node; a row goes right if its value is above the threshold.
    ``leaf`` holds the log-odds that each tree's bottom nodes add to ``base``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, n_trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, penalty: float = 1.0, min_rows: int = 20) -> Trees:
    """Fit ``y`` (0 or 1) by logistic loss.

    ``monotone`` has -1, 0 or 1 for each feature: the score may only fall, do
    as it likes, or only rise as the feature grows. A split that would break
    this is not taken, and both sides are kept on their side of its midpoint
    further down.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left")
                       for c, column in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(y), base)
    inner = 2 ** depth - 1
    feature = np.zeros((n_trees, inner), np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    leaf = np.zeros((n_trees, inner + 1))
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = _best_split(binned[rows], gradient[rows], weight[rows], cuts, monotone,
                               penalty, min_rows, low[at], high[at])
            left, right = 2 * at + 1, 2 * at + 2
            low[[left, right]], high[[left, right]] = low[at], high[at]
            if best is None:
                node[rows] = left
                continue
            column, cut, middle = best
            feature[tree, at], threshold[tree, at] = column, cuts[column][cut]
            if monotone[column] > 0:
                high[left] = low[right] = middle
            elif monotone[column] < 0:
                low[left] = high[right] = middle
            node[rows] = np.where(binned[rows, column] > cut, right, left)
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, weight, inner + 1)
        leaf[tree] = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        margin += leaf[tree][node - inner]
    return Trees(base, feature, threshold, leaf)


def _best_split(binned, gradient, weight, cuts, monotone, penalty, min_rows, low, high):
    """``(feature, cut index, midpoint of both sides' values)`` of most gain, or None."""
    best, found = 1e-6, None
    value = lambda g, h: np.clip(g / (h + penalty), low, high)
    gain = lambda g, h: 2 * g * value(g, h) - (h + penalty) * value(g, h) ** 2
    g_all, h_all = gradient.sum(), weight.sum()
    for column, edges in enumerate(cuts):
        n = len(edges)
        if not n or len(binned) < 2 * min_rows:
            continue
        count = np.cumsum(np.bincount(binned[:, column], minlength=n + 1))[:n]
        g = np.cumsum(np.bincount(binned[:, column], gradient, n + 1))[:n]
        h = np.cumsum(np.bincount(binned[:, column], weight, n + 1))[:n]
        left, right = value(g, h), value(g_all - g, h_all - h)
        gains = gain(g, h) + gain(g_all - g, h_all - h) - gain(g_all, h_all)
        allowed = ((count >= min_rows) & (len(binned) - count >= min_rows)
                   & (monotone[column] * (right - left) >= 0))
        gains = np.where(allowed, gains, 0)
        at = int(gains.argmax())
        if gains[at] > best:
            best, found = gains[at], (column, at, (left[at] + right[at]) / 2)
    return found
