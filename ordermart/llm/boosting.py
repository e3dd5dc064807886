"""Gradient-boosted trees for two classes on dense features, and isotonic
calibration, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Levels of a tree, and values that a feature is sorted into.
DEPTH, BINS = 3, 32


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees of ``DEPTH`` levels.  A row goes right in a node if
    its feature is at least the limit; limits are infinite where a node does
    not part its rows."""

    base: float
    features: np.ndarray  # (trees, nodes)
    limits: np.ndarray
    leaves: np.ndarray  # (trees, leaves)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds of every row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] >= limit[node])
            total += leaf[node - (len(leaf) - 1)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 60, rate: float = 0.15,
              shrink: float = 2.0) -> BoostedTrees:
    """Newton boosting of the weighted logistic loss.  Weights should average
    about 1, since ``shrink`` is added to every sum of curvatures."""
    rows, width = x.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T)], 1)
    offset = np.arange(width) * BINS
    share = float(np.clip(weight @ y / weight.sum(), 1e-6, 1 - 1e-6))
    base = float(np.log(share / (1 - share)))
    margin, nodes = np.full(rows, base), 2 ** DEPTH - 1
    features, limits = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
    leaves = np.zeros((trees, nodes + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = weight * (p - y), weight * p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(DEPTH):
            first, held = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (width * BINS) + offset + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), held * width * BINS).reshape(held, width, BINS)
                    for v in (slope, curve))
            below_g, below_h = g.cumsum(2)[:, :, :-1], h.cumsum(2)[:, :, :-1]
            all_g, all_h = g.sum(2)[:, :, None], h.sum(2)[:, :, None]
            gain = (below_g ** 2 / (below_h + shrink) + (all_g - below_g) ** 2 / (all_h - below_h + shrink)
                    - all_g ** 2 / (all_h + shrink)).reshape(held, -1)
            best = gain.argmax(1)
            feature, bin_ = best // (BINS - 1), best % (BINS - 1)
            features[t, first:first + held] = feature
            for k in np.flatnonzero(gain[np.arange(held), best] > 1e-9):
                if bin_[k] < len(edges[feature[k]]):
                    limits[t, first + k] = edges[feature[k]][bin_[k]]
            node = 2 * node + 1 + (x[np.arange(rows), features[t, node]] >= limits[t, node])
        leaf = node - nodes
        leaves[t] = -rate * np.bincount(leaf, slope, nodes + 1) / (np.bincount(leaf, curve, nodes + 1) + shrink)
        margin += leaves[t, leaf]
    return BoostedTrees(base, features, limits, leaves)


def fit_isotonic(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Margins and the probabilities there: the rising curve closest to the
    labels, by pooling neighbours that fall.  Half a row of either label at
    the curve's mean keeps the ends off 0 and 1."""
    order = np.argsort(margin, kind="stable")
    pools: list[list[float]] = []  # sum of weights, of labels, of margins
    for m, label, w in zip(margin[order], y[order], weight[order]):
        pools.append([w, w * label, w * m])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools)
    mean = weight @ y / weight.sum()
    return total[:, 2] / total[:, 0], (total[:, 1] + mean) / (total[:, 0] + 1)
