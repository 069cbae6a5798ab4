"""Histogram gradient-boosted trees for two classes, in numpy.

Trees are complete and stored as flat arrays, so scoring a batch is a few
array look-ups per level. Training is for bounded samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``cut`` per inner node and ``leaf`` values, one row per tree."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15,
    bins: int = 64, smooth: float = 1.0, least: float = 1.0,
) -> Trees:
    """Boost ``trees`` trees on the logistic loss.

    Features are cut into ``bins`` quantile bins; a node's best split comes from
    the histograms of gradients and curvatures. Without rows, or with one class
    alone, the model is a constant.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (float(y.sum()) + 0.5) / (len(y) + 1)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, leaves)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    places = binned + np.arange(x.shape[1]) * bins
    total, n_features = np.full(len(y), model.base), x.shape[1]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            slot = ((node - first)[:, None] * (n_features * bins) + places).ravel()
            sums = [np.bincount(slot, np.repeat(w, n_features), width * n_features * bins)
                    .reshape(width, n_features, bins).cumsum(axis=2) for w in (slope, curve)]
            g, h = (s[:, :1, -1:] for s in sums)
            left_g, left_h = sums
            gain = (left_g**2 / (left_h + smooth) + (g - left_g)**2 / (h - left_h + smooth)
                    - g**2 / (h + smooth))
            gain[(left_h < least) | (h - left_h < least)] = 0
            for k in range(width):
                feature, place = np.unravel_index(np.argmax(gain[k]), gain[k].shape)
                if gain[k, feature, place] > 1e-9 and place < len(cuts[feature]):
                    model.feature[t, first + k] = feature
                    model.cut[t, first + k] = cuts[feature][place]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.cut[t, node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + smooth)
        model.leaf[t] = value
        total += value[leaf]
    return model
