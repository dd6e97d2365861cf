"""Histogram gradient-boosted trees for small feature tables, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees: node i has the children 2i + 1 and 2i + 2.

    ``feature`` and ``cut`` are (trees, inner nodes); ``leaf`` is (trees, leaves). A row goes right
    where its feature is above the cut.
    """

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> Trees:
    """Logistic boosting on quantile bins. Without rows of both labels, no tree is grown.

    The base is the log-odds of label 1 with one imagined row of each label, 0 without any rows.
    """
    base = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    inner = 2**depth - 1
    if len(np.unique(labels)) < 2:
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    count, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    margin = np.full(count, base)
    trees = []
    for _ in range(rounds):
        chance = sigmoid(margin)
        slope, curve = labels - chance, chance * (1 - chance)
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(count, int)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = (cells + (node - first)[:, None] * width * bins).ravel()
            size = nodes * width * bins
            g, h = (np.bincount(at, np.repeat(x, width), size).reshape(nodes, width, bins).cumsum(2) for x in (slope, curve))
            gain = g**2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge) - g[..., -1:] ** 2 / (h[..., -1:] + ridge)
            gain[(h < 1e-3) | (h[..., -1:] - h < 1e-3)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for k, (f, b) in enumerate(zip(best // bins, best % bins)):
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    feature[first + k], cut[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(count), feature[node]] > cut[node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf = rate * g / (h + ridge)
        margin += leaf[node - inner]
        trees.append((feature, cut, leaf))
    return Trees(base, *(np.stack(x) for x in zip(*trees)))


def margins(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Sum of the leaves that each row reaches; all rows walk down a tree together."""
    total, index = np.full(len(rows), trees.base), np.arange(len(rows))
    for feature, cut, leaf in zip(trees.feature, trees.cut, trees.leaf):
        node = np.zeros(len(rows), int)
        while len(rows) and node[0] < len(feature):
            node = 2 * node + 1 + (rows[index, feature[node]] > cut[node])
        total += leaf[node - len(feature)]
    return total
