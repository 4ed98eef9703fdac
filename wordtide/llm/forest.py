"""A small random forest in numpy: trained on the driver, applied inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    feature: np.ndarray      # -1 at a leaf
    threshold: np.ndarray
    below: np.ndarray        # next node if the value is at most the threshold
    above: np.ndarray
    chance: np.ndarray       # share of positive examples


Forest = list[Tree]


def _grow_tree(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int, least: int) -> Tree:
    nodes: list[list[float]] = []

    def grow(rows: np.ndarray, deep: int) -> int:
        at, share = len(nodes), y[rows].mean()
        nodes.append([-1, 0.0, 0, 0, share])
        best = (share * (1 - share) * len(rows) - 1e-9, -1, 0.0)
        if deep and 0 < share < 1:
            for f in rng.choice(x.shape[1], -(-x.shape[1] // 3), replace=False):
                values = x[rows, f]
                order = np.argsort(values, kind="stable")
                v, ones = values[order], np.cumsum(y[rows][order])
                n = np.arange(1, len(v))
                left, right = ones[:-1] / n, (ones[-1] - ones[:-1]) / (len(v) - n)
                mixed = left * (1 - left) * n + right * (1 - right) * (len(v) - n)
                mixed[(v[1:] == v[:-1]) | (n < least) | (len(v) - n < least)] = np.inf
                if len(mixed) and mixed.min() < best[0]:
                    i = int(mixed.argmin())
                    best = (mixed[i], int(f), (v[i] + v[i + 1]) / 2)
        if best[1] >= 0:
            low = x[rows, best[1]] <= best[2]
            nodes[at][:4] = [best[1], best[2], grow(rows[low], deep - 1), grow(rows[~low], deep - 1)]
        return at

    grow(rng.integers(0, len(y), len(y)), depth)
    table = np.array(nodes, float)
    return Tree(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4])


def train_forest(x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 10, least: int = 3, seed: int = 7) -> Forest:
    """Trees on bootstrap samples of the rows of `x`, each split over a few random features."""
    rng = np.random.default_rng(seed)
    return [_grow_tree(x, y.astype(float), rng, depth, least) for _ in range(trees)]


def chances(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Mean share of positives over the trees, for each row of `x`."""
    total = np.zeros(len(x))
    for tree in forest:
        at = np.zeros(len(x), int)
        while (inner := tree.feature[at] >= 0).any():
            low = x[np.arange(len(x)), tree.feature[at]] <= tree.threshold[at]
            at = np.where(inner, np.where(low, tree.below[at], tree.above[at]), at)
        total += tree.chance[at]
    return total / len(forest)
