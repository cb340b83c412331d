"""Small gradient-boosted trees whose decisions are written as SQL expressions."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS, RATE, SPLITS, MIN_ROWS, DAMPING = 30, 0.3, 8, 5, 1.0

#: A leaf's value, or (feature, limit, branch up to the limit, branch above it).
Node = float | tuple[int, float, "Node", "Node"]


@dataclass
class Trees:
    """Sum of trees on the log-odds scale."""

    start: float
    trees: list[Node] = field(default_factory=list)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.start + sum((_values(t, features) for t in self.trees), np.zeros(len(features)))

    def probability(self, features: Column) -> Column:
        """The same as an expression over an array column of features."""
        total = F.lit(self.start)
        for tree in self.trees:
            total = total + _expression(tree, features)
        return 1 / (1 + F.exp(-total))


def _values(node: Node, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, tuple):
        return np.full(len(features), node)
    feature, limit, low, high = node
    return np.where(features[:, feature] <= limit, _values(low, features), _values(high, features))


def _expression(node: Node, features: Column) -> Column:
    if not isinstance(node, tuple):
        return F.lit(node)
    feature, limit, low, high = node
    return F.when(features[feature] <= limit, _expression(low, features)).otherwise(_expression(high, features))


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> Node:
    """The tree that lowers the loss most, one split at a time."""
    leaf = float(RATE * slope.sum() / (curve.sum() + DAMPING))
    best, choice = slope.sum() ** 2 / (curve.sum() + DAMPING) + 1e-6, None
    for feature in range(x.shape[1]) if depth else ():
        for limit in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, SPLITS + 1)[:-1], method="lower")):
            low = x[:, feature] <= limit
            if min(low.sum(), (~low).sum()) < MIN_ROWS:
                continue
            gain = sum(slope[side].sum() ** 2 / (curve[side].sum() + DAMPING) for side in (low, ~low))
            if gain > best:
                best, choice = gain, (feature, float(limit), low)
    if choice is None:
        return leaf
    feature, limit, low = choice
    return feature, limit, _grow(x[low], slope[low], curve[low], depth - 1), _grow(x[~low], slope[~low], curve[~low], depth - 1)


def fit_trees(x: np.ndarray, y: np.ndarray, depth: int = 3) -> Trees:
    """Boosted trees for labels 0 and 1."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = Trees(float(np.log(share / (1 - share))))
    odds = np.full(len(y), model.start)
    for _ in range(ROUNDS if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-odds))
        tree = _grow(x, y - p, p * (1 - p), depth)
        model.trees.append(tree)
        odds += _values(tree, x)
    return model
