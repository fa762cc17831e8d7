"""A small decision tree classifier (based on Quinlan's C4.5) evaluated as a Spark expression, even within arrays."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def _entropy(positives: np.ndarray | int, total: np.ndarray | int) -> np.ndarray:
    """Return the binary entropy of ``positives`` out of ``total`` rows, in nats, multiplied by ``total``."""
    return sum(
        count * np.log(total / np.maximum(count, 1))
        for count in (positives, total - positives)
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return ``(gain_ratio, threshold)`` for the threshold with the highest information gain."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    if not len(splits := np.flatnonzero(np.diff(values)) + 1):
        return -1.0, float(values[0])
    entropies = _entropy(positives[splits - 1], splits) + _entropy(
        positives[-1] - positives[splits - 1], len(values) - splits
    )
    best_split = splits[entropies.argmin()]
    # Penalise the gain by the log of the number of candidate thresholds to avoid choosing a spurious split.
    gain = _entropy(positives[-1], len(values)) - entropies.min() - np.log(len(splits))
    return float(gain / _entropy(best_split, len(values))), float(
        values[best_split - 1 : best_split + 1].mean()
    )


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    depth: int,
    split_cost: float,
) -> Tree:
    """Fit a tree to boolean labels, pruning any split that does not remove more than ``split_cost`` errors.

    Ties between features go to the first one, and a leaf with equal class counts predicts false.
    """

    def build_subtree(rows: np.ndarray, max_depth: int) -> tuple[Tree, float]:
        positives = int(labels[rows].sum())
        leaf = 2 * positives > len(rows), min(positives, len(rows) - positives)
        if max_depth == 0 or leaf[1] <= split_cost:
            return leaf
        best_splits = {
            name: _find_best_split(values[rows], labels[rows])
            for name, values in features.items()
        }
        feature = max(best_splits, key=lambda name: best_splits[name][0])
        is_low = features[feature][rows] <= best_splits[feature][1]
        (low, low_cost), (high, high_cost) = build_subtree(
            rows[is_low], max_depth - 1
        ), build_subtree(rows[~is_low], max_depth - 1)
        split = (
            Split(feature, best_splits[feature][1], low, high),
            low_cost + high_cost + split_cost,
        )
        return min(leaf, split, key=lambda candidate: candidate[1])

    return build_subtree(np.arange(len(labels)), depth)[0]


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )
