"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tripstrata.llm.boosting import (
    bin_edges,
    candidate_split_sums,
    gain,
    histogram,
    leaf_value,
    prior_log_odds,
    probability,
    residuals,
    to_bins,
)

# Splits with a lower gain than this mostly fit label noise.
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose nodes are stored in parallel arrays.

    A node routes a row to node `left` if its `feature` is at most `threshold`, and otherwise to `left + 1`.
    A leaf has an infinite threshold and its `left` points to itself, so rows that reach a shallow leaf stay there.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over rows and trees, one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return probability(self.prior + self.value[nodes].sum(axis=1))


class _Split(NamedTuple):
    gain: float
    feature: int
    edge: int
    middle: float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    n_bins: int = 128,
) -> Forest:
    """Fit gradient-boosted trees to 0/1 labels, with one monotonic constraint per feature.

    Predictions are non-decreasing in a feature with constraint 1 and non-increasing in one with -1. A split on
    such a feature must order its child values accordingly, and their midpoint then bounds every descendant leaf.
    With no training rows, the forest predicts 0.5.
    """
    edges = [bin_edges(values, n_bins) for values in features.T]
    bins = to_bins(features, edges)
    prior = prior_log_odds(labels)
    log_odds = np.full(len(labels), prior)
    nodes, roots = [], []
    for _ in range(n_trees):
        grad_hess = residuals(labels, log_odds)
        roots.append(len(nodes))
        # The tree grows breadth-first, so its nodes are stored in queue order.
        queue = [(np.arange(len(labels)), 0, (-np.inf, np.inf))]
        for rows, depth, bounds in queue:
            split = (
                _find_best_split(bins[:, rows], grad_hess[:, rows], constraints, bounds)
                if depth < max_depth
                else None
            )
            if split is None:
                value = learning_rate * np.clip(
                    leaf_value(grad_hess[:, rows].sum(axis=1)), *bounds
                )
                log_odds[rows] += value
                nodes.append((0, np.inf, len(nodes), value))
                continue
            nodes.append(
                (
                    split.feature,
                    edges[split.feature][split.edge],
                    roots[-1] + len(queue),
                    0.0,
                )
            )
            direction = constraints[split.feature]
            left_mask = bins[split.feature, rows] <= split.edge
            child_bounds = (
                [(bounds[0], split.middle), (split.middle, bounds[1])][::direction]
                if direction
                else [bounds] * 2
            )
            queue += [
                (rows[left_mask], depth + 1, child_bounds[0]),
                (rows[~left_mask], depth + 1, child_bounds[1]),
            ]
    return Forest(prior, max_depth, np.array(roots), *map(np.array, zip(*nodes)))


def _find_best_split(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    constraints: Sequence[int],
    bounds: tuple[float, float],
) -> _Split | None:
    parent_sums = grad_hess.sum(axis=1)
    min_gain = (
        gain(parent_sums, np.clip(leaf_value(parent_sums), *bounds)) + _MIN_SPLIT_GAIN
    )
    best_split = None
    for feature, direction in enumerate(constraints):
        left_sums, right_sums, has_min_weight = candidate_split_sums(
            histogram(bins[feature], grad_hess, 2)
        )
        left_values = np.clip(leaf_value(left_sums), *bounds)
        right_values = np.clip(leaf_value(right_sums), *bounds)
        gains = np.where(
            has_min_weight & (direction * (right_values - left_values) >= 0),
            gain(left_sums, left_values) + gain(right_sums, right_values),
            -np.inf,
        )
        edge = int(gains.argmax())
        if gains[edge] > (best_split.gain if best_split else min_gain):
            best_split = _Split(
                gains[edge], feature, edge, (left_values[edge] + right_values[edge]) / 2
            )
    return best_split
