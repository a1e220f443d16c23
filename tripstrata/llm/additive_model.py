"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log odds are a sum of table lookups: one table per feature and one per selected feature pair.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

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

# Splits below these gains mostly fit label noise. Pairs have more candidate splits, so their threshold is higher.
_LEAST_GAIN, _LEAST_PAIR_GAIN = 1.5, 4.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table for one or two binned features, with one axis per feature."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = [edges[feature] for feature in features]
        return cls(
            features,
            term_edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
        )

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        return np.ravel_multi_index(
            to_bins(features[:, self.features], self.edges), self.table.shape
        )

    def sums(self, cells: np.ndarray, residual: np.ndarray) -> np.ndarray:
        return histogram(cells, residual, self.table.size).reshape(2, *self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    prior: float
    terms: list[Term]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log odds. With the prior, these fully explain the score."""
        return np.column_stack(
            [term.table.ravel()[term.cells(features)] for term in self.terms]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1."""
        return probability(self.prior + self.contributions(features).sum(axis=1))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 6,
    n_rounds: int = 100,
    learning_rate: float = 0.05,
    n_bins: int = 128,
    n_pair_bins: int = 16,
) -> AdditiveModel:
    """Fit the lookup tables to 0/1 labels. With no training rows, the model predicts 0.5.

    Main effects are fitted by cyclic boosting of three-leaf trees, with a small learning rate so that feature order
    has little effect. The pairs with the highest gain on the remaining residuals are then boosted in the same way.
    """
    prior = prior_log_odds(labels)
    log_odds = np.full(len(labels), prior)

    def boost(terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]) -> None:
        term_cells = [(term, term.cells(features)) for term in terms]
        for _ in range(n_rounds):
            for term, cells in term_cells:
                step = learning_rate * fit_tree(
                    term.sums(cells, residuals(labels, log_odds))
                )
                term.table[...] += step
                log_odds[:] += step.ravel()[cells]

    main_edges, pair_edges = (
        [bin_edges(values, bins) for values in features.T]
        for bins in (n_bins, n_pair_bins)
    )
    main_terms = [
        Term.blank((feature,), main_edges) for feature in range(len(main_edges))
    ]
    boost(main_terms, _fit_three_leaf_tree)

    main_residuals = residuals(labels, log_odds)
    pair_terms = [
        Term.blank(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    pair_terms.sort(
        key=lambda term: -_find_best_pair_split(
            term.sums(term.cells(features), main_residuals)
        )[0]
    )
    boost(pair_terms[:n_pairs], lambda sums: _find_best_pair_split(sums)[1])
    return AdditiveModel(prior, main_terms + pair_terms[:n_pairs])


def _fit_three_leaf_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a single-feature tree with at most two splits and return the leaf value for each bin."""
    leaves = [(0, sums.shape[1])]
    for _ in range(2):
        best_gain, split, start, end = max(
            (*_find_best_split(sums[:, start:end]), start, end) for start, end in leaves
        )
        if best_gain < _LEAST_GAIN:
            break
        leaves.remove((start, end))
        leaves += [(start, start + split), (start + split, end)]
    values = np.empty(sums.shape[1])
    for start, end in leaves:
        values[start:end] = leaf_value(sums[:, start:end].sum(axis=1))
    return values


def _find_best_split(sums: np.ndarray) -> tuple[float, int]:
    """Return the gain of the best histogram split and the number of bins to its left."""
    left_sums, right_sums, is_valid = candidate_split_sums(sums)
    if not is_valid.any():
        return 0.0, 0
    gains = np.where(is_valid, _leaf_gain(left_sums) + _leaf_gain(right_sums), -np.inf)
    return gains.max() - _leaf_gain(sums.sum(axis=1)), int(gains.argmax()) + 1


def _find_best_pair_split(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell leaf values of the best tree that splits each of two features once."""
    values = np.zeros(sums.shape[1:])
    if min(values.shape) < 2:
        return 0.0, values
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    low_low = prefix_sums[:, :-1, :-1]
    total = prefix_sums[:, -1:, -1:]
    low_high = prefix_sums[:, :-1, -1:] - low_low
    high_low = prefix_sums[:, -1:, :-1] - low_low
    quadrants = np.stack(
        [low_low, low_high, high_low, total - low_low - low_high - high_low], axis=1
    )
    gains = _leaf_gain(quadrants).sum(axis=0) - _leaf_gain(total)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[row, column] >= _LEAST_PAIR_GAIN:
        rows, columns = np.indices(values.shape)
        values = leaf_value(quadrants[:, :, row, column])[
            2 * (rows > row) + (columns > column)
        ]
    return gains[row, column], values


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return gain(sums, leaf_value(sums))
