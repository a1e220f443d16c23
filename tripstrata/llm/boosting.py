"""Shared helpers for the two boosted quality models: feature binning and Newton steps on the logistic loss."""

import numpy as np

# The L2 penalty on leaf values and the minimum Hessian sum per leaf. Both guard against label noise.
L2_PENALTY = 1.0
MIN_CHILD_WEIGHT = 0.25


def bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next distinct value so none sits on a frequent value."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(
        values, np.linspace(0, 1, n_bins, endpoint=False), method="lower"
    )
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return one row of bin indices per feature. A value on an edge falls in the lower bin."""
    return np.stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T)
        ]
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds. Add-one smoothing makes it finite for a single class and zero for no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def residuals(labels: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return two rows: the negative gradient (label minus prediction) and the Hessian of the loss per sample."""
    predicted = probability(log_odds)
    return np.stack([labels - predicted, predicted * (1 - predicted)])


def histogram(bins: np.ndarray, grad_hess: np.ndarray, n_bins: int) -> np.ndarray:
    """Sum the negative gradients and Hessians in `grad_hess` by bin."""
    return np.stack([np.bincount(bins, row, n_bins) for row in grad_hess])


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return the Newton step for summed negative gradients and Hessians."""
    return sums[0] / (sums[1] + L2_PENALTY)


def gain(sums: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Return the second-order estimate of how much a leaf with this value reduces the regularized loss."""
    return sums[0] * value - (sums[1] + L2_PENALTY) * value**2 / 2


def candidate_split_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the histogram sums left and right of each bin edge, and whether both meet `MIN_CHILD_WEIGHT`."""
    left_sums = np.cumsum(sums, axis=1)[:, :-1]
    right_sums = sums.sum(axis=1, keepdims=True) - left_sums
    return (
        left_sums,
        right_sums,
        np.minimum(left_sums[1], right_sums[1]) >= MIN_CHILD_WEIGHT,
    )
