"""The scaled forward-backward algorithm for hidden Markov models, vectorized over many sequences."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tripstrata.llm.batches import (
    split_balanced_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    spans,
)

# Each time step has a fixed call overhead, so a trellis batches many sequences. Its arrays exceed
# the CPU cache, so they are processed in cache-sized chunks.
_SYMBOLS_AT_ONCE = 2**19
_SYMBOLS_IN_CACHE = 2**13


class HmmParameters(NamedTuple):
    """Model parameters, indexed as `initial[state]`, `transition[state, next state]` and `emission[symbol, state]`."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _Trellis(NamedTuple):
    """Sequences packed in time-major order, longest first. Step t holds the t-th symbol of each active sequence."""

    sequences: np.ndarray
    steps: np.ndarray
    lanes: np.ndarray
    symbols: np.ndarray
    last_symbols: np.ndarray

    def stretches(self) -> list[np.ndarray]:
        """Split the step offsets into cache-sized chunks. Each chunk ends with the first offset of the next."""
        return [
            self.steps[start : end + 1]
            for start, end in split_balanced_ranges(
                np.diff(self.steps), _SYMBOLS_IN_CACHE
            )
        ]


def log10_likelihoods(
    params: HmmParameters, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each non-empty sequence, marginalized over all state paths."""
    result = np.zeros(len(lengths))
    for trellis in _trellises(symbols, starts, lengths):
        result[trellis.sequences] = np.bincount(
            trellis.lanes, np.log10(_symbol_probabilities(params, trellis))
        )
    return result


def expected_counts(
    params: HmmParameters, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> HmmParameters:
    """Run the Baum-Welch E-step and return the expected initial state, transition and emission counts."""
    counts = HmmParameters(*(np.zeros(param.shape) for param in params))
    scaled_params, rescale_every = _rescale_parameters(params)
    max_symbols = min(lengths.sum(), _SYMBOLS_AT_ONCE + lengths.max(initial=0))
    buffers = np.empty((2, max_symbols, len(params.initial)), params.emission.dtype)
    for trellis in _trellises(symbols, starts, lengths):
        states, next_states = buffers[:, : len(trellis.symbols)]
        _forward(scaled_params, trellis, rescale_every, states, next_states)
        counts.transition[...] += params.transition * _backward(
            scaled_params, trellis, states, next_states
        )
        counts.initial[...] += states[: len(trellis.sequences)].sum(
            axis=0, dtype=np.float64
        )
        _add_by_symbol(counts.emission, trellis.symbols, states)
    return counts


def _symbol_probabilities(params: HmmParameters, trellis: _Trellis) -> np.ndarray:
    """Return the probability of each symbol, conditioned on the preceding symbols."""
    ones = np.ones((len(params.initial), 1), params.emission.dtype)
    predicted = np.tile(params.initial, (len(trellis.sequences), 1))
    transition = params.transition
    scale_chunks = []
    for step_offsets in trellis.stretches():
        forward = params.emission.take(
            trellis.symbols[step_offsets[0] : step_offsets[-1]], axis=0
        )
        scales = np.empty((len(forward), 1), forward.dtype)
        for start, end in pairwise((step_offsets - step_offsets[0]).tolist()):
            alpha = forward[start:end]
            alpha *= predicted[: end - start]
            alpha /= alpha.dot(ones, scales[start:end])
            predicted = alpha.dot(transition)
        scale_chunks.append(scales[:, 0])
    return np.concatenate(scale_chunks)


def _rescale_parameters(params: HmmParameters) -> tuple[HmmParameters, int]:
    """Return scaled parameters with the same expected counts, and how many steps can run without underflow.

    Each symbol has weight 1 in its most likely state, so a step scales a sum by at least the smallest transition.
    """
    epsilon = np.finfo(params.emission.dtype).tiny ** 0.8
    transition = np.maximum(params.transition, epsilon)
    emission = params.emission / params.emission.max(
        axis=1, keepdims=True, initial=epsilon
    )
    return HmmParameters(params.initial, transition, emission), int(
        math.log(epsilon, transition.min(initial=0.5))
    )


def _forward(
    params: HmmParameters,
    trellis: _Trellis,
    rescale_every: int,
    states: np.ndarray,
    next_states: np.ndarray,
) -> None:
    """Fill `states` with the forward weights at each symbol, and `next_states` with the one-step predictions."""
    ones = np.ones((len(params.initial), 1), states.dtype)
    transition = params.transition
    predicted = np.tile(params.initial, (len(trellis.sequences), 1))
    step_index = 0
    for step_offsets in trellis.stretches():
        rows = slice(step_offsets[0], step_offsets[-1])
        # In its default mode, `take` would write to a temporary copy of `out` first.
        params.emission.take(
            trellis.symbols[rows], axis=0, out=states[rows], mode="clip"
        )
        for start, end in pairwise(step_offsets.tolist()):
            alpha = states[start:end]
            alpha *= predicted[: end - start]
            if step_index % rescale_every == 0:
                alpha /= alpha.dot(ones)
            predicted = alpha.dot(transition, next_states[start:end])
            step_index = step_index + 1


def _backward(
    params: HmmParameters,
    trellis: _Trellis,
    states: np.ndarray,
    next_states: np.ndarray,
) -> np.ndarray:
    """Convert `states` in place to posteriors given the whole sequence, overwriting `next_states`.

    Returns the expected count of each transition, divided by its probability.
    """
    states[trellis.last_symbols] /= states[trellis.last_symbols].sum(
        axis=1, keepdims=True
    )
    next_states[trellis.last_symbols] = 0
    scaled_counts = np.zeros(params.transition.shape)
    transition_transposed = np.ascontiguousarray(params.transition.T)
    next_posterior = states[:0]
    for step_offsets in reversed(trellis.stretches()):
        rows = slice(step_offsets[0], step_offsets[-1])
        forward = states[rows].copy()
        for end, start in pairwise(step_offsets[::-1].tolist()):
            continuing_rows = slice(start, start + len(next_posterior))
            posterior = states[continuing_rows]
            predicted = next_states[continuing_rows]
            posterior *= np.divide(next_posterior, predicted, predicted).dot(
                transition_transposed
            )
            next_posterior = states[start:end]
        scaled_counts += forward.T @ next_states[rows]
    return scaled_counts


def _add_by_symbol(totals: np.ndarray, symbols: np.ndarray, rows: np.ndarray) -> None:
    order = np.argsort(symbols, kind="stable")
    symbol_counts = np.bincount(symbols)
    offsets = lengths_to_offsets(symbol_counts)
    for start, end in split_balanced_ranges(symbol_counts, _SYMBOLS_IN_CACHE):
        grouped_rows = rows.take(order[offsets[start] : offsets[end]], axis=0)
        totals[start:end] += segment_sums(
            grouped_rows, offsets[start : end + 1] - offsets[start], rows.dtype
        )


def _trellises(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[_Trellis]:
    """Batch sequences of similar length, to minimize time steps with only a few active sequences."""
    longest_first = np.argsort(-lengths, kind="stable")
    for start, end in split_balanced_ranges(lengths[longest_first], _SYMBOLS_AT_ONCE):
        sequences = longest_first[start:end]
        n_active = len(sequences) - np.cumsum(np.bincount(lengths[sequences]))[:-1]
        step_offsets = lengths_to_offsets(n_active)
        batch_indices = spans(0, n_active)
        last_symbols = step_offsets[lengths[sequences] - 1] + np.arange(len(sequences))
        yield _Trellis(
            sequences,
            step_offsets,
            batch_indices,
            symbols[
                starts[sequences][batch_indices] + offsets_to_segment_ids(step_offsets)
            ],
            last_symbols,
        )
