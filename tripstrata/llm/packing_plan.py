"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Chunks of equal length are interchangeable, so both steps assign them in bulk. Runtime and plan size depend on
the capacity rather than the number of chunks. The resulting plan is identical to placing every chunk in the
corpus individually.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Equal-length chunks, starting at `first_rank`, assigned `per_sequence` at a time to consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int
    fixed: bool


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Assign `histogram[length]` chunks of each length to sequences numbered consecutively from 0."""
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    runs = []
    placed_counts = Counter()
    n_sequences = 0

    def add_run(
        length: int,
        first_sequence: int,
        n_bins: int,
        per_sequence: int,
        offset: int,
        fixed: bool,
    ) -> None:
        runs.append(
            Run(
                length,
                placed_counts[length],
                n_bins * per_sequence,
                first_sequence,
                per_sequence,
                offset,
                fixed,
            )
        )
        placed_counts[length] += n_bins * per_sequence

    for lengths, n_copies in reduce_by_dominance(remaining_counts):
        for position, length in enumerate(lengths):
            add_run(
                length, n_sequences, n_copies, 1, sum(lengths[:position]), fixed=True
            )
        n_sequences += n_copies
    for placement in _best_fit(remaining_counts, n_sequences):
        add_run(*placement, fixed=False)
    return runs


def reduce_by_dominance(
    remaining_counts: np.ndarray,
) -> list[tuple[tuple[int, ...], int]]:
    """Remove dominant sets from the histogram `remaining_counts` in place and return each with its multiplicity.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of one chunk of A. A set that
    dominates all others containing a given chunk is part of some optimal packing (Martello and Toth, 1990).
    Removing chunks only removes alternatives, so the set stays dominant while enough chunks remain to form it.
    """
    fixed_sets, previous_count = [], None
    while previous_count != len(fixed_sets):
        previous_count = len(fixed_sets)
        for length in np.flatnonzero(remaining_counts)[::-1].tolist():
            while remaining_counts[length] and (
                lengths := _dominant_set(length, remaining_counts)
            ):
                n_copies = int(
                    min(
                        remaining_counts[member] // needed
                        for member, needed in Counter(lengths).items()
                    )
                )
                np.subtract.at(remaining_counts, list(lengths), n_copies)
                fixed_sets.append((lengths, n_copies))
    return fixed_sets


def _dominant_set(length: int, remaining_counts: np.ndarray) -> tuple[int, ...] | None:
    """Return a set of up to three chunks that dominates all others with a chunk of `length`, or None if not found."""
    residual = len(remaining_counts) - 1 - length
    sizes = np.arange(residual + 1)
    # Sorted ascending. Three copies of each length are enough for every check below.
    candidates = np.repeat(
        sizes, np.minimum(remaining_counts[: residual + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    rest = candidates[:-1]
    if largest == residual:
        return length, largest
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return None

    # At most two candidates fit. Pair each with the longest preceding candidate that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, residual - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_idx])[pair_idx >= 0].max(initial=0) <= largest:
        return length, largest
    if pair_idx[-1] >= 0:
        second = int(rest[pair_idx[-1]])
        longer = candidates[candidates > second]
        if len(longer) < 2 or longer[:2].sum() > residual:
            return length, largest, second
    return None


def _best_fit(
    remaining_counts: np.ndarray, n_sequences: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign chunks, longest first, to the sequence with the smallest residual capacity that fits them.

    Yields tuples of (chunk length, first sequence, sequence count, chunks per sequence, offset).
    """
    capacity = len(remaining_counts) - 1
    # Consecutive sequences with equal contents, as (residual capacity, first sequence, count). Empty ones sort last.
    groups = [(capacity, n_sequences, int(remaining_counts.sum()))]
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        n_remaining = int(remaining_counts[length])
        while n_remaining:
            residual, first_sequence, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            # A sequence remains the best fit until it cannot hold another chunk of this length.
            per_sequence = min(residual // length, n_remaining)
            n_used = min(group_size, n_remaining // per_sequence)
            yield length, first_sequence, n_used, per_sequence, capacity - residual
            n_remaining -= n_used * per_sequence
            insort(groups, (residual - per_sequence * length, first_sequence, n_used))
            if n_used < group_size:
                insort(groups, (residual, first_sequence + n_used, group_size - n_used))
