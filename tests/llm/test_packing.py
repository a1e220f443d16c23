"""Test sequence packing: token preservation, optimality of the dominance reduction, and best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, when

from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, table
from tripstrata.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from tripstrata.llm.packing_plan import plan_packing, reduce_by_dominance
from tripstrata.llm.queries import default_tokenizer, packed_pieces
from tripstrata.llm.tables import read_table


@cache
def fewest_sequences(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences by exhaustively searching all chunk placements."""
    if not lengths:
        return len(rooms)
    next_states = [(*rooms, capacity - lengths[0])]
    next_states += [
        (*rooms[:i], remaining - lengths[0], *rooms[i + 1 :])
        for i, remaining in enumerate(rooms)
    ]
    return min(
        fewest_sequences(lengths[1:], capacity, tuple(sorted(state)))
        for state in next_states
        if min(state) >= 0
    )


def planned_sequences(
    lengths: list[int], capacity: int
) -> dict[tuple[int, bool], list[int]]:
    sequences = defaultdict(list)
    for run in plan_packing(Counter(lengths), capacity):
        for i in range(run.n_pieces):
            sequences[run.first_sequence + i // run.per_sequence, run.fixed].append(
                run.length
            )
    return sequences


def assert_gapless(chunks: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, size_counts = random.Random(1), Counter()
    for _ in range(1500):
        capacity = rng.choice([12, 30, 100])
        min_length, max_length = rng.choice(
            [(1, capacity), (capacity // 5, capacity // 2)]
        )
        lengths = sorted(
            (rng.randint(min_length, max_length) for _ in range(rng.randint(1, 9))),
            reverse=True,
        )
        histogram = np.bincount(lengths, minlength=capacity + 1)
        fixed_patterns = reduce_by_dominance(histogram)
        remaining = tuple(np.repeat(np.arange(capacity + 1), histogram)[::-1].tolist())
        n_sequences = sum(count for _, count in fixed_patterns) + fewest_sequences(
            remaining, capacity
        )
        assert n_sequences == fewest_sequences(tuple(lengths), capacity), (
            lengths,
            capacity,
        )
        size_counts.update(len(pattern) for pattern, _ in fixed_patterns)
    assert min(size_counts[size] for size in (1, 2, 3)) > 50


@pytest.mark.parametrize("seed", range(20))
def test_remainder_packing_matches_reference_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 12), rng.randint(1, 64)]) for _ in range(400)]
    sequences = planned_sequences(lengths, 64)
    assert Counter(
        length for sequence in sequences.values() for length in sequence
    ) == Counter(lengths)

    bin_loads = []
    remainder = [sequence for (_, fixed), sequence in sequences.items() if not fixed]
    for length in sorted(
        (length for sequence in remainder for length in sequence), reverse=True
    ):
        candidates = [load for load in bin_loads if load + length <= 64]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    assert sorted(map(sum, remainder)) == sorted(bin_loads)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(2)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 2049)}
    runs = plan_packing(histogram, 2048)
    assert len(runs) < 10 * 2048 and sum(run.n_pieces for run in runs) == sum(
        histogram.values()
    )


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark, encode):
    rows = [*make_edge_case_documents(), (30, "a " * 63), (31, "a " * 64)]
    packed = pack_chunks(
        split_into_chunks(table(spark, "documents", rows), default_tokenizer(), 0, 64),
        64,
    )
    chunks = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert assert_gapless(chunks, 64) == len(sequences)

    actual = [
        (
            c.doc_id,
            c.piece,
            c.start,
            sequences[c.sequence_id][4 * c.offset :][: 4 * c.length],
        )
        for c in chunks
    ]
    documents = [(doc_id, np.array([*encode(text), 0], "<u4")) for doc_id, text in rows]
    splits = [
        (doc_id, ids, start)
        for doc_id, ids in documents
        for start in range(0, len(ids), 64)
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, pos // 64, pos, ids[pos : pos + 64].tobytes())
            for doc_id, ids, pos in splits
        ],
    )


def test_packs_skewed_lengths_deterministically_and_preserves_extra_columns(spark):
    length = when(col("id") % 3 == 0, 5).otherwise(col("id") % 16 + 1).alias("length")
    conflicting_columns = [
        create_map("id", "id").alias(name) for name in ("rank", "row", "offset", "a.b")
    ]
    chunks = spark.range(3000).select("id", length, *conflicting_columns)
    packed = pack_chunks(chunks, 16)
    assert packed.columns == [
        "id",
        "length",
        "rank",
        "row",
        "a.b",
        "sequence_id",
        "offset",
        "fixed",
    ]
    packed_rows = sorted(packed.collect())
    assert_gapless(packed_rows, 16)
    assert packed_rows == sorted(pack_chunks(chunks.repartition(3), 16).collect())
    assert [chunk.id for chunk in packed_rows] == list(range(3000))


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_chunks(spark.range(1).select(lit(length).cast("long").alias("length")), 16)


def test_query_sequence_count_is_near_lower_bound(spark, city, encode):
    chunks = packed_pieces(spark, city).collect()
    documents = read_table(spark, city, "documents").collect()
    token_ids = {
        row.doc_id: np.array([*encode(row.text), 0], "<u4") for row in documents
    }
    assert all(
        zlib.crc32(token_ids[c.doc_id][c.start : c.start + c.length]) == c.ids_crc32
        for c in chunks
    )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert assert_gapless(chunks, 2048) <= 1.005 * n_tokens / 2048 + 1
