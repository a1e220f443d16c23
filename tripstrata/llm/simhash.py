"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if their balls of half that radius intersect. Each
fingerprint therefore emits every variant in its ball (2,081 at distance 4), and equal variants are grouped.

Variants are partitioned into cells by the XOR fold of their bits. The fold is linear, so a ball maps to only tens
to hundreds of cells. Only one row per fingerprint and cell is shuffled, and it is expanded into variants after
the shuffle. The fold uses every bit, which spreads clusters of similar fingerprints across cells and limits skew.
"""

import math
from functools import partial, reduce
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from tripstrata.llm.batches import map_texts, spans, sanitize_text
from tripstrata.operators.broadcasts import join_skewed_groups
from tripstrata.operators.components import connected_components
from tripstrata.operators.keyed import row_count
from tripstrata.workspace import materialize, materialize_summary

_MIN_CELL_BITS = 10
_VARIANTS_PER_CELL = 2**21
_MAX_HAMMING_DISTANCE = 6
# Row v holds the eight bits of byte value v, least significant first.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class _HammingBall(NamedTuple):
    """The bit-flip masks of a Hamming ball, grouped by the XOR offset (`moves`) they apply to a fingerprint's cell."""

    moves: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    flips: np.ndarray


def simhash_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, seed: int = 42
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are deduplicated before the edge search. Component ids are broadcast for large groups only, so
    the rows of those groups are not shuffled in the join.

    Texts with no words, including nulls, have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. `component_id` is null only if all ids in the component are. Empty input returns an empty DataFrame.
    """
    doc_fingerprints = materialize(
        fingerprints(documents, shingle_words, seed), "fingerprints"
    )
    save_summary = partial(materialize_summary, source=doc_fingerprints)
    size = row_count().alias("rows")
    groups = save_summary(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), size
        ),
        "classes",
    )
    components = connected_components(
        find_spanning_edges(groups.select("fingerprint"), max_distance)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    members = save_summary(
        groups.drop("rows").join(components, "fingerprint"), "linked-classes"
    )
    min_ids = save_summary(
        members.groupBy("component").agg(F.min("first_id").alias("lowest_id"), size),
        "component-names",
    )
    id_lookup = groups.join(
        join_skewed_groups(members.drop("first_id"), min_ids, ["component"]),
        "fingerprint",
        "left",
    )
    component_id = coalesce("lowest_id", "first_id").alias("component_id")
    id_lookup = save_summary(
        id_lookup.select("fingerprint", component_id, "rows"), "named"
    )
    return join_skewed_groups(doc_fingerprints, id_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprints(
    documents: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Return each row's `doc_id` and the 64-bit SimHash `fingerprint` of its full text, as a signed long.

    Lowercasing and whitespace splitting are ASCII-only. A bit is set if it is set in the XXH64 of more than half the
    shingles, counting duplicates, so ties leave it clear. A text shorter than `shingle_words` is a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _fingerprint(text, shingle_words, seed)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.frombuffer(packed, "<i8")]

    return map_texts(
        documents.select("doc_id", sanitize_text()),
        fingerprint_batch,
        "fingerprint long",
    )


def find_spanning_edges(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return unique (`source`, `target`) edges between distinct fingerprints within `max_distance`.

    Fingerprints that share a variant are linked to a single hub rather than pairwise. This gives the same
    connected components as using all near pairs, without quadratic growth in dense clusters.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"ball hashing suits distances from 0 to {_MAX_HAMMING_DISTANCE}, not {max_distance}"
        )
    masks = _bit_flip_masks((max_distance + 1) // 2)
    cells_needed = max(1.0, distinct_df.count() * len(masks) / _VARIANTS_PER_CELL)
    cell_bits = max(_MIN_CELL_BITS, math.ceil(math.log2(cells_needed)))
    masks = masks[np.argsort(_xor_fold(masks, cell_bits))]
    ball = _HammingBall(
        *np.unique(_xor_fold(masks, cell_bits), return_index=True, return_counts=True),
        masks,
    )

    offsets = explode(lit(ball.moves.astype(np.int64)))
    exploded = distinct_df.select(
        "fingerprint",
        _xor_fold_column("fingerprint", cell_bits).alias("home"),
        offsets.alias("move"),
    )
    cells = exploded.select(
        col("home").bitwiseXOR(col("move")).alias("cell"), "fingerprint"
    )
    find_pairs = partial(_pair_colliding_fingerprints, ball, cell_bits, max_distance)
    pairs = cells.groupBy("cell").applyInArrow(
        lambda cell: find_pairs(cell), "source long, target long"
    )
    return pairs.filter(
        bit_count(col("source").bitwiseXOR(col("target"))) <= max_distance
    )


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bin_idx = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    bit_counts = (
        np.bincount(bin_idx.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def _pair_colliding_fingerprints(
    ball: _HammingBall, cell_bits: int, max_distance: int, cell: pa.Table
) -> pa.Table:
    """Expand the variants of one cell and pair the fingerprints that share a variant with that variant's hub.

    A pair collides on several variants, mostly in different cells. It is emitted only at its midpoint: the smaller
    fingerprint with the lowest `max_distance // 2` differing bits flipped. This preserves connectivity: if the
    hub at the midpoint of a near pair is a third, even smaller fingerprint, then it is within `max_distance` of
    both, and by induction connected to both.
    """
    simhashes = cell["fingerprint"].to_numpy().view(np.uint64)
    offset_idx = np.searchsorted(
        ball.moves, _xor_fold(simhashes, cell_bits) ^ np.uint64(cell["cell"][0].as_py())
    )
    simhashes = np.repeat(simhashes, ball.sizes[offset_idx])
    variants = (
        simhashes ^ ball.flips[spans(ball.starts[offset_idx], ball.sizes[offset_idx])]
    )

    sorted_variants = np.sort(variants)
    duplicate_variants = pa.array(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    is_collision = pc.is_in(variants, duplicate_variants).to_numpy(zero_copy_only=False)
    simhashes = simhashes[is_collision]
    variants = variants[is_collision]
    # For odd distances, fingerprints at the full ball radius from the variant are too far to be its hub and sort last.
    order = np.lexsort(
        (
            simhashes,
            np.bitwise_count(simhashes ^ variants) > max_distance // 2,
            variants,
        )
    )
    simhashes = simhashes[order]
    variants = variants[order]
    hubs = simhashes[np.searchsorted(variants, variants)]

    upper_bits = hubs ^ simhashes
    for _ in range(max_distance // 2):
        upper_bits &= upper_bits - np.uint64(1)
    should_emit = (hubs < simhashes) & (variants == simhashes ^ upper_bits)
    return pa.table(
        {
            "source": hubs[should_emit].view(np.int64),
            "target": simhashes[should_emit].view(np.int64),
        }
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    bits = [1 << position for position in range(64)]
    return np.array(
        [
            sum(subset)
            for count in range(radius + 1)
            for subset in combinations(bits, count)
        ],
        np.uint64,
    )


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    return reduce(
        np.bitwise_xor, (values >> np.uint64(shift) for shift in range(0, 64, bits))
    ) & np.uint64(2**bits - 1)


def _xor_fold_column(column: str, bits: int) -> Column:
    shifted = (shiftrightunsigned(column, shift) for shift in range(0, 64, bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), shifted).bitwiseAND(
        2**bits - 1
    )
