"""Detect benchmark items in documents with a MinHash containment search partitioned by item size.

One signature per document would miss a short item in a long text, as their Jaccard similarity is close to zero.
Items are therefore partitioned by shingle count, in powers of two, and for each partition a document is MinHashed
in tiles no larger than the partition's items. If the document contains a fraction t of an item, it contains the
item's minimum-hash shingle under a given hash function with probability t. That shingle is then also the minimum
of its tile with probability above 0.5, regardless of the document's length or how the item is scattered in it.

The search runs map-side, so neither document texts nor their signatures are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType
from xxhash import xxh64_intdigest

from tripstrata.llm.batches import (
    TokenizedBatch,
    split_batches,
    filter_texts,
    limit_arrow_batch_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    spans,
    split_words,
    sanitize_text,
)
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import null_safe_join
from tripstrata.workspace import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_SIZE = 2**22
# Index overhead per item, excluding its text, assuming about 40 hash functions.
_SIGNATURE_BYTES = 640
# One character, plus combining marks, of a script without spaces between words. The code points are kana signs.
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}"
    r"\p{Myanmar}\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]\pM*"
)


@dataclass(frozen=True)
class _Partition:
    """MinHash signatures of the items with between `tile` and `2 * tile` shingles of `width` words.

    `keys` is sorted, and each key packs a hash function's index with an item's MinHash value for that function.
    `sieve` is a prefilter on the low bits of all MinHash values that lets most tiles skip the binary search.
    """

    width: int
    tile: int
    keys: np.ndarray
    items: np.ndarray
    sieve: np.ndarray


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for the benchmark leak search.

    A document leaks an item if it contains at least the fraction `min_containment` of its distinct word shingles.
    Case and non-alphanumeric characters are ignored. The false negative rate at the threshold is at most
    `miss_probability`. The benchmark is indexed in blocks of about `block_bytes`, each run against all documents.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character counts as a word in a shingle.

    An item shorter than a shingle is treated as one shingle and matched as a phrase. If it has both fewer than
    `min_item_words` space-separated words and fewer than `min_item_chars` letters and digits, it would produce
    too many false positives, so it matches only a document that consists of that item alone.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_probability: float = 1e-9
    block_bytes: int = 32 * 2**20
    min_item_words: int = 3
    min_item_chars: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError(
                f"min_containment must be above 0 and at most 1, not {self.min_containment}"
            )

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per hash function."""
        n_hashes = math.ceil(
            math.log(self.miss_probability) / math.log(1 - self.min_containment / 2)
        )
        return np.random.default_rng(0).integers(
            2**32, size=n_hashes, dtype=np.uint32
        ) | np.uint32(1)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Index of one block of items. The distinct shingle hashes of item i are `hashes[offsets[i] : offsets[i + 1]]`."""

    search: LeakSearchConfig
    multipliers: np.ndarray
    item_ids: pa.Array
    words: TokenizedBatch
    n_shingles: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    partitions: list[_Partition]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the `doc_id`, `item_id` pairs where the document's full `text` leaks the item, with exact `containment`.

    Null texts and texts without words match nothing. Items are deduplicated. Every row of `documents` is
    searched, and null ids are reported like any other. If either input is empty, so is the result.
    """
    texts = limit_arrow_batch_size(documents.select("doc_id", sanitize_text()))
    schema = StructType(
        [
            texts.schema["doc_id"],
            benchmark.schema["item_id"],
            StructField("containment", DoubleType()),
        ]
    )
    indexes = _build_block_indexes(benchmark, config)
    block_leaks = (
        materialize(
            texts.mapInArrow(partial(_find_leaks_in_batches, index), schema), "leaks"
        )
        for index in indexes
    )
    return reduce(lambda acc, df: acc.union(df), block_leaks)


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the rows for which `find_leaks` finds no match, preserving all columns."""
    for block, index in enumerate(_build_block_indexes(benchmark, config)):
        # Materialize between blocks so that a task never needs two indexes at once.
        documents = filter_texts(
            materialize(documents, "unleaked") if block else documents,
            partial(_is_clean, index),
        )
    return documents


def flag_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, number of leaked items and highest `containment`.

    `best_item` is the item with that containment, with ties broken by smallest id. Rows with the same `doc_id`
    get the same result.
    """
    leak_stats = leaks.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("containment").alias("containment"),
        min_by("item_id", struct(-col("containment"), "item_id")).alias("best_item"),
    )
    leak_stats = broadcast_if_small(materialize(leak_stats, "leaking-documents"))
    flagged = null_safe_join(documents.select("doc_id"), leak_stats, ["doc_id"], "left")
    flagged = flagged.fillna({"n_items": 0, "containment": 0.0})
    return flagged.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "best_item",
    )


def _build_block_indexes(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_BenchmarkIndex]:
    items = benchmark.select("item_id", sanitize_text()).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _SIGNATURE_BYTES)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / config.block_bytes)
    hash_bucket = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return (
        _build_index(items.filter(hash_bucket == block).toArrow(), config)
        for block in range(n_blocks)
    )


def _build_index(items: pa.Table, config: LeakSearchConfig) -> _BenchmarkIndex:
    normalized = _normalize_words(items["text"].combine_chunks())
    words = _split_unspaced(normalized)
    multipliers = config.multipliers()
    hashes, offsets = _shingle_hashes(words, config.shingle_words)
    distinct_item_hashes = np.unique(offsets_to_segment_ids(offsets) << 32 | hashes)
    sizes = np.bincount(distinct_item_hashes >> 32, minlength=len(items))
    nonempty_items = np.flatnonzero(sizes)
    minhashes = np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, offsets[nonempty_items])
            for multiplier in multipliers
        ]
    )
    lengths = np.diff(words.offsets)[nonempty_items]
    tile_sizes = 2 ** np.log2(sizes[nonempty_items]).astype(np.int64)
    n_chars = segment_sums(
        pc.utf8_length(normalized.vocabulary).to_numpy()[normalized.codes],
        normalized.offsets,
    )
    is_too_short = (np.diff(normalized.offsets) < config.min_item_words) & (
        n_chars < config.min_item_chars
    )
    widths = np.where(
        is_too_short[nonempty_items],
        config.shingle_words,
        np.minimum(lengths, config.shingle_words),
    )
    partitions = []
    for width, tile_size in sorted(set(zip(widths.tolist(), tile_sizes.tolist()))):
        in_partition = (widths == width) & (tile_sizes == tile_size)
        keys = (
            np.arange(len(multipliers))[:, None] << 32 | minhashes[:, in_partition]
        ).ravel()
        order = np.argsort(keys)
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[keys % _PREFILTER_SIZE] = True
        partitions.append(
            _Partition(
                width,
                tile_size,
                keys[order],
                np.tile(nonempty_items[in_partition], len(minhashes))[order],
                prefilter,
            )
        )
    item_ids, hashes = items["item_id"].combine_chunks(), distinct_item_hashes.astype(
        np.uint32
    )
    return _BenchmarkIndex(
        config,
        multipliers,
        item_ids,
        words,
        np.diff(offsets),
        hashes,
        lengths_to_offsets(sizes),
        partitions,
    )


def _find_leaks_in_batches(
    index: _BenchmarkIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        if leaks := list(_find_verified_leaks(index, batch["text"])):
            doc_indices, item_indices, containments = map(list, zip(*leaks))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "item_id": index.item_ids.take(item_indices),
                    "containment": containments,
                }
            )


def _is_clean(index: _BenchmarkIndex, texts: pa.Array) -> np.ndarray:
    return ~np.isin(
        np.arange(len(texts)),
        [doc_index for doc_index, _, _ in _find_verified_leaks(index, texts)],
    )


def _find_verified_leaks(
    index: _BenchmarkIndex, texts: pa.Array
) -> Iterator[tuple[int, int, float]]:
    """Yield (document index, item index, containment) for each candidate confirmed by exact shingle comparison."""
    words = _split_unspaced(_normalize_words(texts))
    for width, partitions in groupby(index.partitions, attrgetter("width")):
        hashes, offsets = _shingle_hashes(words, width)
        candidates = (
            candidate
            for partition in partitions
            for candidate in _find_candidates(index, partition, hashes, offsets)
        )
        for doc_index, item_indices in candidates:
            item_indices = _prune_candidates(
                index, item_indices, hashes[offsets[doc_index] : offsets[doc_index + 1]]
            ).tolist()
            doc_shingles = _shingles(words, doc_index, width) if item_indices else set()
            for item_index in item_indices:
                item_shingles = _shingles(index.words, item_index, width)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= index.search.min_containment:
                    yield doc_index, item_index, containment


def _find_candidates(
    index: _BenchmarkIndex,
    partition: _Partition,
    hashes: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document with the items that share a MinHash value with one of its tiles, under any hash function.

    A phrase that many items share, such as a question template, is looked up once per document. Matching items are
    expanded for one document at a time, so they never use more memory than the index.
    """
    sizes = np.diff(offsets)
    # A document with too few shingles cannot contain any item of this partition.
    n_tiles = np.where(
        sizes / partition.tile >= index.search.min_containment,
        -(-sizes // partition.tile),
        0,
    )
    tile_to_doc = offsets_to_segment_ids(lengths_to_offsets(n_tiles))
    starts = offsets[tile_to_doc] + partition.tile * spans(0, n_tiles)
    # One column per tile. A document's last tile is padded with its last shingle.
    tiles = hashes[
        np.minimum(
            starts + np.arange(partition.tile)[:, None], offsets[tile_to_doc + 1] - 1
        )
    ]
    matches = []
    # A single shingle is the minimum under every hash function, so one function is enough.
    for hash_index, multiplier in enumerate(
        index.multipliers[: 1 if partition.tile == 1 else None]
    ):
        minhashes = (tiles * multiplier).min(axis=0)
        hits = np.flatnonzero(
            partition.sieve[minhashes & np.uint32(_PREFILTER_SIZE - 1)]
        )
        keys = hash_index << 32 | minhashes[hits].astype(np.int64)
        key_positions = np.searchsorted(partition.keys, keys)
        matches.append(
            (tile_to_doc[hits] << 32 | key_positions)[
                partition.keys.take(key_positions, mode="clip") == keys
            ]
        )
    matched_docs, key_positions = np.divmod(np.unique(np.concatenate(matches)), 2**32)
    matched_docs, group_starts = np.unique(matched_docs, return_index=True)
    for doc_index, key_starts in zip(
        matched_docs.tolist(), np.split(key_positions, group_starts[1:])
    ):
        key_ends = np.searchsorted(partition.keys, partition.keys[key_starts], "right")
        yield doc_index, np.unique(
            partition.items[spans(key_starts, key_ends - key_starts)]
        )


def _prune_candidates(
    index: _BenchmarkIndex, item_indices: np.ndarray, doc_hashes: np.ndarray
) -> np.ndarray:
    """Return the `item_indices` that a document with shingle hashes `doc_hashes` may contain, in one vectorized pass.

    Each missing hash implies at least one missing shingle, and `n_shingles` includes duplicates. The computed
    fraction is therefore an upper bound on the exact containment, even with hash collisions.
    """
    sizes = index.offsets[item_indices + 1] - index.offsets[item_indices]
    is_present = pc.is_in(
        index.hashes[spans(index.offsets[item_indices], sizes)], pa.array(doc_hashes)
    )
    n_missing = sizes - segment_sums(
        is_present.to_numpy(zero_copy_only=False), lengths_to_offsets(sizes)
    )
    return item_indices[
        (index.n_shingles[item_indices] - n_missing) / index.n_shingles[item_indices]
        >= index.search.min_containment
    ]


def _normalize_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase words, strip non-alphanumeric characters and drop words that become empty."""
    words = split_words(texts)
    normalized_vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    is_nonempty = (pc.binary_length(normalized_vocabulary).to_numpy() > 0)[words.codes]
    return TokenizedBatch(
        normalized_vocabulary,
        words.codes[is_nonempty],
        lengths_to_offsets(is_nonempty)[words.offsets],
    )


def _split_unspaced(words: TokenizedBatch) -> TokenizedBatch:
    """Split scripts written without spaces into one word per character, and cast the vocabulary to binary."""
    if pc.any(pc.match_substring_regex(words.vocabulary, _UNSPACED_CHARACTER)).as_py():
        parts = split_words(
            pc.replace_substring_regex(words.vocabulary, _UNSPACED_CHARACTER, r" \0 ")
        )
        sizes = np.diff(parts.offsets)[words.codes]
        codes = parts.codes[spans(parts.offsets[words.codes], sizes)]
        words = TokenizedBatch(
            parts.vocabulary, codes, lengths_to_offsets(sizes)[words.offsets]
        )
    return words._replace(vocabulary=words.vocabulary.cast(pa.binary()))


def _shingle_hashes(
    words: TokenizedBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of every shingle, and each text's offset into those hashes."""
    word_hashes = np.fromiter(
        map(xxh64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    lengths = np.diff(words.offsets)
    # Zero padding stops shingles from crossing text boundaries, and completes a short text's single shingle.
    starts = lengths_to_offsets(lengths + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[spans(starts[:-1], lengths)] = word_hashes[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    # In reverse order the padding has no effect, so a short text hashes like the same phrase in a longer one.
    for shift in reversed(range(shingle_words)):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    n_shingles = np.maximum(lengths - shingle_words + 1, lengths > 0)
    return (hashes[spans(starts[:-1], n_shingles)] >> np.uint64(32)).astype(
        np.uint32
    ), lengths_to_offsets(n_shingles)


def _shingles(
    words: TokenizedBatch, text_index: int, shingle_words: int
) -> set[tuple[bytes, ...]]:
    tokens = words.vocabulary.take(
        words.codes[words.offsets[text_index] : words.offsets[text_index + 1]]
    ).to_pylist()
    return set(
        zip(*(tokens[shift:] for shift in range(min(shingle_words, len(tokens)))))
    )
