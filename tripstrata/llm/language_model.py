"""Score texts with a hidden Markov language model that is trained on the corpus itself.

A latent state emits a spelling class, and the class emits a word:

    P(word | state) = P(class | state) * (count(word) + 0.5) / mass(class)

A class's mass is the sum of the smoothed counts of its words plus one unknown word. Only the class-level HMM,
which has a fixed size, is sent to tasks. Word counts cover the whole vocabulary, so they stay in a DataFrame
and are joined.

The corpus is first materialized as dictionary-encoded blocks of documents. Each word is then counted and looked
up once per block, regardless of frequency, and training passes do not need to tokenize the text again.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tripstrata.llm.batches import (
    coalesce_batches,
    limit_arrow_batch_size,
    lengths_to_offsets,
    segment_sums,
    split_words,
    utf8_bytes,
    sanitize_text,
)
from tripstrata.llm.hidden_markov import (
    HmmParameters,
    expected_counts,
    log10_likelihoods,
)
from tripstrata.workspace import materialize

N_CLASSES = 2**14
# Words are never empty, so the empty string is a safe end-of-text token. Class 0 is reserved for it.
END_TOKEN = ""
_BLOCK_BYTES = 13 * 2**20
_BLOCK_COLUMNS = (
    "block long, training array<boolean>, lengths array<long>, codes binary, "
    "words array<string>, classes array<short>, counts array<long>"
)
_SCORE_COLUMNS = (
    "training boolean, n_tokens long, n_known long, base_score double, score double"
)
# By default, Parquet would buffer 100 of these large rows in memory before its first size check.
_ROW_GROUP_PER_BLOCK = {
    "parquet.block.size": 2**22,
    "parquet.page.size.row.check.min": 1,
}
_INITIAL_SELF_TRANSITION_PROBABILITY = 0.9


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` has the `class` and `count` of each training `word`, including the end token."""

    chain: HmmParameters
    class_masses: np.ndarray
    vocabulary: DataFrame
    n_tokens: int
    n_words: int


def encode_corpus(documents: DataFrame, training: Column) -> DataFrame:
    """Tokenize each `text` in full and materialize the tokens in blocks. `training` flags the rows to train on.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text produces
    only the end token. Every row is included regardless of `doc_id`, and documents never span blocks.
    """
    texts = documents.select(
        "doc_id", sanitize_text(), coalesce(training, lit(False)).alias("training")
    )
    doc_ids_field = StructField("doc_ids", ArrayType(texts.schema["doc_id"].dataType))
    blocks = limit_arrow_batch_size(texts).mapInArrow(
        _encode_blocks, StructType([doc_ids_field, *StructType.fromDDL(_BLOCK_COLUMNS)])
    )
    return materialize(blocks, "token-blocks", _ROW_GROUP_PER_BLOCK)


def train_language_model(
    corpus: DataFrame, n_states: int = 16, passes: int = 6, seed: int = 0
) -> LanguageModel:
    """Count the words in all training rows of an encoded corpus and fit the HMM using Baum-Welch.

    In each pass, expected counts are summed within each task and then aggregated across tasks.
    Without training rows the model is uniform over the classes.
    """
    entries = corpus.select(
        inline(arrays_zip("words", "classes", "counts")).alias("word", "class", "count")
    )
    word_counts = (
        entries.filter(col("count") > 0)
        .groupBy("word", "class")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = materialize(word_counts, "vocabulary")
    tokens_per_class, words_per_class = _collect_dense_matrix(
        vocabulary.groupBy("class").agg(F.sum("count"), count("word")), N_CLASSES
    ).T
    class_masses = tokens_per_class + 0.5 * (words_per_class + 1)
    class_masses[0] = tokens_per_class[0] + 0.5

    # A high initial self-transition probability makes states capture long-range features such as language and register.
    transition = (
        _INITIAL_SELF_TRANSITION_PROBABILITY * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROBABILITY) / n_states
    )
    state_weights = np.random.default_rng(seed).dirichlet(np.ones(n_states), N_CLASSES)
    chain = HmmParameters(
        np.full(n_states, 1 / n_states),
        transition,
        _normalize(class_masses[:, None] * state_weights, axis=0),
    )
    sequences = corpus.select("training", "lengths", "codes", "classes")
    state_columns = [f"state_{state}" for state in range(n_states)]
    schema = ", ".join(["row long", *(f"{state} double" for state in state_columns)])
    for _ in range(passes):
        partial_counts = sequences.mapInArrow(
            partial(_accumulate_expected_counts, chain), schema
        )
        counts = _collect_dense_matrix(
            partial_counts.groupBy("row").sum(*state_columns), 1 + n_states + N_CLASSES
        )
        chain = _reestimate_parameters(
            HmmParameters(counts[0], counts[1 : 1 + n_states], counts[1 + n_states :]),
            class_masses,
        )
    return LanguageModel(
        chain,
        class_masses,
        vocabulary,
        int(tokens_per_class.sum()),
        int(words_per_class.sum()),
    )


def score_corpus(corpus: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores per document in an encoded corpus, which may differ from the training corpus.

    `score` is the exact log10 probability of the text under the model, and `base_score` is the unigram baseline
    with add-0.5 smoothing. `n_known` of the `n_tokens` were seen in training. Identical texts get identical scores.
    """
    block_words = corpus.select("block", posexplode("words").alias("code", "word"))
    known_words = block_words.join(
        model.vocabulary.select("word", "count"), "word"
    ).select("block", "code", "count")
    per_count = model.chain._replace(
        emission=model.chain.emission / model.class_masses[:, None]
    )
    score = partial(
        _score_block, per_count, math.log10(model.n_tokens + 0.5 * (model.n_words + 1))
    )
    doc_id_field = StructField("doc_id", corpus.schema["doc_ids"].dataType.elementType)
    blocks = corpus.select(
        col("block").alias("scored"),
        "doc_ids",
        "training",
        "lengths",
        "codes",
        "classes",
    )
    cogrouped = blocks.groupBy("scored").cogroup(known_words.groupBy("block"))
    schema = StructType([doc_id_field, *StructType.fromDDL(_SCORE_COLUMNS)])
    return cogrouped.applyInArrow(lambda block, counts: score(block, counts), schema)


def spelling_classes(words: pa.Array) -> np.ndarray:
    """Hash each word to a 1-based class using its first two bytes, last two bytes and byte length (capped at 5)."""
    data, offsets = utf8_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    key = np.minimum(np.diff(offsets), 5).astype(np.uint64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        key = key << np.uint64(8) | data[position]
    hashes = key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (1 + hashes % np.uint64(N_CLASSES - 1)).astype(np.int16)


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _BLOCK_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        codes = np.insert(words.codes + 1, words.offsets[1:], 0)
        lengths = np.diff(words.offsets) + 1
        training_mask = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), lengths
        )
        # Assign the smallest codes to the most frequent words so that the high bytes compress well.
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        codes = np.argsort(frequency_order).astype("<u4")[codes]
        vocabulary = pa.concat_arrays(
            [pa.array([END_TOKEN], words.vocabulary.type), words.vocabulary]
        )
        yield pa.record_batch(
            {
                "doc_ids": _to_single_list_array(batch["doc_id"]),
                "block": pa.array([uuid.uuid4().int % 2**62]),
                "training": _to_single_list_array(batch["training"]),
                "lengths": _to_single_list_array(lengths),
                "codes": [
                    zstandard.compress(
                        codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    )
                ],
                "words": _to_single_list_array(vocabulary.take(frequency_order)),
                "classes": _to_single_list_array(
                    np.insert(spelling_classes(words.vocabulary), 0, 0)[frequency_order]
                ),
                "counts": _to_single_list_array(
                    np.bincount(codes[training_mask], minlength=len(frequency_order))
                ),
            }
        )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _decode_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a single block into per-token word codes, per-token classes and document offsets."""
    byte_planes = np.frombuffer(
        zstandard.decompress(block["codes"][0].as_buffer()), np.uint8
    ).reshape(4, -1)
    codes = np.stack(byte_planes, axis=1).view("<u4").ravel()
    classes = block["classes"][0].values.to_numpy()
    return (
        codes,
        classes[codes],
        lengths_to_offsets(block["lengths"][0].values.to_numpy()),
    )


def _accumulate_expected_counts(
    chain: HmmParameters, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected initial, transition and emission counts as indexed rows of one matrix."""
    chain = HmmParameters(*(param.astype(np.float32) for param in chain))
    total = np.zeros(np.vstack(chain).shape)
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        _, classes, offsets = _decode_block(block)
        training_mask = block["training"][0].values.to_numpy(zero_copy_only=False)
        total += np.vstack(
            expected_counts(
                chain,
                classes,
                offsets[:-1][training_mask],
                np.diff(offsets)[training_mask],
            )
        )
    nonzero_rows = np.flatnonzero(total.any(axis=1))
    yield pa.record_batch(
        {
            "row": nonzero_rows,
            **{
                f"state_{state}": counts
                for state, counts in enumerate(total[nonzero_rows].T)
            },
        }
    )


def _reestimate_parameters(
    counts: HmmParameters, class_masses: np.ndarray
) -> HmmParameters:
    """Run the M-step. One pseudocount per class, split by overall state frequency, keeps rare classes neutral."""
    state_prior = _normalize(counts.emission.sum(axis=0) + 1, axis=0)
    emission = class_masses[:, None] * _normalize(counts.emission + state_prior, axis=1)
    return HmmParameters(
        _normalize(counts.initial + 1, 0),
        _normalize(counts.transition + 1, 1),
        _normalize(emission, 0),
    )


def _score_block(
    per_count: HmmParameters, log10_total: float, block: pa.Table, known: pa.Table
) -> pa.Table:
    codes, classes, offsets = _decode_block(block)
    counts = np.zeros(len(block["classes"][0]))
    counts[known["code"].to_numpy()] = known["count"].to_numpy()
    lengths = np.diff(offsets)
    log_count_sums = segment_sums(np.log10(counts + 0.5)[codes], offsets, np.float64)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "training": block["training"][0].values,
            "n_tokens": lengths,
            "n_known": segment_sums((counts > 0)[codes], offsets),
            "base_score": log_count_sums - lengths * log10_total,
            "score": log_count_sums
            + log10_likelihoods(per_count, classes, offsets[:-1], lengths),
        }
    )


def _collect_dense_matrix(sparse_rows: DataFrame, n_rows: int) -> np.ndarray:
    """Collect (row index, *values) records into a dense matrix with `n_rows` rows. Missing rows are zero."""
    row_indices, *columns = (
        column.to_numpy() for column in sparse_rows.toArrow().columns
    )
    matrix = np.zeros((n_rows, len(columns)))
    matrix[row_indices] = np.column_stack(columns)
    return matrix


def _normalize(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
