"""Document-level text counts and the features derived from them for the quality models."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripstrata.llm.batches import (
    TokenizedBatch,
    map_texts,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    utf8_bytes,
    sanitize_text,
)
from tripstrata.llm.sampling import bounded_sample
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.workspace import materialize

# Characters are classified by their UTF-8 lead byte. All non-ASCII characters count as letters.
_NON_ASCII_LEAD_BYTES = bytes(range(0xC0, 0x100))
_LEAD_BYTES_BY_COUNTER = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _NON_ASCII_LEAD_BYTES,
    "n_letters": string.ascii_letters.encode() + _NON_ASCII_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_full_stops": b".",
    "n_commas": b",",
    "n_exclamations": b"!?",
}
# Function words are short in most languages, so word length approximates their share without a stop word list.
_SHORT_WORD_CHARS = 3

# Feature name -> (numerator count, denominator count).
FEATURES = {
    "n_words": ("n_words", "one"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "full_stops_per_word": ("n_full_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word_repeats", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return exact per-text counts, keyed by name. Words are split on ASCII whitespace, and lines on line feeds."""
    return {
        "one": np.ones(len(texts)),
        **_character_counts(texts),
        **_line_counts(texts),
        **_word_counts(texts),
    }


def compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`. A zero denominator gives zero."""
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in FEATURES.values()]
    )


def sample_labelled_features(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and `quality` labels for a sample of at most `max_rows` documents labelled 0 or 1.

    Sampling is done on ids, so no text is shuffled and features are computed only for sampled documents. Null ids
    never match. Labels are deduplicated, and a document with both labels contributes a row for each.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    sampled_labels = bounded_sample(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi"), max_rows
    )
    texts = documents.select("doc_id", sanitize_text()).join(
        broadcast_if_small(materialize(sampled_labels, "sample")), "doc_id"
    )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features = map_texts(
        texts, lambda batch: compute_features(compute_text_counts(batch)).T, schema
    )
    sample = features.distinct().orderBy(*features.columns).limit(max_rows).toArrow()
    return np.column_stack([sample[name].to_numpy() for name in FEATURES]), sample[
        "quality"
    ].to_numpy().astype(float)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    histograms = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return {
        name: histograms[:, list(lead_bytes)].sum(axis=1)
        for name, lead_bytes in _LEAD_BYTES_BY_COUNTER.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_ids = offsets_to_segment_ids(lines_by_text.offsets.to_numpy())[has_word]
    text_line_ids = _factorize_pairs(
        text_ids, lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_ids[~_is_first_occurrence(text_line_ids)], minlength=len(texts)
        ),
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    text_word_ids = _factorize_pairs(text_ids, words.codes)
    term_freqs = np.bincount(text_word_ids)
    is_first = _is_first_occurrence(text_word_ids)
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, text_ids[is_first], term_freqs - 1)
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= _SHORT_WORD_CHARS
    is_short &= pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
    return {
        "n_words": np.diff(words.offsets),
        "n_distinct_words": segment_sums(is_first, words.offsets),
        "n_top_word_repeats": top_word_repeats,
        "n_short_words": segment_sums(is_short[words.codes], words.offsets),
        "n_repeat_words": segment_sums(
            _in_repeated_trigram(words, text_ids, text_word_ids, term_freqs),
            words.offsets,
        ),
    }


def _in_repeated_trigram(
    words: TokenizedBatch,
    text_ids: np.ndarray,
    text_word_ids: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs at least twice in the same text."""
    is_repeated = (term_freqs > 1)[text_word_ids]
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_ids[:-2] == text_ids[2:])
    )
    trigram_ids = _factorize_pairs(
        _factorize_pairs(text_word_ids[starts], words.codes[starts + 1]),
        words.codes[starts + 2],
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode distinct pairs of 32-bit values as integer codes starting at 0, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code produced by `_factorize_pairs`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
