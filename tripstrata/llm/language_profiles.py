"""Estimate the likelihood of a text in each language from the byte trigrams of its words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_extract, when

from tripstrata.llm.batches import (
    split_batches,
    limit_arrow_batch_size,
    segment_sums,
    split_words,
    utf8_bytes,
    sanitize_text,
)
from tripstrata.llm.sampling import stratified_sample
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.workspace import materialize

UNDETERMINED = "und"
_BUCKET_BITS = 16
# Fraction of each language's trigrams assumed to come from names, loanwords and noise.
_NOISE = 0.1


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram profiles. `log_ratios[language, trigram]` is relative to the uniform `UNDETERMINED` profile in row 0."""

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (text, language) log-likelihood matrix and a mask of the texts that contain letters."""
        words = split_words(texts)
        trigrams, offsets = _trigrams(words.vocabulary)
        word_scores = (
            segment_sums(ratios[trigrams], offsets, np.float64)
            for ratios in self.log_ratios
        )
        text_scores = np.column_stack(
            [
                segment_sums(scores[words.codes], words.offsets, np.float64)
                for scores in word_scores
            ]
        )
        # Each byte appears in three trigrams, so divide by 3 to count its evidence only once.
        return (
            text_scores / 3,
            segment_sums(np.diff(offsets)[words.codes], words.offsets) > 0,
        )


def primary_language(tag: Column) -> Column:
    """Return the lowercase primary language subtag of a tag such as `en-GB`, or null if there is none."""
    language = regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return when(~language.isin("", UNDETERMINED), language)


def fit_language_profiles(
    documents: DataFrame, max_training_rows: int = 20_000, max_languages: int = 256
) -> LanguageProfiles:
    """Fit trigram profiles on the full `text` of rows with a `lang` label, sampling at most `max_training_rows` ids.

    The sample is stratified evenly by language, so even very rare languages are learned. Without labelled rows,
    no language is known and every text is undetermined. Raises ValueError if there are more than `max_languages`.
    """
    labelled = documents.select(
        "doc_id", primary_language(col("lang")).alias("language"), sanitize_text()
    )
    labelled = labelled.dropna(subset=["doc_id", "language"])
    sampled_ids = materialize(
        stratified_sample(labelled, max_training_rows, "language").select("doc_id"),
        "sample",
    )
    sample = labelled.join(broadcast_if_small(sampled_ids), "doc_id", "left_semi").drop(
        "doc_id"
    )
    partial_counts = limit_arrow_batch_size(sample).mapInArrow(
        _count_trigrams, "language string, trigram long, count double"
    )
    row_limit = max_languages * 2**_BUCKET_BITS + 1
    trigram_counts = (
        partial_counts.groupBy("language", "trigram")
        .agg(F.sum("count").alias("count"))
        .limit(row_limit)
        .toArrow()
    )
    languages, language_indices = np.unique(
        trigram_counts["language"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    counts = np.zeros((1 + len(languages), 2**_BUCKET_BITS))
    counts[0] = 1
    counts[1 + language_indices, trigram_counts["trigram"].to_numpy()] = trigram_counts[
        "count"
    ].to_numpy()
    ratios = (1 - _NOISE) * counts / counts.mean(axis=1, keepdims=True) + _NOISE
    return LanguageProfiles(
        [UNDETERMINED, *languages], np.log(ratios).astype(np.float32)
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in split_batches(batches):
        for language in batch["language"].unique().to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            trigrams, offsets = _trigrams(words.vocabulary)
            weights = np.repeat(np.bincount(words.codes), np.diff(offsets))
            totals[language] = totals.get(language, 0.0) + np.bincount(
                trigrams, weights, 2**_BUCKET_BITS
            )
    for language, counts in totals.items():
        observed = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(observed)),
                "trigram": observed,
                "count": counts[observed],
            }
        )


def _trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigrams centred on each letter byte, and each word's offset into that array."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words).cast(pa.string()), " ", ""
    )
    data, offsets = utf8_bytes(pc.replace_substring_regex(padded, r"[^\pL\pM ]+", " "))
    positions = np.flatnonzero(data != ord(" "))
    packed = (
        data[positions - 1].astype(np.uint32) << 16
        | data[positions].astype(np.uint32) << 8
        | data[positions + 1]
    )
    return packed * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _BUCKET_BITS
    ), np.searchsorted(positions, offsets)
