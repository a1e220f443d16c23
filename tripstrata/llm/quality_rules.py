"""Quality filtering with two fixed heuristics, followed by boosted trees trained on document statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.llm.batches import filter_texts, map_texts, sanitize_text
from tripstrata.llm.boosted_trees import Forest, fit_forest
from tripstrata.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    compute_features,
    sample_labelled_features,
)

# Force the score to be non-increasing (-1) or non-decreasing (1) in these features, regardless of label noise.
MONOTONIC_CONSTRAINTS = {
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "top_word_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "letter_share": 1,
}
_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Keeps texts with at least `min_words` words, at most `max_repeat_percent` repeated, and score >= `min_score`."""

    trees: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        counts = compute_text_counts(texts)
        n_words = counts["n_words"]
        score = self.trees.predict(compute_features(counts))
        base_failed = (n_words < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        result = {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= self.min_score),
            "score": score,
        }
        return {name: counts[name] for name in _REPORTED_METRICS} | result


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    max_training_rows: int = 20_000,
) -> QualityRules:
    """Fit boosted trees with monotonic constraints to the `quality` labels of at most `max_training_rows` documents.

    If there are no valid labels, every score is 0.5, so only the fixed rules reject documents.
    """
    if unknown := constraints.keys() - FEATURES.keys():
        raise ValueError(f"no such features: {sorted(unknown)}")
    features, quality = sample_labelled_features(documents, labels, max_training_rows)
    return QualityRules(
        fit_forest(features, quality, [constraints.get(name, 0) for name in FEATURES])
    )


def apply_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute metrics and evaluate the rules on each row's full `text`, in a single pass without a shuffle.

    Returns `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in trigrams that
    repeat within the text). `base_failed` flags rows with too few words or too many repeated words. `kept` is
    true if the row passes both checks and the model's `score` meets the threshold.

    Null or empty text has no words and fails. Thresholds are inclusive. Rows are evaluated independently,
    regardless of id or duplicates. Empty input returns an empty DataFrame.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in _REPORTED_METRICS),
            "base_failed boolean, kept boolean, score double",
        ]
    )
    return map_texts(
        documents.select("doc_id", sanitize_text()),
        lambda texts: rules.judge(texts).values(),
        schema,
    )


def drop_rejected(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Filter to the rows that `apply_rules` marks as `kept`, preserving all input columns."""
    return filter_texts(documents, lambda texts: rules.judge(texts)["kept"])
