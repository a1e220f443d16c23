"""Interpretable quality scoring with an additive model over document statistics."""

from pyspark.sql import DataFrame

from tripstrata.llm.additive_model import AdditiveModel, fit_additive_model
from tripstrata.llm.batches import map_texts, sanitize_text
from tripstrata.llm.text_statistics import (
    compute_text_counts,
    compute_features,
    sample_labelled_features,
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_pairs: int = 6,
) -> AdditiveModel:
    """Fit the model to the `quality` labels of at most `max_training_rows` documents.

    Null labels are ignored. If there are no valid labels, the model always predicts 0.5.
    """
    return fit_additive_model(
        *sample_labelled_features(documents, labels, max_training_rows), n_pairs
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's `doc_id` and `score` (the probability of label 1) in a single pass without a shuffle.

    The score depends only on the full `text`, so identical texts get the same score regardless of id.
    Null text is scored as an empty string. Empty input returns an empty DataFrame.
    """
    texts = documents.select("doc_id", sanitize_text())
    return map_texts(
        texts,
        lambda batch: [model.predict(compute_features(compute_text_counts(batch)))],
        "score double",
    )
