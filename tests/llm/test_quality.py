"""Test the text statistics, monotonic boosted trees and additive model used for quality filtering."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    junk,
    make_edge_case_documents,
    prose,
    table,
    write_corpus_tables,
)
from tripstrata.llm.additive_model import fit_additive_model
from tripstrata.llm.boosted_trees import fit_forest
from tripstrata.llm.boosting import probability
from tripstrata.llm.quality_classifier import fit_quality_model, score_quality
from tripstrata.llm.quality_rules import apply_rules, fit_quality_rules
from tripstrata.llm.queries import quality_scores
from tripstrata.llm.tables import read_table
from tripstrata.llm.text_statistics import sample_labelled_features

TRAINING_DOCUMENTS = [
    (1000 + i, (prose if i % 4 else junk)(i, 60 + i)) for i in range(200)
]
LABELS = [(1000 + i, int(i % 4 > 0)) for i in range(200)]
EDGE_CASE_LABELS = [*LABELS, LABELS[0], (None, 1), (0, None), (1, 7), (999_999, 0)]


def expected_text_statistics(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(b"".join(words).decode()),
        sum(map(data.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_rules_compute_exact_edge_case_statistics_and_reject_unseen_low_quality_text(
    spark,
):
    words = prose(8, 200).split()
    half_repeated = [
        (40 + extra, " ".join(words[:60] + words[: 20 + extra])) for extra in (0, 1)
    ]
    rows = [
        *make_edge_case_documents(),
        *half_repeated,
        (42, prose(7, 49)),
        (43, prose(7, 50)),
    ]
    rows += [(50 + variant, junk(900 + variant)) for variant in range(3)]
    rules = fit_quality_rules(
        table(spark, "documents", TRAINING_DOCUMENTS + rows),
        table(spark, "labels", EDGE_CASE_LABELS),
    )
    results = apply_rules(table(spark, "documents", rows), rules)

    assert_same_rows(
        results.drop("kept", "score"),
        [(doc_id, *expected_text_statistics(text)) for doc_id, text in rows],
    )
    retained_ids = {row.doc_id for row in results.filter("kept").collect()}
    assert retained_ids - {40} == {20, 21, 22, 23, 43, None, -(2**63), 2**63 - 1}


@pytest.mark.parametrize("labels", [[], [(1001, 1)]])
def test_only_base_rules_reject_without_negative_examples(spark, labels):
    documents = table(spark, "documents", [*TRAINING_DOCUMENTS[:8], (0, None)])
    results = apply_rules(
        documents, fit_quality_rules(documents, table(spark, "labels", labels))
    ).collect()
    assert all(row.kept == (row.doc_id != 0) for row in results)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = table(spark, "documents", TRAINING_DOCUMENTS * 2)
    labels = table(spark, "labels", EDGE_CASE_LABELS)
    features, _ = sample_labelled_features(documents, labels, 30)
    assert len(features) == 30
    assert np.array_equal(
        features,
        sample_labelled_features(documents.repartition(3), labels.repartition(5), 30)[
            0
        ],
    )


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (4000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(9 * features).sum(axis=1)
    forest = fit_forest(
        features, (signal + rng.normal(0, 0.3, 4000) > 0).astype(float), [1, -1, 0]
    )
    score_deltas = []
    for feature in range(3):
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature] = np.tile(np.linspace(-1.5, 1.5, 50), 100)
        score_deltas.append(np.diff(forest.predict(grid).reshape(100, 50)))
    assert score_deltas[0].min() >= -1e-12 and score_deltas[0].max() > 0.01
    assert score_deltas[1].max() <= 1e-12 and score_deltas[1].min() < -0.01
    assert score_deltas[2].min() < -0.01 and score_deltas[2].max() > 0.01


def test_forest_predictions_match_recursive_tree_traversal():
    features = np.random.default_rng(1).normal(size=(300, 2))
    forest = fit_forest(
        features, (features.prod(axis=1) > 0).astype(float), [0, 0], n_trees=10
    )

    def get_leaf_value(node: int, row: np.ndarray) -> float:
        if forest.left[node] == node:
            return forest.value[node]
        return get_leaf_value(
            forest.left[node] + (row[forest.feature[node]] > forest.threshold[node]),
            row,
        )

    logits = [
        forest.prior + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in features
    ]
    assert forest.predict(features) == pytest.approx(probability(np.array(logits)))


def test_additive_model_needs_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(2).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    main_effects, pairwise = (
        fit_additive_model(features[:3000], labels[:3000].astype(float), n_pairs)
        for n_pairs in (0, 1)
    )
    assert np.mean((main_effects.predict(features[3000:]) > 0.5) == labels[3000:]) < 0.6
    assert np.mean((pairwise.predict(features[3000:]) > 0.5) == labels[3000:]) > 0.95
    assert [term.features for term in pairwise.terms] == [
        (0,),
        (1,),
        (2,),
        (3,),
        (1, 3),
    ]


def test_classifier_scores_edge_case_documents_by_text_only(spark):
    rows = [*make_edge_case_documents(), (50, junk(900))]
    model = fit_quality_model(
        table(spark, "documents", TRAINING_DOCUMENTS + rows),
        table(spark, "labels", EDGE_CASE_LABELS),
    )
    scored_rows = score_quality(table(spark, "documents", rows), model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[0] == scores[1] and scores[20] == scores[21] > 0.9 and scores[50] < 0.3
    )


def test_scores_default_to_one_half_without_labels(spark):
    documents = table(spark, "documents", TRAINING_DOCUMENTS[:3])
    scores = score_quality(
        documents, fit_quality_model(documents, table(spark, "labels", []))
    )
    assert [row.score for row in scores.collect()] == [0.5] * 3


def test_predicts_held_out_labels_without_leakage(spark, city, tmp_path):
    scores = quality_scores(spark, city)
    labels = read_table(spark, city, "labels")
    held_out_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.95

    flipped = [
        (row.doc_id, row.quality ^ (zlib.crc32(b"%d" % row.doc_id) % 4 == 2))
        for row in labels.collect()
    ]
    documents = zip(
        *pq.read_table(f"{city}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert_same_rows(
        quality_scores(
            spark, write_corpus_tables(tmp_path, documents=documents, labels=flipped)
        ),
        scores,
    )


def test_learned_rules_generalize_to_held_out_labels(spark, city):
    documents = read_table(spark, city, "documents")
    labels = read_table(spark, city, "labels")
    results = apply_rules(
        documents, fit_quality_rules(documents, labels.filter("doc_id % 2 = 0"))
    )
    held_out_rows = (
        results.filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in held_out_rows]) > 0.95
