"""Test forward-backward against brute force, and that the model is normalized and beats a unigram baseline."""

import cProfile
import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, prose, table
from tripstrata.llm import hidden_markov
from tripstrata.llm.batches import lengths_to_offsets
from tripstrata.llm.hidden_markov import (
    HmmParameters,
    expected_counts,
    log10_likelihoods,
)
from tripstrata.llm.language_model import (
    encode_corpus,
    score_corpus,
    spelling_classes,
    train_language_model,
)
from tripstrata.llm.queries import language_model_scores

CORPUS = [(100 + i, prose(i, 200, ("en", "de", "fr")[i % 3])) for i in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        encode_corpus(table(spark, "documents", CORPUS), lit(True))
    )


@pytest.mark.parametrize("symbols_at_once", [4, 1000])
def test_forward_backward_matches_brute_force(monkeypatch, symbols_at_once):
    monkeypatch.setattr(hidden_markov, "_SYMBOLS_AT_ONCE", symbols_at_once)
    rng = np.random.default_rng(0)
    hmm = HmmParameters(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )
    lengths = np.array([3, 1, 6, 3, 2, 1])
    symbols = rng.integers(4, size=lengths.sum())
    starts = lengths_to_offsets(lengths)[:-1]

    likelihoods = []
    counts = HmmParameters(*(np.zeros(param.shape) for param in hmm))
    for sequence in np.split(symbols, starts[1:]):
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        transitions = (paths[:, :-1], paths[:, 1:])
        emissions = (sequence[None], paths)
        path_probs = (
            hmm.initial[paths[:, 0]]
            * hmm.transition[transitions].prod(1)
            * hmm.emission[emissions].prod(1)
        )
        likelihoods.append(path_probs.sum())
        for param_counts, indices in zip(
            counts, (paths[:, :1], transitions, emissions)
        ):
            np.add.at(param_counts, indices, path_probs[:, None] / likelihoods[-1])

    assert log10_likelihoods(hmm, symbols, starts, lengths) == pytest.approx(
        np.log10(likelihoods)
    )
    for actual, expected in zip(expected_counts(hmm, symbols, starts, lengths), counts):
        assert actual == pytest.approx(expected)


def test_batched_long_sequences_use_about_two_matrix_products_per_step():
    rng = np.random.default_rng(0)
    hmm = HmmParameters(
        np.full(4, 0.25), 0.9 * np.eye(4) + 0.025, rng.dirichlet(np.ones(50), 4).T
    )
    lengths = np.full(200, 2000)
    symbols = rng.integers(50, size=lengths.sum())
    starts = lengths_to_offsets(lengths)[:-1]
    with cProfile.Profile() as profile:
        counts = expected_counts(
            HmmParameters(*(param.astype(np.float32) for param in hmm)),
            symbols,
            starts,
            lengths,
        )
    assert (
        0
        < sum(
            call.callcount for call in profile.getstats() if "'dot'" in str(call.code)
        )
        < 2.5 * 2000
    )
    assert counts.emission.sum(axis=1) == pytest.approx(np.bincount(symbols), rel=1e-4)


@pytest.mark.parametrize("rare", [0.1, 1e-6, 1e-12, 0])
@pytest.mark.parametrize("symbols_in_cache", [1, 100])
def test_long_low_probability_sequences_do_not_underflow_in_float32(
    monkeypatch, symbols_in_cache, rare
):
    monkeypatch.setattr(hidden_markov, "_SYMBOLS_IN_CACHE", symbols_in_cache)
    transition = np.array(
        [[0.5, 0.5 - rare, rare], [rare, 0.5, 0.5 - rare], [0.5 - rare, rare, 0.5]]
    )
    hmm = HmmParameters(np.full(3, 1 / 3), transition, 1e-6 * np.eye(3) + 1e-16)
    lengths = np.array([700, 1, 333, 700, 2])
    symbols = -np.arange(lengths.sum()) % 3
    starts = lengths_to_offsets(lengths)[:-1]

    counts = HmmParameters(*(np.zeros(param.shape) for param in hmm))
    for sequence in np.split(symbols, starts[1:]):
        forward = []
        state_prior = hmm.initial
        backward = np.ones(3)
        for symbol in sequence:
            forward.append(
                state_prior
                * hmm.emission[symbol]
                / (state_prior @ hmm.emission[symbol])
            )
            state_prior = forward[-1] @ transition
        for step in reversed(range(len(sequence))):
            counts.emission[sequence[step]] += forward[step] * backward
            if step:
                weighted_backward = hmm.emission[sequence[step]] * backward
                weighted_backward /= forward[step - 1] @ transition @ weighted_backward
                counts.transition[...] += transition * np.outer(
                    forward[step - 1], weighted_backward
                )
                backward = transition @ weighted_backward
        counts.initial[...] += forward[0] * backward

    hmm_float32 = HmmParameters(*(param.astype(np.float32) for param in hmm))
    for actual, expected in zip(
        expected_counts(hmm_float32, symbols, starts, lengths), counts
    ):
        assert actual == pytest.approx(expected, rel=1e-4)


def test_emissions_sum_to_one_over_vocabulary_and_one_unknown_per_class(model):
    prob_per_count = model.chain.emission / model.class_masses[:, None]
    vocab_mass = sum(
        prob_per_count[row["class"]] * (row["count"] + 0.5)
        for row in model.vocabulary.collect()
    )
    assert vocab_mass + 0.5 * prob_per_count[1:].sum(axis=0) == pytest.approx(1)
    assert model.chain.transition.sum(axis=1) == pytest.approx(
        1
    ) and model.chain.initial.sum() == pytest.approx(1)


def test_edge_case_scores_match_reference_forward_pass(spark, model):
    word_counts = {row.word: row["count"] for row in model.vocabulary.collect()}
    hmm = model.chain

    def reference_score(text: str | None) -> float:
        words = [word.decode() for word in (text or "").encode().lower().split()]
        log_prob, state_prior = 0.0, hmm.initial
        for word, class_id in zip(
            [*words, ""], [*spelling_classes(pa.array(words, pa.string())), 0]
        ):
            joint = (
                state_prior
                * hmm.emission[class_id]
                * (word_counts.get(word, 0) + 0.5)
                / model.class_masses[class_id]
            )
            log_prob = log_prob + math.log10(joint.sum())
            state_prior = joint / joint.sum() @ hmm.transition
        return log_prob

    rows = make_edge_case_documents()
    scores = score_corpus(
        encode_corpus(table(spark, "documents", rows), lit(None)), model
    )
    assert_same_rows(
        scores.select("doc_id", "score"),
        [(doc_id, reference_score(text)) for doc_id, text in rows],
    )


def test_model_penalizes_language_switching(spark, model):
    english = prose(500, 100, "en").split()
    german = prose(501, 100, "de").split()
    rows = [
        (0, " ".join(english + german)),
        (1, " ".join(word for pair in zip(english, german) for word in pair)),
    ]
    sequential, interleaved = sorted(
        score_corpus(
            encode_corpus(table(spark, "documents", rows), lit(False)), model
        ).collect()
    )
    assert (
        sequential.base_score == pytest.approx(interleaved.base_score)
        and sequential.score > interleaved.score + 20
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained = train_language_model(
        encode_corpus(table(spark, "documents", CORPUS).repartition(3), lit(True))
    )
    assert np.vstack(retrained.chain) == pytest.approx(np.vstack(model.chain), rel=1e-3)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, city):
    held_out = language_model_scores(spark, city).filter("held_out")
    assert (
        held_out.agg(
            F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
        ).first()[0]
        > 0.2
    )
