"""Test that language is identified from the text, with tags, domain suffixes and hosts resolving ambiguous cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, prose, table
from tripstrata.llm.language_id import identify_languages, markup_language
from tripstrata.llm.language_profiles import fit_language_profiles
from tripstrata.llm.queries import document_languages, page_languages
from tripstrata.llm.sampling import stratified_sample
from tripstrata.llm.tables import read_table

# A word that is equally likely in all the synthetic languages.
SHARED_WORD = "jojo"
LANGUAGES = ("de", "en", "fr")
TRAINING_DOCUMENTS = [
    (
        n,
        prose(n, 60, LANGUAGES[n % 3]) + f" {SHARED_WORD}",
        LANGUAGES[n % 3].upper() + "-x",
    )
    for n in range(60)
]


@pytest.fixture(scope="module")
def identify(spark):
    profiles = fit_language_profiles(
        table(
            spark,
            "documents",
            [*TRAINING_DOCUMENTS, (99, None, "en"), (98, "unlabelled", None)],
        )
    )
    assert profiles.languages == ["und", *LANGUAGES]

    def identify(rows: list[tuple], **options) -> list:
        documents = table(spark, "documents", rows)
        return identify_languages(
            documents, profiles, col("lang"), col("source"), **options
        ).collect()

    return identify


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(identify):
    hosts = {
        "de": "https://news.blatt.test/a",
        "en": "daily.test",
        "fr": "http://me@WWW.Journal.test:80/?a=b.de",
    }
    context_rows = [
        (100 + n, prose(n, 40, LANGUAGES[n % 3]), None, hosts[LANGUAGES[n % 3]])
        for n in range(90)
    ]
    cases = {
        (0, SHARED_WORD, None, "https://www.journal.test/other"): "fr",
        (1, SHARED_WORD, None, "https://new-host.blatt.test"): "de",
        (2, SHARED_WORD, None, "https://unseen.example.fr/"): "fr",
        (3, SHARED_WORD, None, "https://unseen.example.co.uk/"): "en",
        (4, SHARED_WORD, "de-CH", None): "de",
        (5, prose(5, 40, "en"), "fr", hosts["de"]): "en",
    }
    predictions = {row.doc_id: row for row in identify([*context_rows, *cases])}
    assert [predictions[case[0]].language for case in cases] == list(cases.values())
    assert all(row.kept for row in predictions.values())


def test_downweights_tag_used_as_corpus_wide_default(identify):
    mislabelled = [(100 + n, prose(n, 40, LANGUAGES[n % 3]), "en") for n in range(150)]
    correctly_labelled = [
        (doc_id, text, LANGUAGES[n % 3])
        for n, (doc_id, text, _) in enumerate(mislabelled)
    ]
    untrusted, trusted = (
        min(identify([(0, SHARED_WORD, "en"), *rows]))
        for rows in (mislabelled, correctly_labelled)
    )
    assert untrusted.confidence < 0.5 and not untrusted.kept
    assert trusted.language == "en" and trusted.confidence > 0.9


def test_returns_prediction_for_every_edge_case_row(identify):
    rows = [
        *make_edge_case_documents(),
        (30, "12 + 34 = 46", "en"),
        (31, "совсем другой язык", "en"),
        (32, prose(1, 50, "fr")),
    ]
    predictions = identify(rows, accepted=["en"])
    results_by_id = {row.doc_id: (row.language, row.kept) for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.confidence <= 1 for row in predictions
    )
    assert {results_by_id[doc_id] for doc_id in (0, 1, 2, 30, 31)} == {("und", False)}
    assert {results_by_id[doc_id] for doc_id in (20, 22, 23, None)} == {
        ("en", True)
    } and results_by_id[32] == ("fr", False)


def test_without_labels_text_is_undetermined_and_kept_if_it_has_letters(spark):
    documents = table(spark, "documents", [(1, prose(1)), (2, None)])
    predictions = identify_languages(
        documents, fit_language_profiles(documents)
    ).collect()
    assert sorted(predictions) == [
        (1, "und", 1.0, "und", True),
        (2, "und", 0.0, "und", False),
    ]


def test_learns_rare_language_from_small_sample(spark):
    common = [(n, prose(n, 30), "en", "a") for n in range(3000)]
    rare = [
        (3000 + n, prose(n, 60, "de"), "de" if n < 3 else None, "a") for n in range(6)
    ]
    documents = table(spark, "documents", common + rare)
    predictions = identify_languages(
        documents,
        fit_language_profiles(documents, max_training_rows=20),
        address=col("source"),
    )
    assert_same_rows(
        predictions.groupBy("language", "kept").count(),
        [("en", True, 3000), ("de", True, 6)],
    )


def test_stratified_sample_is_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 4, 'de', if(id < 300, 'fr', 'en')) AS lang"
    )
    sample = stratified_sample(df, 50, "lang")
    assert_same_rows(
        sample.groupBy("lang").count(), [("de", 4), ("en", 23), ("fr", 23)]
    )
    assert_same_rows(stratified_sample(df.union(df).repartition(3), 50, "lang"), sample)


def test_ignores_labels_whose_texts_have_no_letters(spark):
    documents = table(
        spark,
        "documents",
        [*TRAINING_DOCUMENTS, (97, None, "it"), (98, "", "nl"), (99, "1 + 2", "pl")],
    )
    assert fit_language_profiles(documents).languages == ["und", *LANGUAGES]


def test_sampling_does_not_read_text_column(spark, city, written):
    fit_language_profiles(read_table(spark, city, "documents"))
    assert written and not any("text#" in plan for plan in written)


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(
            table(spark, "documents", TRAINING_DOCUMENTS), max_languages=2
        )


def test_extracts_declared_language_from_markup(spark):
    cases = {
        '<!DOCTYPE html><HTML class="a"\n LANG="de-AT">': "de",
        "<html xml:lang=fr>": "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html data-lang="de"><p lang="fr">': None,
        '<html lang="english">': None,
        None: None,
    }
    pages = table(spark, "pages", [(0, None, html) for html in cases])
    assert dict(pages.select("html", markup_language(col("html"))).collect()) == cases


def test_identifies_held_out_documents_from_text_alone(spark, city):
    documents = read_table(spark, city, "documents")
    profiles = fit_language_profiles(
        documents.filter("doc_id % 2 = 0"), max_training_rows=200
    )
    predictions = (
        identify_languages(documents.filter("doc_id % 2 = 1"), profiles)
        .join(documents, "doc_id")
        .collect()
    )
    assert np.mean([row.language == row.lang for row in predictions]) > 0.98


def test_language_queries_retain_documents_and_agree_with_page_urls(spark, city):
    assert (
        np.mean([row.kept for row in document_languages(spark, city).collect()]) > 0.99
    )
    pages = (
        page_languages(spark, city)
        .join(read_table(spark, city, "pages"), "page_id", "right")
        .collect()
    )
    assert np.mean([f"/{page.language}/" in page.url for page in pages]) > 0.98
