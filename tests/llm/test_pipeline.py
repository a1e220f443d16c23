"""Test that each pipeline stage drops only the rows it targets and passes the rest through unchanged."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    junk,
    make_edge_case_documents,
    prose,
    table,
    write_corpus_tables,
)

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = prose(77, 25)
CLEAN_DOCUMENTS = [
    (100 + n, prose(100 + n, 80 + n, ("en", "fr")[n % 2]), ("en", "fr")[n % 2], "a")
    for n in range(80)
]
LOW_QUALITY_DOCUMENTS = [(200 + n, junk(n), "en", "b") for n in range(30)]
LONG_DOCUMENT = (300, prose(300, 5000), None, None)
INJECTED_DOCUMENTS = [
    (301, CLEAN_DOCUMENTS[0][1], "en"),
    (302, f"{LONG_DOCUMENT[1]} edited"),
    (303, f"{prose(303)} {BENCHMARK_ITEM} {prose(304)}", "en"),
    (
        304,
        prose(305).translate(
            {code_point: code_point + 975 for code_point in range(97, 123)}
        ),
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    labels = [(row[0], 1) for row in CLEAN_DOCUMENTS[:50]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCUMENTS[:24]
    ]
    documents = [
        *CLEAN_DOCUMENTS,
        *LOW_QUALITY_DOCUMENTS,
        LONG_DOCUMENT,
        *INJECTED_DOCUMENTS,
        (400, None),
    ]
    return write_corpus_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_pipeline_packs_only_clean_documents_without_losing_tokens(
    spark, folder, encode
):
    token_ids = {}
    for chunk in sorted(corpus_pipeline.run(spark, folder).collect()):
        token_ids.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert token_ids == {
        row[0]: [*encode(row[1]), 0] for row in [*CLEAN_DOCUMENTS, LONG_DOCUMENT]
    }


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (
            "quality_rules",
            [
                (1, None),
                (2, ""),
                (None, junk(50)),
                (7, junk(51)),
                *LOW_QUALITY_DOCUMENTS,
            ],
        ),
        (
            "language_id",
            [(1, None), (2, ""), (None, "1 2 3"), (7, INJECTED_DOCUMENTS[3][1])],
        ),
        (
            "simhash_near_dedup",
            [
                (8, prose(7)),
                (7, prose(7)),
                (None, prose(7)),
                (None, prose(8)),
                INJECTED_DOCUMENTS[1],
            ],
        ),
        (
            "benchmark_decontamination",
            [
                (None, BENCHMARK_ITEM),
                (7, INJECTED_DOCUMENTS[2][1]),
                (9, BENCHMARK_ITEM),
                (9, BENCHMARK_ITEM),
            ],
        ),
    ],
)
def test_stage_handles_null_and_duplicate_ids(spark, folder, stage, dropped):
    retained = [
        *CLEAN_DOCUMENTS,
        LONG_DOCUMENT,
        (7, prose(7)),
        (7, prose(10)),
        (None, prose(8)),
        (None, prose(9)),
    ]
    retained += [] if stage == "simhash_near_dedup" else [CLEAN_DOCUMENTS[0]]
    retained += (
        [(1, None)]
        if stage in ("simhash_near_dedup", "benchmark_decontamination")
        else []
    )
    documents = table(spark, "documents", dropped + retained)
    result = STAGES[stage](spark, documents, folder)
    assert result.dtypes == documents.dtypes
    assert_same_rows(result, table(spark, "documents", retained))


def test_packing_stage_handles_edge_case_documents(spark, folder, encode):
    rows = make_edge_case_documents()
    actual = Counter()
    expected = Counter()
    for chunk in STAGES["best_fit_packing"](
        spark, table(spark, "documents", rows), folder
    ).collect():
        actual[chunk.doc_id] += chunk.length
    for doc_id, text in rows:
        expected[doc_id] += len(encode(text)) + 1
    assert actual == expected


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_tables(tmp_path)).isEmpty()
