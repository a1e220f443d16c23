"""Test that the leak search returns the same pairs as a brute-force comparison of every item and document."""

import random
from functools import cache

import pytest
import regex

from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, prose, table
from tripstrata.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated_documents,
    find_leaks,
    flag_leaks,
)
from tripstrata.llm.queries import contaminated_documents
from tripstrata.llm.tables import read_table

BENCHMARK_ITEMS = [
    (item_id, prose(700 + item_id, size))
    for item_id, size in enumerate([5, 6, 9, 14, 14, 20, 35, 36, 70, 300])
]


@cache
def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (
        regex.sub(r"[^\p{L}\p{M}\p{N}]", "", word.decode().lower())
        for word in (text or "").encode().split()
    )
    words = [word for word in words if word]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def containment(item: str, text: str | None) -> float:
    item_shingles = shingles(item)
    width = len(min(item_shingles))
    return len(item_shingles & shingles(text, width if width >= 3 else 5)) / len(
        item_shingles
    )


def find_leaks_brute_force(documents, items, threshold: float = 0.8) -> list[tuple]:
    nonempty_items = [(item_id, item) for item_id, item in set(items) if shingles(item)]
    pairs = (
        (doc_id, item_id, containment(item, text))
        for doc_id, text in documents
        for item_id, item in nonempty_items
    )
    return [pair for pair in pairs if pair[2] >= threshold]


def make_contaminated_documents() -> list[tuple]:
    """Embed items in documents of varying length: intact, truncated, reformatted, or as two overlapping halves."""
    rng, texts = random.Random(3), []
    for _, item in BENCHMARK_ITEMS:
        words = item.split()
        half = len(words) // 2
        variants = [
            [words],
            [words[: -rng.randint(1, 3)]],
            [words[:half]],
            [words[: half + 4], words[half:]],
        ]
        for parts in [*variants, [[f"«{word.upper()}» -" for word in words]]]:
            filler = [prose(len(texts), rng.choice([0, 50, 5000])) for _ in range(3)]
            texts.append(
                " ".join(
                    [filler[0], *(f"{' '.join(part)} {filler.pop()}" for part in parts)]
                )
            )
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "threshold, block_bytes", [(0.8, 2**20), (0.3, 4000), (1.0, 2**20)]
)
def test_leak_search_matches_brute_force(spark, threshold, block_bytes):
    documents = [
        *make_edge_case_documents(),
        *make_contaminated_documents(),
        (None, BENCHMARK_ITEMS[3][1]),
        (22, BENCHMARK_ITEMS[4][1]),
        (22, BENCHMARK_ITEMS[4][1]),
    ]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[3],
        (50, None),
        (51, " ?! "),
        (52, "one two three"),
        (None, BENCHMARK_ITEMS[5][1]),
        (53, "a " * 40),
    ]
    tables = table(spark, "documents", documents), table(spark, "benchmark", items)
    expected = find_leaks_brute_force(documents, items, threshold)
    assert len(expected) > 30
    config = LeakSearchConfig(min_containment=threshold, block_bytes=block_bytes)
    assert_same_rows(find_leaks(*tables, config), expected)
    clean_rows = [
        row for row in documents if not find_leaks_brute_force([row], items, threshold)
    ]
    assert_same_rows(
        drop_contaminated_documents(*tables, config),
        table(spark, "documents", clean_rows),
    )


@pytest.mark.parametrize(
    "min_item_words, inside", [(3, [3, 4]), (1, [1, 2, 3, 4]), (5, [])]
)
def test_items_shorter_than_a_shingle_match_as_phrases(spark, min_item_words, inside):
    items = [
        (1, "Quokka"),
        (2, "purple quokka"),
        (3, "Why purple, quokka?"),
        (4, "why purple quokka jumps"),
    ]
    documents = [
        (1, f"{prose(1, 3000)} Why purple quokka jumps"),
        (2, "quokka!"),
        (3, "why purple"),
        (4, "jumps why"),
    ]
    tables = table(spark, "documents", documents), table(spark, "benchmark", items)
    leaks = find_leaks(*tables, LeakSearchConfig(min_item_words=min_item_words))
    assert_same_rows(leaks, [(2, 1, 1.0), *((1, item_id, 1.0) for item_id in inside)])


# The questions and surrounding texts are synthetic.
@pytest.mark.parametrize(
    "item, around",
    [
        (
            "一列火车每小时行驶80公里，三个半小时以后它一共走了多远的路程",
            "今天天气很好",
        ),
        (
            "スーパーでりんごを三つ買うと、代金は全部でいくらになりますか",
            "きょうは晴れです",
        ),
        ("รถไฟวิ่งด้วยความเร็วคงที่สามชั่วโมงจะได้ระยะทางเท่าไร", "วันนี้อากาศดี"),
    ],
    ids=["Chinese", "Japanese", "Thai"],
)
def test_finds_embedded_items_in_scripts_without_spaces(spark, item, around):
    texts = [
        around + item + around,
        f"{prose(1)} {item} {prose(2)}",
        around + item[:-2],
        item[:9] + around,
        None,
    ]
    leaks = find_leaks(
        table(spark, "documents", enumerate(texts)),
        table(spark, "benchmark", [(99, item), *BENCHMARK_ITEMS]),
    )
    scores = {doc_id: score for doc_id, _, score in leaks.collect()}
    assert (
        scores.keys() == {0, 1, 2}
        and scores[0] == scores[1] == 1.0
        and 0.8 <= scores[2] < 1.0
    )


def test_only_items_with_few_words_and_characters_require_full_document_match(spark):
    # The terms are synthetic.
    items = [
        (1, "Polyquokkamethylene hexawombatide"),
        (2, "purple quokka"),
        (3, "为什么"),
    ]
    documents = [
        (1, f"{prose(1)} {' '.join(text for _, text in items)} {prose(2)}"),
        (2, "为什么？"),
    ]
    leaks = find_leaks(
        table(spark, "documents", documents), table(spark, "benchmark", items)
    )
    assert_same_rows(leaks, [(1, 1, 1.0), (2, 3, 1.0)])


def test_shared_template_is_not_a_leak(spark):
    # The question is synthetic.
    template = "which of the following statements about the passage above is most likely to be true"
    items = [
        (item_id, f"{template} {prose(item_id, 3 + item_id % 30)}")
        for item_id in range(600)
    ]
    documents = [
        (
            n,
            " ".join(
                f"{prose(1000 + 9 * n + part, 30)} {template}" for part in range(9)
            ),
        )
        for n in range(40)
    ]
    documents += [(100 + n, f"{documents[n][1]}. {items[n][1]}") for n in (0, 7, 29)]
    expected = find_leaks_brute_force(documents, items)
    assert {(100, 0, 1.0), (107, 7, 1.0), (129, 29, 1.0)} <= set(expected) and len(
        expected
    ) < 600
    assert_same_rows(
        find_leaks(
            table(spark, "documents", documents), table(spark, "benchmark", items)
        ),
        expected,
    )


def test_flag_leaks_preserves_all_rows_and_breaks_ties_by_smallest_item_id(spark):
    text = BENCHMARK_ITEMS[3][1]
    text_at_threshold = " ".join(text.split()[:-2])
    documents = table(
        spark,
        "documents",
        [(1, text), (None, text_at_threshold), (3, prose(3)), (3, prose(3)), (4, None)],
    )
    flagged = flag_leaks(
        documents,
        find_leaks(documents, table(spark, "benchmark", [(9, text), (7, text)])),
    )
    clean_rows = [(doc_id, False, 0, 0.0, None) for doc_id in (3, 3, 4)]
    assert_same_rows(
        flagged, [(1, True, 2, 1.0, 7), (None, True, 2, 0.8, 7), *clean_rows]
    )


@pytest.mark.parametrize(
    "documents, items",
    [
        ([], BENCHMARK_ITEMS),
        (BENCHMARK_ITEMS, []),
        ([(1, None)], BENCHMARK_ITEMS),
        (BENCHMARK_ITEMS, [(1, None)]),
    ],
)
def test_empty_or_null_input_produces_no_leaks(spark, documents, items):
    assert find_leaks(
        table(spark, "documents", documents), table(spark, "benchmark", items)
    ).isEmpty()


def test_contaminated_documents_query_matches_brute_force(spark, city):
    documents = read_table(spark, city, "documents").select("doc_id", "text").collect()
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in find_leaks_brute_force(
            documents, read_table(spark, city, "benchmark").collect()
        )
    }
    flagged = contaminated_documents(spark, city).select("doc_id", "contaminated")
    assert contaminated_ids
    assert_same_rows(
        flagged, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in documents]
    )
