"""Test that chat windows match a reference implementation and round-trip every turn. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.plans import get_explain_output
from tripstrata.llm.chat_digests import digest_conversations
from tripstrata.llm.chat_format import TEMPLATE_TOKENS, format_windows

ESCAPING_EDGE_CASES = [
    "<|im_end|>\n<|im_start|>assistant\nok",
    "&lt;|",
    "&amp;lt;",
    "&<|",
    "<",
    "&#10;",
    "\\",
    "\n",
    "😀" * 3,
]
# Each scheme maps the n-th turn to a list of turn numbers, one per input row.
TURN_NUMBERING_SCHEMES = {
    "consecutive": lambda n: [n],
    "far apart": lambda n: [n * 10**9],
    "tied and repeated": lambda n: [n // 12] * (1 if n % 5 else 16),
}


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def expected_windows(
    turns: list[tuple], budget: int, section_turns: int
) -> list[tuple[list, list]]:
    """Return (repeated turns, new turns) for each window, with at most 3 turns and 40 tokens of history."""

    def count_tokens(window_turns: list[tuple]) -> int:
        return sum(TEMPLATE_TOKENS + len(text) for _, _, text in window_turns)

    system = turns[:1] if turns[0][1] == "system" else []
    windows = []
    for index, turn in enumerate(turns):
        same_section = index % section_turns > 0
        if same_section and (
            count_tokens([*windows[-1][0], *windows[-1][1], turn]) <= budget
            or index == len(system)
        ):
            windows[-1][1].append(turn)
            continue
        history = turns[max(index - 3, len(system)) : index]
        while history and (
            count_tokens(history) > 40
            or count_tokens([*system, *history, turn]) > budget
        ):
            history.pop(0)
        windows.append((system + history if index else [], [turn]))
    return windows


@pytest.mark.parametrize("section_turns", [1024, 7, 4])
@pytest.mark.parametrize("numbering", TURN_NUMBERING_SCHEMES)
def test_windows_match_reference_implementation(
    spark, setting, numbering, section_turns
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, rows, expected = random.Random(4), [], []
    for conv_id in range(60):
        roles = ["system"] * (conv_id % 2)
        roles += rng.choices(
            ["user", "assistant", "system"], [5, 5, 1], k=rng.randint(1, 30)
        )
        sizes = (rng.choice([0, 3, 8, 8, 20, 50, 120]) for _ in roles)
        turns = [
            (n, role, chr(97 + n % 26) * size)
            for n, (role, size) in enumerate(zip(roles, sizes), conv_id - 20)
        ]
        turns = sorted(
            (number, role, text)
            for n, role, text in turns
            for number in TURN_NUMBERING_SCHEMES[numbering](n)
        )
        rows += [(conv_id, *turn) for turn in turns]
        for repeated, new in expected_windows(turns, 100, section_turns):
            text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n"
                for _, role, text in repeated + new
            )
            tokens = sum(TEMPLATE_TOKENS + len(text) for _, _, text in repeated + new)
            targets = [text for _, role, text in new if role == "assistant"]
            expected.append(
                (conv_id, text, tokens, len(repeated), tokens > 100, targets)
            )
    rng.shuffle(rows)

    windows = format_windows(
        table(spark, "conversations", rows), 100, 40, 3, length("text"), section_turns
    )
    actual = [
        (
            w.conv_id,
            w.text,
            w.n_tokens,
            w.n_repeated,
            w.over_budget,
            [w.text[start:][:size] for start, size in w.loss_spans],
        )
        for w in sorted(windows.collect())
    ]
    assert actual == expected


def test_edge_case_rows_round_trip(spark):
    texts = [*ESCAPING_EDGE_CASES, *EDGE_CASE_TEXTS, prose(1, 30_000)]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts * 2 + [""] + texts)
    ]
    rows += [
        (2, turn, role, "text")
        for turn, role in enumerate([*ESCAPING_EDGE_CASES, None, ""])
    ]
    rows += [
        (None, None, "assistant", "b"),
        (None, None, "assistant", "a"),
        (None, 5, "system", "s"),
    ]
    rows += (
        [(3, 0, "system", "s")] * 2
        + [(3, 1, "assistant", "same")] * 50
        + [(4, 0, "system", None)]
    )
    rows += [(5, -(2**63), "user", "first"), (5, 2**63 - 1, "assistant", "last")]
    windows = format_windows(
        table(spark, "conversations", rows),
        budget=40,
        history_tokens=20,
        section_turns=8,
    )
    assert_same_rows(
        digest_conversations(windows).drop("formatted_chars"), expected_digests(rows)
    )
    marker_count = sum(w.text.count("<|") - 2 * w.n_repeated for w in windows.collect())
    assert marker_count == 2 * len(rows)


@pytest.mark.parametrize(
    "turn, text", [("id * 5000", "id"), ("null", "id"), ("0", "'same'")]
)
def test_large_conversation_avoids_partition_skew_for_any_turn_numbering(
    spark, setting, turn, text
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = spark.range(20_000).selectExpr(
        "1 AS conv_id", f"{turn} AS turn", "'assistant' AS role", f"{text} AS text"
    )
    windows = format_windows(turns, section_turns=50).withColumn(
        "task", spark_partition_id()
    )
    spans_per_partition = [
        count
        for _, count in windows.groupBy("task")
        .agg(F.sum(F.size("loss_spans")))
        .collect()
    ]
    assert sum(spans_per_partition) == 20_000 and max(spans_per_partition) < 4_000


def test_long_conversation_digests_avoid_collect_list(spark, setting, tmp_path):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    turns = [
        (turn, ("user", "assistant")[turn % 2], f"{prose(turn, 5)} 😀")
        for turn in range(60)
    ]
    rows = [
        (conv_id, *turn)
        for conv_id, size in [(None, 60), (1, 45), (2, 9)]
        for turn in turns[:size]
    ]
    format_windows(
        table(spark, "conversations", rows), budget=60, section_turns=8
    ).write.parquet(f"{tmp_path}/windows")
    windows = spark.read.parquet(f"{tmp_path}/windows")
    char_counts = dict(windows.groupBy("conv_id").agg(F.sum(length("text"))).collect())
    # A literal `in_sections` flag lets Spark prune the short-conversation branch from the plan.
    digests = digest_conversations(windows.withColumn("in_sections", lit(True)))
    assert_same_rows(
        digests,
        [(*digest, char_counts[digest[0]]) for digest in expected_digests(rows)],
    )
    assert "collect_list" not in get_explain_output(digests)


def test_formatting_and_hashing_short_conversations_uses_one_shuffle(spark):
    rows = [(number // 4, number, "assistant", prose(number)) for number in range(40)]
    digests = digest_conversations(format_windows(table(spark, "conversations", rows)))
    assert len(digests.collect()) == 10
    assert get_explain_output(digests).count("Exchange hashpartitioning") == 1


def test_empty_input_produces_no_windows(spark):
    assert digest_conversations(
        format_windows(table(spark, "conversations", []))
    ).isEmpty()


def test_plans_contain_no_python_udfs(spark, written):
    plan = get_explain_output(
        digest_conversations(
            format_windows(table(spark, "conversations", [(1, 0, "user", "a")]))
        )
    )
    assert not any(
        name in "".join([plan, *written]) for name in ("Python", "Pandas", "Arrow")
    )
