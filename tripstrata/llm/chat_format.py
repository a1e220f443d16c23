"""Format conversations as training windows within a token budget, using only built-in Spark expressions.

A turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and another newline.
`<|` is escaped in roles and texts, so content cannot inject a turn delimiter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import null_safe_join, row_count
from tripstrata.operators.ranks import floor_div, with_rank_ranges
from tripstrata.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two delimiters, the role and two newlines.
TEMPLATE_TOKENS = 5
# Approximates one token of a subword tokenizer.
_TOKEN_PATTERN = r"\p{L}{1,4}|[^\s\p{L}]"
_MAX_TURN_INDEX = 2**63 - 1
_SECTION_KEYS = ["conv_id", "section"]


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history_tokens: int = 256,
    history_turns: int = 4,
    token_count: Column | None = None,
    section_turns: int = 1024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role`, `text` as windows of complete turns and at most `budget` tokens.

    Each turn is new in exactly one window. A conversation's leading system turn starts each of its windows. It is
    followed by the turns preceding the window's first new turn, limited by `history_turns`, `history_tokens` and
    the budget. `token_count` gives the number of tokens in each text, which is otherwise estimated.

    Returns `conv_id`, the sort keys `section` and `window`, `text`, `n_tokens`, `n_repeated` (the number of leading
    turns repeated from earlier windows) and `loss_spans`. Each span holds the zero-based `start` and the `length`,
    in code points, of a new assistant text. A turn too long for any window is not truncated. It becomes the only
    new turn of a window flagged `over_budget`.

    Conversations are split into sections of `section_turns` turns, so a very long one is spread over many tasks.
    `in_sections` flags conversations with several sections. Each section starts a new window with the usual history.
    Turn numbers only determine order, so gaps are ignored.

    Null roles and texts become empty strings. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept. Rows with a null `conv_id` form one conversation. Empty input produces no windows.
    """
    if not 0 <= history_turns < section_turns:
        raise ValueError("history_turns must be at least 0 and below section_turns")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    estimated_tokens = regexp_count(text, lit(_TOKEN_PATTERN))
    token_cost = TEMPLATE_TOKENS + (
        estimated_tokens
        if token_count is None
        else coalesce(token_count, estimated_tokens)
    ).cast("long")
    turn_number = coalesce(col("turn").cast("long"), lit(_MAX_TURN_INDEX))
    turn = struct(
        turn_number.alias("number"),
        role.alias("role"),
        text.alias("text"),
        token_cost.alias("cost"),
    )
    sections = _split_into_sections(
        turns.select("conv_id", turn.alias("turn")), section_turns, history_turns
    )
    sections = sections.withColumn("room", budget - coalesce("system.cost", lit(0)))
    return _render(_build_windows(sections, history_tokens, history_turns), budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse rendered windows into their new `turns` (`role` and `text`) and the `targets` under the loss mask."""
    rendered_turns = split("text", rf"\Q{TURN_END}\E")
    new_turns = F.slice(
        rendered_turns,
        col("n_repeated") + 1,
        size(rendered_turns) - 1 - col("n_repeated"),
    )
    parts = transform(
        new_turns, lambda turn: split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
    )
    turns = transform(
        parts,
        lambda part: struct(
            unescape(part[0]).alias("role"), unescape(part[1]).alias("text")
        ),
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(substr("text", span["start"] + 1, span["length"])),
    )
    return windows.withColumns({"turns": turns, "targets": targets})


def escape(text: Column) -> Column:
    """Escape `<|` as `&lt;|`. An ampersand is escaped only where it could be mistaken for an escape sequence."""
    return replace(
        regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;"), lit("<|"), lit("&lt;|")
    )


def unescape(text: Column) -> Column:
    for escaped, plain in (("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&")):
        text = replace(text, lit(escaped), lit(plain))
    return text


def _split_into_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Return one row per section, with its `turns` and the conversation's `system` turn.

    A count by id finds the conversations that need splitting. The texts of all others are shuffled only once.
    """
    long_conv_ids = (
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > section_turns)
        .select("conv_id")
    )
    long_conv_ids = broadcast_if_small(materialize(long_conv_ids, "long-conversations"))
    short_conv_turns, long_conv_turns = (
        null_safe_join(turns, long_conv_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    single_section = _collect_turns(
        short_conv_turns.withColumns({"place": lit(0), "may_open": lit(True)}),
        ["conv_id"],
    )
    single_section = single_section.withColumns(
        {"section": lit(0).cast("long"), "in_sections": lit(False)}
    )
    multi_section = _collect_turns(
        _assign_turns_to_sections(
            _rank_turns(long_conv_turns), section_turns, history_turns
        ),
        _SECTION_KEYS,
    )
    sections = single_section.unionByName(
        multi_section.withColumn("in_sections", lit(True))
    )
    first_entry = col("turns")[0]
    return sections.withColumn(
        "system", when(first_entry["opens"], first_entry["turn"])
    )


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Return each distinct turn with the rank range of its duplicates in the conversation (see `with_rank_ranges`).

    Duplicates are counted before any shuffle. The distinct turns are then ranked in evenly sized range partitions,
    regardless of skew in the turn numbers.
    """
    turn_counts = turns.groupBy("conv_id", "turn").agg(row_count().alias("rows"))
    partitioned = turn_counts.repartitionByRange("conv_id", "turn").withColumn(
        "range", spark_partition_id()
    )
    # Spark picks range boundaries by sampling, so materialize the result before anything depends on them.
    return with_rank_ranges(
        materialize(partitioned, "turn-ranges"), ["conv_id"], "turn", col("range")
    )


def _assign_turns_to_sections(
    ranked_turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a `section` and a zero-based position, `place`, within it.

    Negative positions hold context copied from earlier sections: the system turn, then the preceding turns.
    """
    first_index = col("first_rank") - 1
    last_index = col("last_rank") - 1
    last_section = floor_div(col("group_rows") - 1, section_turns)
    section_start = col("section") * section_turns
    last_target_section = least(
        floor_div(last_index + history_turns, section_turns), last_section
    )
    turns = ranked_turns.withColumn(
        "section",
        explode(sequence(floor_div(first_index, section_turns), last_target_section)),
    ).select(
        *_SECTION_KEYS,
        "turn",
        greatest(first_index - section_start, lit(-history_turns)).alias("first_place"),
        least(last_index - section_start, lit(section_turns - 1)).alias("last_place"),
        (col("section") == 0).alias("may_open"),
    )
    system_turns = ranked_turns.filter(
        (first_index == 0) & (col("turn.role") == "system")
    )
    system_position = lit(-history_turns - 1)
    system_turns = system_turns.withColumn(
        "section", explode(sequence(lit(1), last_section))
    )
    # Shuffle duplicates as one row per section, and explode them afterwards.
    shuffled = turns.union(
        system_turns.select(
            *_SECTION_KEYS, "turn", system_position, system_position, lit(True)
        )
    ).repartition(*_SECTION_KEYS)
    return shuffled.withColumn("place", explode(sequence("first_place", "last_place")))


def _collect_turns(positioned_turns: DataFrame, keys: list[str]) -> DataFrame:
    """Collect the sorted `turns` into one row per key. `start` and `end` are prefix sums of their token counts."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("place", "turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_turns = positioned_turns.withColumns(
        {
            "rank": row_number().over(cumulative_window),
            "end": F.sum("turn.cost").over(cumulative_window),
        }
    )
    is_system_prompt = (
        (col("rank") == 1) & col("may_open") & (col("turn.role") == "system")
    )
    # The system prompt is already deducted from every window's budget, so it counts as zero tokens here.
    start = col("end") - when(is_system_prompt, 0).otherwise(col("turn.cost"))
    entry = struct(
        "end",
        start.alias("start"),
        (col("place") < 0).alias("lent"),
        is_system_prompt.alias("opens"),
        "turn",
    )
    return ranked_turns.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias("turns")
    )


def _build_windows(
    sections: DataFrame, history_tokens: int, history_turns: int
) -> DataFrame:
    """Greedily pack turns into windows, returning one row per window with its `history` and `new` turns."""
    turns = col("turns")
    available_tokens = col("room")

    def start_window_if_full(spans: Column, index: Column) -> Column:
        turn = turns[index]
        current_span = try_element_at(spans, lit(-1))
        follows_system = turns[current_span["first"]]["opens"] & (
            current_span["first"] == index - 1
        )
        fits = (
            turn["end"] - turns[current_span["oldest"]]["start"] <= available_tokens
        ) | follows_system
        min_start = least(
            turn["start"],
            greatest(turn["start"] - history_tokens, turn["end"] - available_tokens),
        )
        recent_indices = sequence(greatest(index - history_turns, lit(0)), index)
        oldest_index = array_min(
            F.filter(recent_indices, lambda i: turns[i]["start"] >= min_start)
        )
        extended_spans = array_append(
            spans, struct(oldest_index.alias("oldest"), index.alias("first"))
        )
        return when(turn["lent"] | fits, spans).otherwise(extended_spans)

    def slice_window(span: Column, index: Column) -> Column:
        end = coalesce(get("spans", index + 1)["first"], size(turns))
        history = F.slice(turns, span["oldest"] + 1, span["first"] - span["oldest"])
        return struct(
            history.alias("history"),
            F.slice(turns, span["first"] + 1, end - span["first"]).alias("new"),
        )

    empty_spans = array().cast("array<struct<oldest: int, first: int>>")
    with_spans = sections.withColumn(
        "spans",
        aggregate(sequence(lit(0), size(turns) - 1), empty_spans, start_window_if_full),
    )
    exploded_windows = posexplode(transform("spans", slice_window)).alias(
        "window", "cut"
    )
    passthrough_columns = [*_SECTION_KEYS, "in_sections", "system"]
    return with_spans.select(*passthrough_columns, exploded_windows).select(
        *passthrough_columns, "window", "cut.*"
    )


def _render(windows: DataFrame, budget: int) -> DataFrame:
    def render_turn(turn: Column, index: Column) -> Column:
        header = concat(
            lit(TURN_START),
            replace(escape(turn["role"]), lit("\n"), lit("&#10;")),
            lit("\n"),
        )
        is_target = (turn["role"] == "assistant") & (index >= col("n_repeated"))
        return struct(
            header.alias("head"),
            escape(turn["text"]).alias("body"),
            is_target.alias("is_target"),
        )

    def add_loss_span(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        length = F.length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["is_target"], extended_spans).otherwise(acc["spans"])
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    system_prefix = array_compact(array(when(~col("new")[0]["opens"], col("system"))))
    repeated_turns = concat(
        system_prefix, F.filter("history", lambda entry: ~entry["opens"])["turn"]
    )
    with_turns = windows.withColumns(
        {
            "n_repeated": size(repeated_turns),
            "turns": concat(repeated_turns, col("new.turn")),
        }
    )
    n_tokens = aggregate(
        "turns.cost", lit(0).cast("long"), lambda acc, cost: acc + cost
    )
    texts = transform(
        "pieces", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    initial_acc = struct(lit(0), array()).cast(
        "struct<chars: int, spans: array<struct<start: int, length: int>>>"
    )
    return with_turns.withColumn("pieces", transform("turns", render_turn)).select(
        *_SECTION_KEYS,
        "window",
        array_join(texts, "").alias("text"),
        n_tokens.alias("n_tokens"),
        "n_repeated",
        aggregate("pieces", initial_acc, add_loss_span)["spans"].alias("loss_spans"),
        (n_tokens > budget).alias("over_budget"),
        "in_sections",
    )
