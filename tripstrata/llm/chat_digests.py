"""Digests of formatted conversations, used to verify that windowing drops no turns and duplicates no targets."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.llm.batches import limit_arrow_batch_size
from tripstrata.llm.chat_format import parse_windows


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Parse the rendered windows and return one row of counts and hashes per `conv_id`.

    `turns_sha256` covers the role and the text of each turn, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. `formatted_chars` is the total length of all windows.

    Spark's SHA-256 needs its whole input in one row, so conversations flagged `in_sections` are sorted by Spark
    and hashed incrementally in Python, one batch of windows at a time. If there are none, no Python runs in tasks.
    """
    # The windows of a single-section conversation are already co-located, so only the others need another shuffle.
    single_section_digests = _digest_by_aggregation(
        _extract_digest_inputs(windows.where(~col("in_sections")))
    )
    multi_section_windows = windows.where("in_sections")
    return (
        single_section_digests
        if multi_section_windows.isEmpty()
        else single_section_digests.union(
            _digest_by_streaming(
                _extract_digest_inputs(multi_section_windows),
                single_section_digests.schema,
            )
        )
    )


def _extract_digest_inputs(windows: DataFrame) -> DataFrame:
    """Extract the text and counts that each window contributes to its conversation's digests."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_windows(windows).select(
        "conv_id",
        "section",
        "window",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("all"),
        array_join("targets", "").alias("loss"),
        length("text").alias("formatted_chars"),
    )


def _digest_by_aggregation(digest_inputs: DataFrame) -> DataFrame:
    conversations = digest_inputs.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        array_sort(collect_list(struct("section", "window", "all", "loss"))).alias(
            "texts"
        ),
        F.sum("formatted_chars").alias("formatted_chars"),
    )

    def concat_field(field: str) -> Column:
        return array_join(col("texts")[field], "")

    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(concat_field("all"), 256).alias("turns_sha256"),
        length(concat_field("loss")).cast("long").alias("loss_chars"),
        sha2(concat_field("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _digest_by_streaming(digest_inputs: DataFrame, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (window for batch in batches for window in batch.to_pylist())
        for conv_id, conv_windows in groupby(windows, lambda window: window["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_digest_conversation(conv_windows)}],
                arrow_schema,
            )

    binary_columns = {name: col(name).cast("binary") for name in ("all", "loss")}
    digest_inputs = digest_inputs.withColumn("loss_chars", length("loss")).withColumns(
        binary_columns
    )
    sorted_inputs = digest_inputs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    return limit_arrow_batch_size(sorted_inputs).mapInArrow(digest_partition, schema)


def _digest_conversation(windows: Iterable[dict]) -> dict:
    """Compute the counts and hashes of one conversation in a single pass over its sorted windows."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for window in windows:
        turns_hash.update(window["all"])
        loss_hash.update(window["loss"])
        for name in counts:
            counts[name] += window[name]
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
