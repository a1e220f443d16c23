"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tripstrata.llm.batches import (
    as_binary,
    split_batches,
    limit_arrow_batch_size,
    spans,
    sanitize_text,
    schema_with_doc_id,
)
from tripstrata.llm.packing_plan import Run, plan_packing
from tripstrata.llm.tokenizing import ENCODER_BATCH_BYTES, Encoder, read_tokenizer
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.workspace import materialize

_RUN_SCHEMA = pa.schema(
    [(name, pa.bool_() if name == "fixed" else pa.int64()) for name in Run._fields]
)
_GROUPS_PER_TASK = 8
_PLACEMENT = ("sequence_id", "offset", "fixed")


def split_into_chunks(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian 32-bit integers). Null or empty text produces one chunk containing only `end_id`. Every row is
    processed, regardless of its id.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition, end_id)
        for batch in split_batches(batches, ENCODER_BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            n_chunks = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = spans(0, n_chunks)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": as_binary(token_ids, chunk_offsets),
                }
            )

    texts = limit_arrow_batch_size(documents.select("doc_id", sanitize_text()))
    return texts.mapInArrow(
        tokenize_and_chunk,
        schema_with_doc_id(texts, "piece int, start long, length long, ids binary"),
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, based on its `length`.

    The whole corpus is treated as one bin packing problem. Only the length histogram is collected to the driver,
    where `plan_packing` assigns a slot to each (length, rank) pair. Chunks are then ranked in salted groups, each
    a small fraction of a partition, so that common lengths are spread across tasks to avoid skew. `fixed` is true
    for sequences proved optimal by the dominance reduction and false for those filled by best fit.

    Other columns are passed through, and existing `sequence_id`, `offset` and `fixed` columns are replaced. Chunks
    of equal length are ranked by row hash, and duplicate rows each get a slot. Empty input produces no sequences.
    Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop(*_PLACEMENT), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = pa.Table.from_pylist(
        [run._asdict() for run in plan_packing(histogram, capacity)], _RUN_SCHEMA
    )
    runs = spark.createDataFrame(plan).withColumnRenamed("length", "run_length")

    n_groups = _GROUPS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_size = max(1.0, sum(histogram.values()) / n_groups)
    n_salts = [
        math.ceil(histogram.get(length, 1) / group_size)
        for length in range(capacity + 1)
    ]
    ranked = _rank_within_length(chunks, n_salts)
    index_in_run = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("run_length"))
        & (index_in_run >= 0)
        & (index_in_run < col("n_pieces"))
    )
    return ranked.join(broadcast_if_small(runs), join_condition).select(
        "row.*",
        (col("first_sequence") + expr("(rank - first_rank) div per_sequence")).alias(
            "sequence_id"
        ),
        (
            col("first_offset") + index_in_run % col("per_sequence") * col("length")
        ).alias("offset"),
        "fixed",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    assembled = sequences.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.offset"
    )
    return assembled.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _rank_within_length(chunks: DataFrame, n_salts: list[int]) -> DataFrame:
    """Return each chunk as a `row` struct with its `length` and 0-based `rank` among chunks of that length."""
    salt_count = get(
        from_json(lit(str(n_salts)), "array<long>"), col("length").cast("int")
    )
    hashable_columns = [
        col("row")[name] for name, dtype in chunks.dtypes if "map<" not in dtype
    ]
    salted = chunks.select(struct("*").alias("row"), "length").withColumn(
        "lot", xxhash64(*hashable_columns)
    )
    salted = salted.withColumn("salt", pmod("lot", salt_count))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    group_offsets = materialize(
        salted.groupBy("length", "salt").count().withColumn("count", rank_offset),
        "piece-groups",
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("lot")) - 1
    )
    ranked = salted.withColumn("rank", rank_in_group).join(
        broadcast_if_small(group_offsets), ["length", "salt"]
    )
    return ranked.select("row", "length", (col("count") + col("rank")).alias("rank"))
