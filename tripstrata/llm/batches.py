"""Size-bounded Arrow batching of whole texts, and vectorized array helpers for processing the batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's intermediate arrays use tens of times as much memory as its input text.
BATCH_BYTES = 2 * 2**20
_SENT_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SENT_BYTES = 3 * 2**20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words for a batch. The words of text i are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def sanitize_text(column: str = "text") -> Column:
    """Return the column aliased as `text`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to a few megabytes for the rest of the session, unless already configured.

    The default batch size is 64 MB, and the JVM and Python each hold several off-heap buffers of that size.
    """
    conf = df.sparkSession.conf
    if conf.get(_SENT_BYTES_SETTING, None) is None:
        conf.set(_SENT_BYTES_SETTING, _SENT_BYTES)
    return df


def map_texts(
    df: DataFrame, compute: Callable[[pa.Array], Iterable], columns_ddl: str
) -> DataFrame:
    """Replace the non-null `text` column with the columns in `columns_ddl`, which `compute` returns for each batch."""
    computed_schema = StructType.fromDDL(columns_ddl)
    arrow_schema = to_arrow_schema(computed_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            result = batch
            for field, values in zip(arrow_schema, compute(batch["text"]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result.remove_column(batch.schema.get_field_index("text"))

    return limit_arrow_batch_size(df).mapInArrow(
        process_partition, StructType([*df.drop("text").schema, *computed_schema])
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose `text` (null treated as empty) satisfies `predicate`, without a shuffle. Only `text` leaves the JVM."""

    @arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(predicate(chunk["text"]))
                for chunk in split_batches([pa.record_batch({"text": texts})])
            ]
        )

    return limit_arrow_batch_size(df).where(matches_predicate(sanitize_text()))


def schema_with_doc_id(df: DataFrame, columns_ddl: str) -> StructType:
    """Return a schema with the `doc_id` field of `df`, preserving its type, followed by the columns in `columns_ddl`."""
    return StructType([df.schema["doc_id"], *StructType.fromDDL(columns_ddl)])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks that exceed `max_bytes` of text by at most one row."""
    for batch in batches:
        for start, end in split_balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain Arrow's unused memory.
    pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to just over `min_bytes` each. The final batch may be smaller."""
    chunks = []
    for chunk in split_batches(batches):
        chunks.append(chunk)
        if sum(chunk.nbytes for chunk in chunks) >= min_bytes:
            chunks = [pa.concat_batches(chunks)]
            yield chunks.pop()
    if chunks:
        yield pa.concat_batches(chunks)


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split a sequence into ranges of roughly equal total size, each exceeding `limit` by at most its last item."""
    offsets = lengths_to_offsets(sizes)
    n_ranges = max(1, -(-int(offsets[-1]) // limit))
    boundaries = np.searchsorted(
        offsets, np.arange(n_ranges) * (offsets[-1] / n_ranges)
    )
    return list(pairwise(np.unique([*boundaries, len(sizes)]).tolist()))


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize on ASCII whitespace and dictionary-encode, so that downstream work runs once per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each segment of `values` to one binary value."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return segments.cast(pa.binary())


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, ..., start + length - 1` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the rows of `values` within each segment. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums
