"""Repartition rows by shuffling them as compressed columnar blocks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def repartition_compressed(
    df: DataFrame,
    num_partitions: int,
    partition_col: str,
    buffer_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Repartition like `repartitionById` and drop `partition_col`, shuffling roughly the data's size in Parquet.

    Spark's row-based shuffle is over four times that size. Here each task buffers up to `buffer_bytes` of rows and
    sends one block per target partition. This is worthwhile when adjacent rows mostly have the same target.
    """

    def encode_blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_table = pa.Table.from_batches(batches).sort_by(partition_col)
        offset = 0
        for run in pc.value_counts(sorted_table[partition_col]).to_pylist():
            partition_rows = sorted_table.slice(offset, run["counts"]).drop_columns(
                partition_col
            )
            block = pa.BufferOutputStream()
            pq.write_table(
                partition_rows, block, compression="zstd", write_statistics=False
            )
            offset += run["counts"]
            yield pa.record_batch(
                {
                    "task": pa.array([run["values"]], "int32"),
                    "block": [bytes(block.getvalue())],
                }
            )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, size = [], 0
        for batch in batches:
            buffered.append(batch)
            size += batch.nbytes
            if size >= buffer_bytes:
                yield from encode_blocks(buffered)
                buffered, size = [], 0
        if buffered:
            yield from encode_blocks(buffered)

    def decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(block.as_buffer()).iter_batches(
                    10_000, use_threads=False
                )

    compressed = df.withColumn(partition_col, df[partition_col].cast("int")).mapInArrow(
        compress, "task int, block binary"
    )
    return compressed.repartitionById(num_partitions, "task").mapInArrow(
        decompress, df.drop(partition_col).schema
    )
