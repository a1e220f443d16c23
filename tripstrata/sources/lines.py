"""Read text files as numbered lines, for loads that deduplicate by keeping the first line per key.

Both readers take UTF-8 files and return `line_id`, `edition` (the file path), `line_no` (1-based) and `line_text`.
`line_id` sorts by file name and then by line number.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from tripstrata.functions.text import split_csv_records
from tripstrata.operators.ranks import with_rank_ranges
from tripstrata.sources.parquet import STRICT_READ_OPTIONS


def read_text_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read lines delimited by `separator` (default: any line break). Large files are read and numbered in splits."""
    lines_df = spark.read.options(**STRICT_READ_OPTIONS).text(path, lineSep=separator)
    indexed_df = lines_df.select(
        col("_metadata.file_path").alias("edition"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
        lit(1).alias("rows"),
    )
    return _with_line_numbers(
        with_rank_ranges(indexed_df, ["edition"], "position", band=col("split")),
        col("last_rank"),
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records. Quoted fields may contain line breaks, so each file is read whole to find record boundaries."""
    files_df = spark.read.options(**STRICT_READ_OPTIONS).text(path, wholetext=True)
    records = posexplode(split_csv_records("value")).alias("position", "line_text")
    return _with_line_numbers(
        files_df.select(col("_metadata.file_path").alias("edition"), records),
        col("position") + 1,
    )


def _with_line_numbers(lines_df: DataFrame, line_no_expr: Column) -> DataFrame:
    line_no = line_no_expr.cast("int").alias("line_no")
    return lines_df.select(
        struct("edition", line_no).alias("line_id"), "edition", line_no, "line_text"
    )
