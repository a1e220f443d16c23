"""Batch and streaming Parquet readers."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata import filesystem

# A corrupt file, such as an error page saved as a data file, must fail the job regardless of session settings.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the columns in `schema` from a file, directory or glob pattern.

    Names match case-insensitively, and columns missing from a file are null. Partition columns
    take their type and position from `schema`, and an empty table is readable without any data files.
    """
    return (
        spark.read.options(**STRICT_READ_OPTIONS)
        .schema(schema)
        .parquet(path)
        .select(*schema.names)
    )


def read_partitions(
    spark: SparkSession, path: str, partition_dirs: Collection[str], schema: StructType
) -> DataFrame:
    """Like `read_with_schema`, but read only the given partition directories, without listing the others."""
    if not partition_dirs:
        return create_empty_dataframe(spark, schema)
    reader = spark.read.options(**STRICT_READ_OPTIONS, basePath=path).schema(schema)
    return reader.parquet(
        *(f"{path}/{subdir}" for subdir in sorted(partition_dirs))
    ).select(*schema.names)


def read_with_inferred_schema(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files that match a path or glob pattern, inferring their schema."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(pattern)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like `read_with_schema`, but return an empty DataFrame if the table does not exist."""
    return (
        read_with_schema(spark, path, schema)
        if filesystem.exists(spark, path)
        else create_empty_dataframe(spark, schema)
    )


def read_for_rewrite(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like `read_if_present`, but include stored columns outside `schema` so that a rewrite preserves them."""
    extra_fields = (
        field
        for field in read_stored_schema(spark, path)
        if field.name.lower() not in schema.names
    )
    return read_if_present(spark, path, StructType([*schema, *extra_fields]))


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return a table's schema, or an empty schema if it has no data files."""
    try:
        return (
            read_with_inferred_schema(spark, path).schema
            if filesystem.exists(spark, path)
            else StructType()
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()


def validate_partitioning(
    spark: SparkSession, path: str, *allowed: str | None
) -> str | None:
    """Return a table's top-level partition column, or None if unpartitioned. Raise if that is not in `allowed`.

    A table without data files defaults to the first allowed value.
    """
    actual = {
        dir_path.rpartition("/")[2].partition("=")[0]
        for dir_path in filesystem.glob_paths(spark, f"{path}/*=*")
    }
    if filesystem.glob_paths(spark, f"{path}/*.parquet"):
        actual.add(None)
    if filesystem.is_file(spark, path) or filesystem.exists(
        spark, f"{path}/_spark_metadata"
    ):
        raise ValueError(
            f"{path} is a single file or belongs to a stream, so this job cannot change it"
        )
    if len(actual) > 1 or not actual <= set(allowed):
        labels = [
            " or ".join(sorted(column or "nothing" for column in columns))
            for columns in (actual, allowed)
        ]
        raise ValueError(
            f"{path} is partitioned by {labels[0]}, but this job needs it partitioned by {labels[1]}"
        )
    return actual.pop() if actual else allowed[0]


def create_local_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the optimizer."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_local_dataframe(spark, [], schema)


def read_stream_with_schema(
    spark: SparkSession, path: str, schema: StructType, max_bytes_per_batch: int = 2**40
) -> DataFrame:
    """Stream the files that arrive in a directory or match a glob pattern.

    `max_bytes_per_batch` splits a backlog into several micro-batches, so a failure loses less work.
    """
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.options(
        **STRICT_READ_OPTIONS,
        maxFileAge="36500d",
        maxBytesPerTrigger=max_bytes_per_batch,
    )
    return reader.schema(schema).parquet(path).select(*schema.names)
