"""Write plain Parquet tables. Only one writer per table is supported at a time.

Derived tables are overwritten directly, since they can be recomputed if the job fails.
Updates that read from their own target table go through a staging copy, because an overwrite
deletes the old files before the new ones are committed.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, spark_partition_id

from tripstrata import filesystem
from tripstrata.operators.keyed import (
    collect_partition_values,
    null_safe_isin,
    null_safe_join,
)
from tripstrata.session import balanced_scans, small_splits, unsorted_writes
from tripstrata.sources.parquet import read_with_schema, read_with_inferred_schema
from tripstrata.workspace import materialize

Partitioning = str | tuple[str, ...] | None

# A fully written staging directory contains one of these marker files, recording the next commit step.
# _TO_COPY is suffixed with the name of the table's partition column.
_TO_COPY = "_TO-COPY-"
_TO_MOVE_OUT = "_TO-MOVE-OUT"
_TO_MOVE_IN = "_TO-MOVE-IN"
# Limit writer memory: a task keeps one file open per output partition, and each file buffers a row group.
_SMALL_ROW_GROUPS = {"parquet.block.size": 32 * 2**20}


def replace_table(
    rows: DataFrame, path: str, partition_by: Partitioning = None, **options: str | int
) -> None:
    """Overwrite a table, including all partitions. `options` are passed to Spark's Parquet writer."""
    path = filesystem.require_location(path)
    _overwrite(rows, path, partition_by, partitionOverwriteMode="static", **options)
    _cancel_pending_rewrites(rows.sparkSession, path)


def stored_as(
    rows: DataFrame, path: str, partition_by: Partitioning = None, **options: str | int
) -> DataFrame:
    """Overwrite a table with `replace_table` and read it back."""
    replace_table(rows, path, partition_by, **options)
    return read_with_schema(rows.sparkSession, path, rows.schema)


def coalesces_evenly(rows: DataFrame, num_files: int) -> bool:
    """Return whether coalescing yields `num_files` non-empty partitions, each at most twice the mean row count."""
    with balanced_scans(rows.sparkSession):
        partition_counts = (
            rows.coalesce(num_files)
            .select(spark_partition_id().alias("file"))
            .groupBy("file")
            .count()
        )
        num_non_empty, max_rows, avg_rows = partition_counts.agg(
            count("file"), F.max("count"), avg("count")
        ).first()
    return num_non_empty == num_files and max_rows <= 2 * avg_rows


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    _overwrite(
        rows,
        filesystem.require_location(path),
        partition_by,
        partitionOverwriteMode="dynamic",
    )


def append_rows(rows: DataFrame, path: str, partition_by: Partitioning = None) -> None:
    """Append rows to a table, creating it if needed. Not idempotent: repeating the call duplicates the rows."""
    _write(rows, filesystem.require_location(path), "append", partition_by)


def rewrite(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a table, or the partitions present in `rows`, with data derived from that same table.

    The new rows are first staged next to the table and marked as ready, so either the table or the
    staging copy is always complete. Call `finish_rewrite` before reading the table to compute `rows`.
    """
    spark = rows.sparkSession
    path = filesystem.require_location(path)
    with _staging_folder(spark, path) as staging_dir:
        marker_path = f"{staging_dir}/{_TO_COPY}{partition_by or ''}"
        rows.write.parquet(f"{staging_dir}/rows")
        filesystem.touch(spark, marker_path)
        _publish(
            read_with_schema(spark, f"{staging_dir}/rows", rows.schema),
            path,
            partition_by,
        )
        _mark_settled(spark, marker_path)


def swap_in(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Like `rewrite`, but move the staged files into place to avoid writing a large table twice.

    The replaced files are archived in a new directory under `PATH.previous` to allow a rollback.
    """
    spark = rows.sparkSession
    path = filesystem.require_location(path)
    with _staging_folder(spark, path) as staging_dir:
        _write(rows, f"{staging_dir}/rows", "errorifexists", partition_by)
        filesystem.touch(spark, f"{staging_dir}/{_TO_MOVE_OUT}")
        _swap_staged_files(spark, staging_dir, path)


def archive_folders(
    spark: SparkSession, path: str, folders: Iterable[str], version: str = "retired"
) -> None:
    """Move the given subdirectories of a table to `PATH.previous/VERSION`. The operation is idempotent."""
    path = filesystem.require_location(path)
    for folder in folders:
        filesystem.move_folder(
            spark, f"{path}/{folder}", f"{path}.previous/{version}/{folder}"
        )


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Complete any interrupted `rewrite` or `swap_in`. Its staging directory is left in place."""
    path = filesystem.require_location(path)
    for marker_path in _list_pending_markers(spark, path):
        staging_dir, _, marker_name = marker_path.rpartition("/")
        if marker_name.startswith(_TO_COPY):
            _publish(
                read_with_inferred_schema(spark, f"{staging_dir}/rows"),
                path,
                marker_name.removeprefix(_TO_COPY) or None,
            )
            _mark_settled(spark, marker_path)
        else:
            _swap_staged_files(spark, staging_dir, path)


def upsert(
    updates_df: DataFrame, path: str, keys: Sequence[str], partition_by: str
) -> DataFrame:
    """Upsert `updates_df` into a table by `keys` and return all rows of the affected partitions.

    The keys must determine the partition. Only the affected partitions are read and rewritten,
    and the operation is idempotent.
    """
    spark = updates_df.sparkSession
    schema = updates_df.schema
    finish_rewrite(spark, path)
    if not filesystem.glob_paths(spark, f"{path}/{partition_by}=*"):
        append_rows(_rebalance_for_write(updates_df, partition_by), path, partition_by)
        return read_with_schema(spark, path, schema)
    updates_df = materialize(updates_df, "changes")
    partition_filter = null_safe_isin(
        partition_by, collect_partition_values(updates_df, partition_by)
    )
    existing_df = read_with_schema(spark, path, schema).filter(partition_filter)
    unchanged_df = null_safe_join(
        existing_df, updates_df.select(*keys), keys, "left_anti"
    )
    rewrite(
        _rebalance_for_write(unchanged_df.unionByName(updates_df), partition_by),
        path,
        partition_by,
    )
    return read_with_schema(spark, path, schema).filter(partition_filter)


def _rebalance_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance `rows` to write few files per partition. Adaptive query execution splits large partitions."""
    return rows.hint("rebalance", partition_by)


def _overwrite(
    rows: DataFrame, path: str, partition_by: Partitioning, **options: str | int
) -> None:
    _write(rows, path, "overwrite", partition_by, **options)


def _write(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: Partitioning,
    **options: str | int,
) -> None:
    spark = rows.sparkSession
    options = _SMALL_ROW_GROUPS | options if partition_by else options
    with balanced_scans(spark), unsorted_writes(spark), (
        small_splits(spark) if partition_by else nullcontext()
    ):
        rows.write.options(**options).parquet(path, mode=mode, partitionBy=partition_by)


def _publish(rows: DataFrame, path: str, partition_by: str | None) -> None:
    _overwrite(
        rows,
        path,
        partition_by,
        partitionOverwriteMode="dynamic" if partition_by else "static",
    )


def _swap_staged_files(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Archive the old files, then move the staged ones in. The marker prevents a retry from archiving new files."""
    if filesystem.glob_paths(spark, f"{staging_dir}/rows/*.parquet"):
        subdirs = [""]
    else:
        subdirs = [
            dir_path[dir_path.rindex("/") :]
            for dir_path in filesystem.glob_paths(spark, f"{staging_dir}/rows/*=*")
        ]
    if filesystem.exists(spark, f"{staging_dir}/{_TO_MOVE_OUT}"):
        archive_dir = f"{path}.previous/{staging_dir.rpartition('.staged-')[2]}"
        for subdir in subdirs:
            filesystem.move_folder(spark, f"{path}{subdir}", f"{archive_dir}{subdir}")
        filesystem.rename(
            spark, f"{staging_dir}/{_TO_MOVE_OUT}", f"{staging_dir}/{_TO_MOVE_IN}"
        )
    for subdir in subdirs:
        filesystem.move_folder(spark, f"{staging_dir}/rows{subdir}", f"{path}{subdir}")
    _mark_settled(spark, f"{staging_dir}/{_TO_MOVE_IN}")


@contextmanager
def _staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging directory next to a table. It is deleted on success and kept for recovery on failure."""
    staging_dir = f"{path}.staged-{_new_version_name()}"
    fs, hadoop_path = filesystem.resolve(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)


def _new_version_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def _list_pending_markers(spark: SparkSession, path: str) -> list[str]:
    return filesystem.glob_paths(spark, f"{path}.staged-*/_TO-*")


def _cancel_pending_rewrites(spark: SparkSession, path: str) -> None:
    """Cancel interrupted rewrites so that recovery cannot overwrite a replaced table with stale data."""
    for marker_path in _list_pending_markers(spark, path):
        _mark_settled(spark, marker_path)


def _mark_settled(spark: SparkSession, marker_path: str) -> None:
    filesystem.rename(spark, marker_path, f"{marker_path.rpartition('/')[0]}/_SETTLED")
