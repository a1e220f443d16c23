"""Utilities for persisting intermediate results so that they survive executor loss.

Results are stored under the shared directory set by `spark.checkpoint.dir`, in scratch
directories that this application creates and that are deleted when it exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripstrata import filesystem
from tripstrata.session import balanced_scans


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, use a temporary directory in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripstrata-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique, empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/tripstrata-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back. `options` are passed to the writer.

    This truncates the lineage and replaces the optimizer's size estimate with the size on disk.
    A downstream join therefore broadcasts the table if its actual size is below
    `spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    with balanced_scans(spark):
        rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_summary(rows: DataFrame, purpose: str, source: DataFrame) -> DataFrame:
    """Coalesce `rows` to at most the partition count of the stored table `source`, then materialize it.

    Intended for results roughly the size of `source` or smaller. Coalescing avoids writing many small
    files when the session's shuffle partition count is tuned for much larger tables.
    """
    return materialize(rows.coalesce(max(1, source.rdd.getNumPartitions())), purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently. Wait for all, then return their results or re-raise an exception."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
