"""Batch-partitioned tables with idempotent writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tripstrata.filesystem import exists, glob_paths, require_location, touch
from tripstrata.schema import LONG
from tripstrata.sinks.parquet import Partitioning, stored_as
from tripstrata.sources.parquet import read_if_present


def claim_table(
    spark: SparkSession, path: str, writer: str, may_adopt: bool = False
) -> None:
    """Mark `writer` as the table's owner. Raises if another writer owns it, since their batch IDs would collide.

    A non-empty table without an ownership marker is also rejected, unless `may_adopt` is true.
    """
    marker_prefix = f"{require_location(path)}/_WRITER-"
    if exists(spark, f"{marker_prefix}{writer}"):
        return
    if (
        glob_paths(spark, f"{marker_prefix}*")
        or not may_adopt
        and glob_paths(spark, f"{path}/*")
    ):
        raise RuntimeError(
            f"{path} has another writer, whose rows would be lost or added a second time"
        )
    touch(spark, f"{marker_prefix}{writer}")


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID. A replayed batch overwrites its own partition.

    A stream's batch IDs come from its checkpoint, so the table and checkpoint must be kept in sync.
    """

    path: str
    schema: StructType
    partition_by: Partitioning = None

    def folder_for(self, spark: SparkSession, batch_id: int) -> str:
        """Return a batch's partition path. Raises if the next batch exists, e.g. after restoring an old checkpoint."""
        path = require_location(self.path)
        if exists(spark, f"{path}/batch_id={batch_id + 1}"):
            raise RuntimeError(
                f"{path} has batches after {batch_id}, whose rows would be added a second time"
            )
        return f"{path}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame that reads the written files."""
        batch_path = self.folder_for(rows.sparkSession, batch_id)
        return stored_as(rows.select(*self.schema.names), batch_path, self.partition_by)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than `before`."""
        df = read_if_present(
            spark, self.path, StructType([*self.schema, StructField("batch_id", LONG)])
        )
        return (df if before is None else df.filter(col("batch_id") < before)).drop(
            "batch_id"
        )
