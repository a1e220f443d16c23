"""Incrementally update bronze, the zone dimension, silver and gold as new files arrive."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.filesystem import require_location
from tripstrata.operators.keyed import collect_partition_values, null_safe_isin
from tripstrata.plans.gold import write_marts
from tripstrata.plans.increments import add_to_silver, read_totals
from tripstrata.plans.silver import write_silver
from tripstrata.plans.zones import apply_updates
from tripstrata.schema import MONTH, SILVER_SCHEMA
from tripstrata.sinks.batches import BatchTable
from tripstrata.sinks.parquet import replace_partitions
from tripstrata.streaming.batches import run_foreach_batch, run_available_now


def ingest_bronze(landed: DataFrame, bronze: str, checkpoint: str) -> None:
    """Append the rows of newly landed files to bronze, exactly once.

    The checkpoint tracks processed input files and Spark's file sink logs committed output files, so
    readers of the directory never see partial output from an interrupted batch.
    """
    run_available_now(
        landed.writeStream.format("parquet").option("path", require_location(bronze)),
        checkpoint,
    )


def upsert_zones(updates: DataFrame, dimension: str, checkpoint: str) -> None:
    """Upsert a stream of zone updates into the dimension table. Updates may arrive out of order."""
    run_foreach_batch(
        updates, lambda batch_df, _: apply_updates(batch_df, dimension), checkpoint
    )


def append_to_silver(
    trips: DataFrame, zones: DataFrame, silver_path: str, checkpoint: str
) -> None:
    """Append newly landed trips to silver, logging input and output row counts for each batch."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_silver(
            batch_df,
            zones,
            BatchTable(silver_path, SILVER_SCHEMA).folder_for(
                batch_df.sparkSession, batch_id
            ),
        )

    run_foreach_batch(trips, append_batch, checkpoint, owned=silver_path)


def read_streamed_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return BatchTable(silver_path, SILVER_SCHEMA).read(spark)


def refresh_gold(
    trips: DataFrame,
    zones: DataFrame,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
) -> None:
    """Append newly landed trips to silver and overwrite the affected month partitions in all five marts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_months = collect_partition_values(
            add_to_silver(batch_df, batch_id, zones, silver_path), MONTH
        )
        totals_df = read_totals(batch_df.sparkSession, silver_path).filter(
            null_safe_isin(MONTH, affected_months)
        )
        write_marts(totals_df, gold_path, write=replace_partitions)

    run_foreach_batch(trips, process_batch, checkpoint, owned=silver_path)
