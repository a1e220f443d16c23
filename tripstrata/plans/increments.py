"""Incremental silver writes for streaming micro-batches.

Each batch's monthly totals are stored with it, and the marts are rebuilt from the totals of all
batches. A late-arriving trip therefore never triggers a rescan of its month.
"""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.filesystem import require_location
from tripstrata.plans.gold import TOTALS_SCHEMA, monthly_totals
from tripstrata.plans.silver import write_silver
from tripstrata.schema import SILVER_SCHEMA
from tripstrata.sinks.batches import BatchTable
from tripstrata.sources.parquet import read_with_schema


def add_to_silver(
    batch_df: DataFrame, batch_id: int, zones: DataFrame, silver_path: str
) -> DataFrame:
    """Write a batch of trips and its monthly totals to silver, and return the totals."""
    batch_path = BatchTable(silver_path, SILVER_SCHEMA).folder_for(
        batch_df.sparkSession, batch_id
    )
    write_silver(batch_df, zones, batch_path)
    totals = monthly_totals(
        read_with_schema(batch_df.sparkSession, batch_path, SILVER_SCHEMA)
    )
    return _totals_table(silver_path).write(totals, batch_id)


def read_totals(spark: SparkSession, silver_path: str) -> DataFrame:
    return _totals_table(silver_path).read(spark)


def _totals_table(silver_path: str) -> BatchTable:
    # This subdirectory is hidden from silver readers, and overwriting silver also removes its totals.
    return BatchTable(f"{require_location(silver_path)}/_totals/monthly", TOTALS_SCHEMA)
