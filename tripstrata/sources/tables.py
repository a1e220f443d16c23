"""Read source tables from a data directory, where each is a Parquet file or directory named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata import filesystem, schema
from tripstrata.sources.parquet import read_with_schema, read_stream_with_schema

TABLE_SCHEMAS = {
    "trips": schema.DELIVERED_TRIP_SCHEMA,
    "trips_revised": schema.TRIP_SCHEMA,
    "deliveries": schema.DELIVERY_SCHEMA,
    "zones": schema.ZONE_SCHEMA,
    "zone_updates": schema.ZONE_UPDATE_SCHEMA,
    "zone_lines": schema.LOOKUP_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files in place as a stream."""
    if not filesystem.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    # The file stream source requires a directory or glob. The braces turn a single file's path into a glob.
    return read_stream_with_schema(
        spark, table_path(data_dir, f"{{{name}}}"), TABLE_SCHEMAS[name]
    )
