"""Silver layer: trips with a passenger count and known pickup and dropoff zones, enriched with zone attributes."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from tripstrata.functions.clock import month_of, timestamp_ntz_literal
from tripstrata.functions.labels import TRIP_LABELS
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import aggregate_by_month, collect_partitions, row_count
from tripstrata.operators.roles import join_roles
from tripstrata.schema import (
    MONTH,
    PICKUP_TIME,
    ROUTE_KEY,
    SILVER_COLUMNS,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    ZONE_KEY,
    ZONE_ROLES,
    ZONE_SCHEMA,
)
from tripstrata.sinks.parquet import coalesces_evenly, replace_table
from tripstrata.sources.parquet import read_with_schema
from tripstrata.sources.stores import DimensionStore
from tripstrata.sources.tables import read_table
from tripstrata.workspace import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverCounts:
    """Counts of rows read (`read`), rows with a passenger count (`clean`) and rows written (`kept`)."""

    read: int
    clean: int
    kept: int


def has_passenger_count() -> Column:
    return col("passenger_count").isNotNull()


def with_zones(
    trips: DataFrame,
    zones: DataFrame,
    roles: Mapping[str, str] = ZONE_ROLES,
    how: str = "inner",
) -> DataFrame:
    """Add the zone attributes for each role. An inner join drops trips with a null or unknown zone."""
    joined = _join_zones(trips, zones, roles, how)
    return joined.drop(*(f"{role}_{ZONE_KEY}" for role in roles))


def to_silver(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Apply the passenger count and known zone rules to a batch or streaming DataFrame, keeping all its columns."""
    return with_zones(bronze.filter(has_passenger_count()), zones)


def build_silver_view(
    spark: SparkSession, data_dir: str, trips_table: str = "trips"
) -> DataFrame:
    """Compute silver directly from a data directory, so that a query scans only the columns it uses."""
    return to_silver(
        read_table(spark, data_dir, trips_table), read_table(spark, data_dir, "zones")
    )


def with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn(MONTH, month_of(PICKUP_TIME))


def collect_pickup_months(trips: DataFrame) -> list[str | None]:
    """Return the distinct pickup months (yyyy-MM), including None if any trip has no pickup time."""
    return [
        month
        for month, _ in collect_partitions(aggregate_by_month(trips, [], row_count()))
    ]


def filter_by_pickup_month(trips: DataFrame, month: str) -> DataFrame:
    """Filter trips to one month (yyyy-MM), using partition pruning if the table is partitioned by month."""
    start = datetime.fromisoformat(f"{month}-01")
    if MONTH in trips.columns:
        return trips.filter(col(MONTH) == month)
    end = (start + timedelta(days=31)).replace(day=1)
    return trips.filter(
        (col(PICKUP_TIME) >= timestamp_ntz_literal(start))
        & (col(PICKUP_TIME) < timestamp_ntz_literal(end))
    )


def write_silver(
    bronze: DataFrame,
    zones: DataFrame,
    silver_path: str,
    files: int | None = None,
    by_month: bool = False,
) -> SilverCounts:
    """Overwrite the silver table in a single scan of bronze, observing the row counts during the write.

    By default there is no shuffle and each input split produces one file. `files` sets the file count,
    per month if `by_month` is set. Partitioning by month lets later corrections skip untouched months.

    For an unpartitioned table with `files` set, a three-column scan first checks whether coalescing
    the splits would give evenly sized files. The rows are shuffled only if it would not.
    """
    is_valid = col("reason").isNull()

    def write_rows(validated: DataFrame) -> None:
        rows = validated.filter(is_valid).select(*SILVER_COLUMNS)
        if files is not None:
            can_coalesce = not by_month and coalesces_evenly(
                with_rejection_reason(bronze, zones).filter(is_valid), files
            )
            rows = rows.coalesce(files) if can_coalesce else rows.repartition(files)
        replace_table(
            with_month(rows) if by_month else rows,
            silver_path,
            MONTH if by_month else None,
        )

    return store_judged(bronze.select(*TRIP_COLUMNS), zones, write_rows, silver_path)


def store_judged(
    bronze: DataFrame, zones: DataFrame, store: Callable[[DataFrame], None], table: str
) -> SilverCounts:
    """Pass the output of `with_rejection_reason` to `store`, then log and return the observed counts for `table`."""
    input_metrics = Observation()
    output_metrics = Observation()
    observed = bronze.observe(
        input_metrics,
        row_count().alias("read"),
        count("passenger_count").alias("clean"),
    )
    # Outer joins ensure that bronze is scanned, and therefore counted, even when the dimension is empty.
    store(
        with_rejection_reason(observed, zones).observe(
            output_metrics, count_if(isnull("reason")).alias("kept")
        )
    )
    counts = SilverCounts(**input_metrics.get, **output_metrics.get)
    log.info(
        "%s: %d rows read, %d with a passenger count, %d kept",
        table,
        counts.read,
        counts.clean,
        counts.kept,
    )
    return counts


def build_silver(
    spark: SparkSession,
    bronze: str,
    zones: DimensionStore,
    silver_path: str,
    files: int | None = None,
    by_month: bool = False,
) -> SilverCounts:
    """Run `write_silver` on the Parquet files under `bronze`, read with the declared trip schema."""
    return write_silver(
        read_with_schema(spark, bronze, TRIP_SCHEMA),
        zones.read(spark),
        silver_path,
        files,
        by_month,
    )


def with_rejection_reason(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join the zones to every bronze row and add a rejection `reason`, which is null for valid rows.

    `pu_locationid` and `do_locationid` are null where the zone is missing from the dimension.
    """
    reason = (
        when(~has_passenger_count(), "null_passenger_count")
        .when(isnull("pulocationid"), "null_pickup_zone")
        .when(isnull("pu_locationid"), "unknown_pickup_zone")
        .when(isnull("dolocationid"), "null_dropoff_zone")
        .when(isnull("do_locationid"), "unknown_dropoff_zone")
    )
    return _join_zones(bronze, zones, ZONE_ROLES, "left").withColumn("reason", reason)


def split_bronze(
    bronze: DataFrame, zones: DataFrame, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows to silver, quarantine the rest with their `reason`, and return the quarantined rows.

    Raises if the row counts of the two written tables do not add up to the bronze row count.
    """
    spark = bronze.sparkSession
    accepted = to_silver(bronze, zones).select(*SILVER_COLUMNS)
    rejected = (
        with_rejection_reason(bronze, zones)
        .filter(isnotnull("reason"))
        .select(*bronze.columns, "reason")
    )
    run_concurrently(
        spark,
        [
            partial(replace_table, accepted, silver_path),
            partial(replace_table, rejected, quarantine_path),
        ],
    )

    quarantined = read_with_schema(spark, quarantine_path, rejected.schema)
    silver_count = read_with_schema(spark, silver_path, accepted.schema).count()
    quarantine_count = quarantined.count()
    bronze_count = bronze.count()
    if silver_count + quarantine_count != bronze_count:
        raise RuntimeError(
            f"silver has {silver_count} rows and the quarantine {quarantine_count}, but bronze has {bronze_count}"
        )
    log.info(
        "%s: %d rows read, %d kept, %d quarantined",
        silver_path,
        bronze_count,
        silver_count,
        quarantine_count,
    )
    return quarantined


def labelled_trips(silver: DataFrame) -> DataFrame:
    """Return trips with the month and labels that the marts group by, for drilling down from a mart row."""
    measure_cols = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    labels = [label_fn().alias(name) for name, label_fn in TRIP_LABELS.items()]
    return with_month(silver).select(
        "vendorid", PICKUP_TIME, *ROUTE_KEY, *measure_cols, MONTH, *labels
    )


def _join_zones(
    trips: DataFrame, zones: DataFrame, roles: Mapping[str, str], how: str
) -> DataFrame:
    return join_roles(
        trips,
        broadcast_if_small(zones.select(*ZONE_SCHEMA.names)),
        ZONE_KEY,
        roles,
        how,
    )
