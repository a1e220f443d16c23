"""CLI entry points for the jobs. Each parameter becomes an option of the same name.

`zones` is either the path of a Parquet dimension or the literal `database`, which selects the table
configured by the TRIPSTRATA_DB_* environment variables.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripstrata.plans import upkeep
from tripstrata.plans.bronze import ingest_deliveries, build_ingestion_report
from tripstrata.plans.daily import Lake, Sources, run_daily
from tripstrata.plans.gold import build_gold, replace_month
from tripstrata.plans.lookup import load_lookup
from tripstrata.plans.revisions import merge_rides
from tripstrata.plans.silver import build_silver, split_bronze, to_silver, with_month
from tripstrata.plans.zones import apply_updates, insert_if_absent
from tripstrata.schema import (
    DELIVERED_TRIP_SCHEMA,
    DELIVERY_SCHEMA,
    MONTH,
    TRIP_SCHEMA,
    ZONE_UPDATE_SCHEMA,
)
from tripstrata.sinks.parquet import replace_table
from tripstrata.sources.layouts import read_layouts
from tripstrata.sources.parquet import (
    read_with_schema,
    read_with_inferred_schema,
    read_stream_with_schema,
)
from tripstrata.sources.stores import (
    DimensionStore,
    ParquetStore,
    database_from_environment,
)
from tripstrata.streaming import demand, layers
from tripstrata.streaming import records as record_streams

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(name: str) -> Callable:
    return lambda function: COMMANDS.setdefault(name, function)


@command("daily")
def run_daily_job(
    spark: SparkSession,
    records: str,
    lake: str,
    deliveries: str | None = None,
    take_refetches: bool = False,
    reissues: list[str] | None = None,
    lookup: str | None = None,
    zone_updates: str | None = None,
    zones: str | None = None,
) -> None:
    """Ingest files, load the zones, and refresh silver and the five marts under one lake directory.

    `records` is a directory of published trip files or, if `deliveries` is set, the table of fetched records.
    Each reissue is specified as MONTH=PATH and replaces the trips for that month (yyyy-MM).
    """
    reissue_paths = {
        month: path
        for month, _, path in (reissue.partition("=") for reissue in reissues or [])
    }
    if not all(reissue_paths.values()):
        raise ValueError(f"expected reissues as MONTH=PATH, got {reissues}")
    sources = Sources(
        records, deliveries, take_refetches, reissue_paths, lookup, zone_updates
    )
    run_daily(
        spark, sources, Lake.under(lake, _get_dimension_store(zones) if zones else None)
    )


@command("land")
def land(spark: SparkSession, deliveries: str, records: str, bronze: str) -> DataFrame:
    """Ingest each delivered file into bronze once, and report the status of every delivery."""
    deliveries_df = read_with_schema(spark, deliveries, DELIVERY_SCHEMA)
    records_df = read_with_schema(spark, records, DELIVERED_TRIP_SCHEMA)
    ingest_deliveries(deliveries_df, records_df, bronze)
    return build_ingestion_report(deliveries_df, records_df, bronze).orderBy(
        "delivery_id"
    )


@command("conform")
def conform(spark: SparkSession, layouts: list[str], target: str) -> None:
    """Conform trip files from one or more paths to a common schema and write one table partitioned by month."""
    replace_table(
        with_month(read_layouts(spark, {path: path for path in layouts})), target, MONTH
    )


@command("load-zones")
def load_zones(
    spark: SparkSession,
    lookup: str,
    zones: str,
    attributes: list[str] | None = None,
    quarantine: str | None = None,
    separator: str | None = None,
) -> None:
    """Insert zones from lookup CSV files if they are missing from the dimension.

    Each file is parsed using its own header. A new table is created with `attributes` and the first header's columns.
    """
    load_lookup(
        spark, lookup, _get_dimension_store(zones), attributes, quarantine, separator
    )


@command("add-zones")
def add_zones(spark: SparkSession, updates: str, zones: str) -> None:
    """Insert zone updates with new IDs, leaving existing zones unchanged."""
    insert_if_absent(
        read_with_schema(spark, updates, ZONE_UPDATE_SCHEMA),
        _get_dimension_store(zones),
        arrival="update_id",
    )


@command("update-zones")
def update_zones(spark: SparkSession, updates: str, dimension: str) -> None:
    """Upsert dated zone updates into a Parquet dimension."""
    apply_updates(read_with_schema(spark, updates, ZONE_UPDATE_SCHEMA), dimension)


@command("silver")
def run_silver_job(
    spark: SparkSession,
    bronze: str,
    zones: str,
    silver: str,
    files: int | None = None,
    by_month: bool = False,
) -> None:
    """Overwrite silver with the bronze trips that have a passenger count and known pickup and dropoff zones."""
    build_silver(spark, bronze, _get_dimension_store(zones), silver, files, by_month)


@command("quarantine")
def split_with_quarantine(
    spark: SparkSession, bronze: str, zones: str, silver: str, quarantine: str
) -> None:
    """Build silver and quarantine rejected trips with their rejection reasons."""
    split_bronze(
        read_with_schema(spark, bronze, DELIVERED_TRIP_SCHEMA),
        _get_dimension_store(zones).read(spark),
        silver,
        quarantine,
    )


@command("gold")
def run_gold_job(
    spark: SparkSession, silver: str, gold: str, month: str | None = None
) -> None:
    """Rebuild the five marts, either in full or for a single month (yyyy-MM)."""
    if month is None:
        build_gold(spark, silver, gold)
    else:
        replace_month(read_with_inferred_schema(spark, silver), gold, month)


@command("compact")
def compact(
    spark: SparkSession, silver: str, target: str, max_rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write a compacted copy of a silver table, merging small files within each month."""
    return upkeep.compact_silver(spark, silver, target, max_rows_per_file).orderBy(
        MONTH
    )


@command("merge")
def merge(spark: SparkSession, revised: str, table: str) -> None:
    """Upsert reissued trips by ride key into an unenriched trip table partitioned by month."""
    merge_rides(read_with_schema(spark, revised, TRIP_SCHEMA), table)


@command("recover")
def recover(spark: SparkSession, bronze: str, zones: str, silver: str) -> None:
    """Backfill silver with orphaned trips whose zones have since been added to the dimension."""
    upkeep.recover_orphans(
        read_with_schema(spark, bronze, TRIP_SCHEMA),
        _get_dimension_store(zones).read(spark),
        silver,
    )


@command("restate")
def restate(spark: SparkSession, zones: str, silver: str) -> DataFrame:
    """Update existing silver rows with the current zone attributes."""
    return upkeep.restate_silver(
        _get_dimension_store(zones).read(spark), silver
    ).orderBy(MONTH, "pu_borough")


@command("stream-bronze")
def stream_bronze(
    spark: SparkSession, landing: str, bronze: str, checkpoint: str
) -> None:
    """Append newly landed trip files to bronze."""
    layers.ingest_bronze(_read_landing_stream(spark, landing), bronze, checkpoint)


@command("stream-zones")
def stream_zones(
    spark: SparkSession, landing: str, dimension: str, checkpoint: str
) -> None:
    """Upsert newly landed zone updates into a Parquet dimension."""
    layers.upsert_zones(
        read_stream_with_schema(spark, landing, ZONE_UPDATE_SCHEMA),
        dimension,
        checkpoint,
    )


@command("stream-silver")
def stream_silver(
    spark: SparkSession, landing: str, zones: str, silver: str, checkpoint: str
) -> None:
    """Append newly landed trips to silver."""
    layers.append_to_silver(
        _read_landing_stream(spark, landing),
        _get_dimension_store(zones).read(spark),
        silver,
        checkpoint,
    )


@command("stream-gold")
def stream_gold(
    spark: SparkSession,
    landing: str,
    zones: str,
    silver: str,
    gold: str,
    checkpoint: str,
) -> None:
    """Append newly landed trips to silver, and refresh the affected months in the marts."""
    layers.refresh_gold(
        _read_landing_stream(spark, landing),
        _get_dimension_store(zones).read(spark),
        silver,
        gold,
        checkpoint,
    )


@command("stream-distinct")
def stream_distinct(
    spark: SparkSession, landing: str, target: str, checkpoint: str
) -> None:
    """Deduplicate the stream of trip records."""
    record_streams.drop_copies(_read_landing_stream(spark, landing), target, checkpoint)


@command("stream-reversals")
def stream_reversals(
    spark: SparkSession, landing: str, target: str, checkpoint: str
) -> None:
    """Match reversals to their original charges."""
    record_streams.match_reversals(
        _read_landing_stream(spark, landing), target, checkpoint
    )


@command("stream-lanes")
def stream_lanes(
    spark: SparkSession,
    landing: str,
    deliveries: str,
    target: str,
    checkpoint: str,
    late_after_days: int = 7,
) -> None:
    """Route incoming trips to on-time, late and suspect outputs."""
    deliveries_df = read_with_schema(spark, deliveries, DELIVERY_SCHEMA)
    record_streams.route_by_age(
        _read_landing_stream(spark, landing),
        deliveries_df,
        target,
        checkpoint,
        timedelta(days=late_after_days),
    )


@command("stream-demand")
def stream_demand(
    spark: SparkSession,
    landing: str,
    zones: str,
    target: str,
    checkpoint: str,
    state_stores: int | None = None,
) -> None:
    """Aggregate trip counts and revenue per borough over sliding one-hour windows."""
    silver = to_silver(
        _read_landing_stream(spark, landing), _get_dimension_store(zones).read(spark)
    )
    demand.track_sliding_demand(silver, target, checkpoint, state_stores=state_stores)


@command("stream-top-zones")
def stream_top_zones(
    spark: SparkSession,
    landing: str,
    zones: str,
    target: str,
    checkpoint: str,
    top: int = 5,
    state_stores: int | None = None,
) -> None:
    """Maintain a leaderboard of each day's busiest pickup zones."""
    zones_df = _get_dimension_store(zones).read(spark)
    silver = to_silver(_read_landing_stream(spark, landing), zones_df)
    demand.track_top_zones(silver, zones_df, target, checkpoint, top, state_stores)


@command("stream-spells")
def stream_spells(
    spark: SparkSession, landing: str, zones: str, target: str, checkpoint: str
) -> None:
    """Track sessions of continuous pickup activity per zone."""
    demand.track_busy_spells(
        to_silver(
            _read_landing_stream(spark, landing),
            _get_dimension_store(zones).read(spark),
        ),
        target,
        checkpoint,
    )


def _get_dimension_store(zones: str) -> DimensionStore:
    if zones != "database":
        return ParquetStore(zones)
    database = database_from_environment()
    if database is None:
        raise ValueError("set TRIPSTRATA_DB_URL to keep the zones in a database")
    return database


def _read_landing_stream(spark: SparkSession, landing: str) -> DataFrame:
    return read_stream_with_schema(spark, landing, DELIVERED_TRIP_SCHEMA)
