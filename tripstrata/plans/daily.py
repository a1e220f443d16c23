"""Daily pipeline in three stages: ingest trips and zones concurrently, update silver, publish gold."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata import filesystem
from tripstrata.plans.bronze import (
    ingest_deliveries,
    ingest_published_files,
    ingest_reissue,
)
from tripstrata.plans.lookup import load_lookup
from tripstrata.plans.refresh import update_gold, update_silver
from tripstrata.plans.zones import insert_if_absent
from tripstrata.schema import (
    DELIVERED_TRIP_SCHEMA,
    DELIVERY_SCHEMA,
    ZONE_ATTRIBUTES,
    ZONE_UPDATE_SCHEMA,
)
from tripstrata.sources.parquet import read_with_schema
from tripstrata.sources.stores import DimensionStore, ParquetStore
from tripstrata.workspace import run_concurrently


@dataclass(frozen=True)
class Lake:
    """Table locations for the daily pipeline."""

    bronze: str
    zones: DimensionStore
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str, zones: DimensionStore | None = None) -> "Lake":
        """Return the default directory layout under `root`. Pass `zones` to store the dimension elsewhere."""
        root = filesystem.require_location(root)
        return cls(
            f"{root}/bronze",
            zones or ParquetStore(f"{root}/zones"),
            f"{root}/silver",
            f"{root}/gold",
        )


@dataclass(frozen=True)
class Sources:
    """Input locations for the daily pipeline.

    `records` is a directory or glob of published trip files. If a `deliveries` log is given, it is the table of fetched
    records instead, and `take_refetches` lets a file's latest successful fetch replace the ingested version.
    `reissues` maps a month (yyyy-MM) to its corrected files. New zones come from the `lookup` files
    and the `zone_updates` table. If neither is set, the stored dimension is used unchanged.
    """

    records: str
    deliveries: str | None = None
    take_refetches: bool = False
    reissues: Mapping[str, str] | None = None
    lookup: str | None = None
    zone_updates: str | None = None


def run_daily(spark: SparkSession, sources: Sources, lake: Lake) -> None:
    """Update the lake so that silver and the marts match a full rebuild from the current trips and zones.

    Each stage is incremental, so the cost of a run scales with that day's files. If a stage
    fails, it raises and later stages are skipped. Rerun to resume.
    """
    ingestion_tasks = partial(land_trips, spark, sources, lake.bronze), partial(
        load_zones, spark, sources, lake.zones
    )
    _, zones = run_concurrently(spark, ingestion_tasks)
    update_silver(spark, lake.bronze, zones, lake.silver)
    update_gold(spark, lake.silver, lake.gold)


def land_trips(spark: SparkSession, sources: Sources, bronze: str) -> None:
    if sources.deliveries is None:
        ingest_published_files(spark, sources.records, bronze)
    else:
        deliveries = read_with_schema(spark, sources.deliveries, DELIVERY_SCHEMA)
        records = read_with_schema(spark, sources.records, DELIVERED_TRIP_SCHEMA)
        ingest_deliveries(deliveries, records, bronze, sources.take_refetches)
    for month, reissue_path in (sources.reissues or {}).items():
        ingest_reissue(spark, reissue_path, month, bronze)


def load_zones(
    spark: SparkSession, sources: Sources, store: DimensionStore
) -> DataFrame:
    """Insert new zones and return the updated dimension."""
    zones = (
        None
        if sources.lookup is None
        else load_lookup(spark, sources.lookup, store, ZONE_ATTRIBUTES)
    )
    if sources.zone_updates is not None:
        zones = insert_if_absent(
            read_with_schema(spark, sources.zone_updates, ZONE_UPDATE_SCHEMA),
            store,
            "update_id",
        )
    return store.read(spark) if zones is None else zones
