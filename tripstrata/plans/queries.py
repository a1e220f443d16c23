"""Lake jobs that run on a data directory. Each writes to a new scratch directory and returns its output."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripstrata.plans import bronze, daily, gold, lookup, revisions, silver, upkeep
from tripstrata.plans.silver import build_silver_view
from tripstrata.schema import (
    INT,
    LONG,
    MONTH,
    SILVER_SCHEMA,
    TRIP_COLUMNS,
    ZONE_KEY,
    ZONE_SCHEMA,
)
from tripstrata.sinks.parquet import replace_table, stored_as
from tripstrata.sources.layouts import read_layouts
from tripstrata.sources.parquet import read_with_schema
from tripstrata.sources.tables import read_table, table_path
from tripstrata.workspace import create_scratch_dir

REISSUED_MONTH = "2024-02"


def land_bronze_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each delivered file into bronze once and report the status of every fetch."""
    deliveries = read_table(spark, sf_dir, "deliveries")
    trips = read_table(spark, sf_dir, "trips")
    bronze_path = f"{create_scratch_dir(spark, 'lake')}/bronze"
    bronze.ingest_deliveries(deliveries, trips, bronze_path)
    return bronze.build_ingestion_report(deliveries, trips, bronze_path)


def conform_legacy_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read trips in the current and legacy file layouts and conform them to the declared schema."""
    return read_layouts(
        spark,
        {
            "current": table_path(sf_dir, "trips"),
            "legacy": table_path(sf_dir, "trips_legacy"),
        },
    )


def zone_csv_line_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each line of the zone lookup loads, with the reason for any rejection."""
    return lookup.audit_lines(
        read_table(spark, sf_dir, "zone_lines"),
        f"{create_scratch_dir(spark, 'lake')}/quarantine",
    )


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trips rejected from silver, each with its rejection reason."""
    lake_root = create_scratch_dir(spark, "lake")
    trips = read_table(spark, sf_dir, "trips")
    zones = read_table(spark, sf_dir, "zones")
    return silver.split_bronze(
        trips, zones, f"{lake_root}/silver", f"{lake_root}/quarantine"
    )


def silver_labelled_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver trips with their month, payment, rate and distance labels."""
    labelled = silver.labelled_trips(build_silver_view(spark, sf_dir))
    return stored_as(
        labelled, f"{create_scratch_dir(spark, 'lake')}/labelled_trips", MONTH
    )


def dedupe_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated trip records with their occurrence counts."""
    deduplicated = revisions.deduplicate_records(read_table(spark, sf_dir, "trips"))
    return stored_as(
        deduplicated, f"{create_scratch_dir(spark, 'lake')}/distinct_trips"
    )


def revised_month_diff(
    spark: SparkSession, sf_dir: str, month: str = REISSUED_MONTH
) -> DataFrame:
    """Return the records that differ between bronze and a month's reissue."""
    original = read_table(spark, sf_dir, "trips")
    revised = read_table(spark, sf_dir, "trips_revised")
    return revisions.diff_month(original, revised, month)


def merge_revised_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the revised trips into the trip table and return the merged table."""
    trips_path = f"{create_scratch_dir(spark, 'lake')}/trips"
    replace_table(
        silver.with_month(read_table(spark, sf_dir, "trips").select(*TRIP_COLUMNS)),
        trips_path,
        MONTH,
    )
    return revisions.merge_rides(read_table(spark, sf_dir, "trips_revised"), trips_path)


def gold_payment_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly trip counts and revenue by payment type."""
    return _published(build_silver_view(spark, sf_dir), gold.PAYMENT_TYPE)


def gold_rate_code_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly trip counts and revenue by rate code."""
    return _published(build_silver_view(spark, sf_dir), gold.RATE_CODE_TYPE)


def gold_location_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly pickup and dropoff counts by zone name."""
    return _published(build_silver_view(spark, sf_dir), gold.LOCATION_FREQUENCY)


def gold_fare_by_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly trip counts, average fare and average total by distance bucket."""
    return _published(build_silver_view(spark, sf_dir), gold.FARE_BY_DISTANCE)


def gold_tip_by_payment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly trip counts, average tip and total tips by payment type."""
    return _published(build_silver_view(spark, sf_dir), gold.TIP_BY_PAYMENT)


def gold_all_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write silver, build all five marts from its files, and return them in one table."""
    lake = daily.Lake.under(create_scratch_dir(spark, "lake"))
    silver.write_silver(
        read_table(spark, sf_dir, "trips"),
        read_table(spark, sf_dir, "zones"),
        lake.silver,
    )
    gold.build_gold(spark, f"{lake.silver}/*.parquet", lake.gold)
    return gold.read_marts(spark, lake.gold)


def gold_overwrite_month(
    spark: SparkSession, sf_dir: str, month: str = REISSUED_MONTH
) -> DataFrame:
    """Return the payment mart after rebuilding one month from its reissue."""
    gold_path = create_scratch_dir(spark, "gold")
    gold.publish_marts(build_silver_view(spark, sf_dir), gold_path, [gold.PAYMENT_TYPE])
    gold.replace_month(
        build_silver_view(spark, sf_dir, "trips_revised"),
        gold_path,
        month,
        [gold.PAYMENT_TYPE],
    )
    return gold.PAYMENT_TYPE.read(spark, gold_path)


def gold_quarter_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the fare mart by quarter, using only the stored monthly totals."""
    totals = gold.monthly_totals(
        build_silver_view(spark, sf_dir), [gold.FARE_BY_DISTANCE]
    )
    stored_totals = stored_as(
        totals, f"{create_scratch_dir(spark, 'gold')}/monthly_totals", MONTH
    )
    return gold.rollup_by_quarter(stored_totals, gold.FARE_BY_DISTANCE)


def bronze_to_gold_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full daily pipeline from the fetch log and zone lookup, and return the payment mart."""
    lake = daily.Lake.under(create_scratch_dir(spark, "lake"))
    deliveries_path, trips_path, lookup_path = (
        table_path(sf_dir, name) for name in ("deliveries", "trips", "zone_lines")
    )
    daily.run_daily(
        spark, daily.Sources(trips_path, deliveries_path, lookup=lookup_path), lake
    )
    return gold.PAYMENT_TYPE.read(spark, lake.gold)


def published_folder_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the rate mart over three daily runs without a fetch log: initial load, added legacy files, no-op."""
    current, with_legacy = (
        daily.Sources(table_path(sf_dir, pattern))
        for pattern in ("{trips}", "{trips,trips_legacy}")
    )
    return _after_each_run(
        spark, sf_dir, [current, with_legacy, with_legacy], gold.RATE_CODE_TYPE
    )


def daily_run_with_corrections(
    spark: SparkSession, sf_dir: str, month: str = REISSUED_MONTH
) -> DataFrame:
    """Snapshot the zone frequency mart over four daily runs: initial load, reissued month, zone updates, no-op."""
    initial = daily.Sources(table_path(sf_dir, "trips"))
    with_reissue = replace(
        initial, reissues={month: table_path(sf_dir, "trips_revised")}
    )
    with_new_zones = replace(
        with_reissue, zone_updates=table_path(sf_dir, "zone_updates")
    )
    return _after_each_run(
        spark,
        sf_dir,
        [initial, with_reissue, with_new_zones, with_new_zones],
        gold.LOCATION_FREQUENCY,
    )


def replace_refetched_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the tip mart over two daily runs, using each file's first complete fetch and then its latest."""
    initial = daily.Sources(
        table_path(sf_dir, "trips"), table_path(sf_dir, "deliveries")
    )
    return _after_each_run(
        spark,
        sf_dir,
        [initial, replace(initial, take_refetches=True)],
        gold.TIP_BY_PAYMENT,
    )


def _after_each_run(
    spark: SparkSession, sf_dir: str, runs: Sequence[daily.Sources], mart: gold.Mart
) -> DataFrame:
    """Seed a lake with the stored zones, apply the daily runs in order, and snapshot `mart` after each."""
    lake_root = create_scratch_dir(spark, "lake")
    lake = daily.Lake.under(lake_root)
    lake.zones.append(read_table(spark, sf_dir, "zones"))
    for run_no, sources in enumerate(runs, 1):
        daily.run_daily(spark, sources, lake)
        replace_table(
            mart.read(spark, lake.gold), f"{lake_root}/history/run_no={run_no}"
        )
    return read_with_schema(
        spark,
        f"{lake_root}/history",
        StructType([StructField("run_no", INT), *mart.schema]),
    )


def _published(trips: DataFrame, mart: gold.Mart) -> DataFrame:
    gold_path = create_scratch_dir(trips.sparkSession, "gold")
    gold.publish_marts(trips, gold_path, [mart])
    return mart.read(trips.sparkSession, gold_path)
