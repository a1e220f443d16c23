"""Individual steps of the silver and gold jobs, for tracing the lineage of a row or metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tripstrata.functions.labels import TRIP_LABELS
from tripstrata.operators.keyed import aggregate_by_month, row_count
from tripstrata.operators.roles import unpivot_roles
from tripstrata.plans.gold import FARE_BY_DISTANCE, LOCATION_FREQUENCY
from tripstrata.plans.silver import (
    has_passenger_count,
    build_silver_view,
    with_month,
    with_zones,
    write_silver,
)
from tripstrata.schema import (
    DROPOFF_ROLE,
    MONTH,
    MONTHLY_SILVER_SCHEMA,
    PICKUP_ROLE,
    RIDE_KEY,
    SILVER_COLUMNS,
    TRIP_SCHEMA,
)
from tripstrata.sources.layouts import normalize_null_tokens
from tripstrata.sources.parquet import read_with_schema, read_with_inferred_schema
from tripstrata.sources.tables import read_table, table_path
from tripstrata.workspace import create_scratch_dir


def scan_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read bronze as the silver job does, with only the columns of the declared trip schema."""
    return read_with_schema(spark, table_path(sf_dir, "trips"), TRIP_SCHEMA)


def scan_glob(
    spark: SparkSession, sf_dir: str, pattern: str = "trips_rev*"
) -> DataFrame:
    """Read the tables matching a glob pattern, inferring the schema from their files. Defaults to the reissues."""
    return read_with_inferred_schema(spark, table_path(sf_dir, pattern))


def normalize_nulls(
    spark: SparkSession, sf_dir: str, table: str = "trips_legacy"
) -> DataFrame:
    """Lowercase column names and convert null tokens in string columns to nulls, as for the zone lookup."""
    return normalize_null_tokens(
        read_with_inferred_schema(spark, table_path(sf_dir, table))
    )


def filter_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trips with a non-null passenger count (the first silver rule)."""
    return scan_typed(spark, sf_dir).filter(has_passenger_count())


def join_pickup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trips with a known pickup zone, enriched with its attributes."""
    return with_zones(
        scan_typed(spark, sf_dir), read_table(spark, sf_dir, "zones"), PICKUP_ROLE
    )


def join_dropoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trips with a known dropoff zone, enriched with its attributes."""
    return with_zones(
        scan_typed(spark, sf_dir), read_table(spark, sf_dir, "zones"), DROPOFF_ROLE
    )


def join_dual_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner-join trips to both of their zones (the second silver rule), without filtering on passenger count."""
    return with_zones(scan_typed(spark, sf_dir), read_table(spark, sf_dir, "zones"))


def project_star_rename(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the rows that pass both rules to the silver columns: trip columns, then zone attributes by role."""
    return build_silver_view(spark, sf_dir).select(*SILVER_COLUMNS)


def write_compact(spark: SparkSession, sf_dir: str, num_files: int = 5) -> DataFrame:
    """Write silver as a fixed number of files and read it back."""
    silver_path = f"{create_scratch_dir(spark, 'lake')}/silver"
    write_silver(
        scan_typed(spark, sf_dir),
        read_table(spark, sf_dir, "zones"),
        silver_path,
        num_files,
    )
    return read_with_inferred_schema(spark, f"{silver_path}/*.parquet")


def write_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write silver partitioned by month and read it back."""
    silver_path = f"{create_scratch_dir(spark, 'lake')}/silver"
    write_silver(
        scan_typed(spark, sf_dir),
        read_table(spark, sf_dir, "zones"),
        silver_path,
        by_month=True,
    )
    return read_with_schema(spark, silver_path, MONTHLY_SILVER_SCHEMA)


def derive_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the pickup month of each silver trip."""
    return with_month(build_silver_view(spark, sf_dir).select(*RIDE_KEY))


def decode_payment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each silver trip's payment code and its label."""
    return _labelled(build_silver_view(spark, sf_dir), "payment_type", "payment_name")


def decode_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each silver trip's rate code and its label."""
    return _labelled(build_silver_view(spark, sf_dir), "ratecodeid", "rate_code_name")


def bucket_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each silver trip's distance and its bucket."""
    return _labelled(
        build_silver_view(spark, sf_dir), "trip_distance", "distance_bucket"
    )


def union_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot each silver trip into two rows, one with its pickup zone name and one with its dropoff zone name."""
    roles = {"pickup": {"zone_name": "pu_zone"}, "dropoff": {"zone_name": "do_zone"}}
    return unpivot_roles(with_month(build_silver_view(spark, sf_dir)), roles, MONTH)


def agg_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count silver trips per month. The counts in every mart must reconcile with these."""
    return aggregate_by_month(
        build_silver_view(spark, sf_dir), [], row_count().alias("count")
    )


def agg_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum revenue and tips per month. The sums in the marts must reconcile with these."""
    sums = F.sum("total_amount").alias("total_amount"), F.sum("tip_amount").alias(
        "total_tip"
    )
    return aggregate_by_month(build_silver_view(spark, sf_dir), [], *sums)


def agg_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly average fare, total and tip over all silver trips."""
    averages = (
        avg(f"{name}_amount").alias(f"avg_{name}") for name in ("fare", "total", "tip")
    )
    return aggregate_by_month(build_silver_view(spark, sf_dir), [], *averages)


def sort_asc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fare mart without writing it, sorted by month and then lexicographically by bucket."""
    return FARE_BY_DISTANCE.from_silver(build_silver_view(spark, sf_dir)).orderBy(
        *FARE_BY_DISTANCE.order()
    )


def sort_mixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the zone frequency mart without writing it, sorted by month and then by descending count."""
    return LOCATION_FREQUENCY.from_silver(build_silver_view(spark, sf_dir)).orderBy(
        *LOCATION_FREQUENCY.order()
    )


def _labelled(silver: DataFrame, source: str, label_col: str) -> DataFrame:
    return silver.select(*RIDE_KEY, source, TRIP_LABELS[label_col]().alias(label_col))
