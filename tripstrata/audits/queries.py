"""Data quality audit queries that run against a data directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripstrata.audits import charges, deliveries, drift, landing, losses, profile
from tripstrata.plans.gold import PAYMENT_TYPE, publish_marts
from tripstrata.plans.queries import REISSUED_MONTH
from tripstrata.plans.silver import filter_by_pickup_month, build_silver_view
from tripstrata.schema import TRIP_COLUMNS
from tripstrata.sources.tables import read_table
from tripstrata.workspace import create_scratch_dir


def row_volume_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the silver job's input rows and the rows remaining after each rule."""
    return losses.row_volumes(
        read_table(spark, sf_dir, "trips"), read_table(spark, sf_dir, "zones")
    )


def orphan_zone_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List location IDs missing from the zone dimension and count the trips dropped for each."""
    return losses.orphan_zones(
        read_table(spark, sf_dir, "trips"), read_table(spark, sf_dir, "zones")
    )


def unmapped_code_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the raw codes and vendors that produce null labels in the marts."""
    return losses.find_unmapped_codes(build_silver_view(spark, sf_dir))


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each trip column: null, NaN and distinct counts, and value range."""
    return profile.column_profile(
        read_table(spark, sf_dir, "trips").select(*TRIP_COLUMNS)
    )


def trip_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations of each plausibility rule per delivery."""
    return deliveries.count_rule_violations(read_table(spark, sf_dir, "trips"))


def file_month_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the months for which each delivered file actually contains trips."""
    return deliveries.reconcile_file_months(
        read_table(spark, sf_dir, "trips"), read_table(spark, sf_dir, "deliveries")
    )


def landed_day_coverage(
    spark: SparkSession, sf_dir: str, thin_below: float = 0.25
) -> DataFrame:
    """Compare each day's ingested row count with its baseline to find gaps caused by missing files."""
    return landing.compute_daily_coverage(
        read_table(spark, sf_dir, "trips"),
        read_table(spark, sf_dir, "deliveries"),
        thin_below,
    )


def month_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each month's completeness as of each day, to decide when it is safe to publish."""
    return landing.compute_month_completeness(
        read_table(spark, sf_dir, "trips"), read_table(spark, sf_dir, "deliveries")
    )


def refetched_file_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the row changes that bronze misses by skipping refetched files."""
    return landing.diff_refetched_files(
        read_table(spark, sf_dir, "trips"), read_table(spark, sf_dir, "deliveries")
    )


def vendor_reporting_gaps(
    spark: SparkSession, sf_dir: str, minutes: int = 60
) -> DataFrame:
    """Find periods in which a meter vendor reported no trips."""
    return deliveries.reporting_gaps(
        read_table(spark, sf_dir, "trips"), timedelta(minutes=minutes)
    )


def resent_trip_groups(
    spark: SparkSession, sf_dir: str, seconds: int = 10
) -> DataFrame:
    """Group near-duplicate trip records that a meter resent with clock drift."""
    return deliveries.find_near_duplicate_groups(
        read_table(spark, sf_dir, "trips"), timedelta(seconds=seconds)
    )


def fare_total_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize totals that differ from the sum of their charges, by month and vendor."""
    return charges.summarize_total_mismatches(build_silver_view(spark, sf_dir))


def duplicate_overcount_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much duplicate records inflate trip counts and revenue in the marts."""
    return charges.summarize_duplicate_overcounts(
        read_table(spark, sf_dir, "trips"), read_table(spark, sf_dir, "zones")
    )


def net_reversed_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize trips net of reversals, by month and vendor."""
    return charges.net_of_reversals(build_silver_view(spark, sf_dir))


def route_fare_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return charges.fare_outliers(build_silver_view(spark, sf_dir))


def monthly_mix_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of vendors, codes and zones."""
    return drift.compute_distribution_drift(build_silver_view(spark, sf_dir))


def zone_demand_anomalies(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Find anomalous daily pickup counts per zone, relative to the same weekday in earlier weeks."""
    return drift.demand_anomalies(build_silver_view(spark, sf_dir), first_day, last_day)


def gold_reconciliation(
    spark: SparkSession, sf_dir: str, published_at: datetime = datetime(2024, 3, 5)
) -> DataFrame:
    """Find groups in a previously published payment mart that late-arriving files have made stale."""
    silver = build_silver_view(spark, sf_dir)
    gold = create_scratch_dir(spark, "gold")
    silver_snapshot = drift.fetched_before(
        silver, read_table(spark, sf_dir, "deliveries"), published_at
    )
    publish_marts(silver_snapshot, gold, [PAYMENT_TYPE])
    return drift.reconcile_payment_mart(PAYMENT_TYPE.read(spark, gold), silver)


def revised_month_impact(
    spark: SparkSession, sf_dir: str, month: str = REISSUED_MONTH
) -> DataFrame:
    """Report the mart metrics that would change if a month were rebuilt from its reissued data."""
    versions = (
        filter_by_pickup_month(build_silver_view(spark, sf_dir, table), month)
        for table in ("trips", "trips_revised")
    )
    return drift.diff_marts(*versions)
