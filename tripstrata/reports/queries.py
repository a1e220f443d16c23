"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.plans.silver import build_silver_view
from tripstrata.reports import fleet, places, revenue, sketches, traffic, trends
from tripstrata.sinks.parquet import stored_as
from tripstrata.sources.tables import read_table
from tripstrata.workspace import create_scratch_dir


def borough_flow_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly trips and revenue by origin and destination borough."""
    return places.compute_borough_flows(build_silver_view(spark, sf_dir))


def top_routes_by_month(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """Return the `top` routes by trip count per month and pickup borough."""
    return places.get_top_routes(
        build_silver_view(spark, sf_dir), read_table(spark, sf_dir, "zones"), top
    )


def revenue_rollup_by_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trips and revenue by month, borough and zone, with subtotals."""
    return places.compute_revenue_rollup(
        build_silver_view(spark, sf_dir), read_table(spark, sf_dir, "zones")
    )


def airport_trip_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly counts, fares and fees for trips to and from each airfield."""
    return places.compute_airfield_traffic(build_silver_view(spark, sf_dir))


def location_frequency_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly pickup and dropoff counts by zone name as of pickup time."""
    trips, zones, updates = (
        read_table(spark, sf_dir, name) for name in ("trips", "zones", "zone_updates")
    )
    return places.compute_zone_frequency_as_of(trips, zones, updates)


def payment_rate_distance_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a monthly cube over payment type, rate code and distance bucket."""
    return revenue.compute_payment_cube(build_silver_view(spark, sf_dir))


def zone_payment_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment type's share of trips by pickup zone and month."""
    return revenue.compute_payment_shares(
        build_silver_view(spark, sf_dir), read_table(spark, sf_dir, "zones")
    )


def revenue_by_component(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vendor's monthly fares, taxes, tips, tolls and surcharges in exact cents."""
    return revenue.compute_charge_breakdown(build_silver_view(spark, sf_dir))


def tip_rate_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of card tips as a percentage of the fare."""
    return revenue.compute_tip_histogram(build_silver_view(spark, sf_dir))


def trip_revenue_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue by trip decile, ranking trips by ascending total amount."""
    return revenue.compute_revenue_deciles(build_silver_view(spark, sf_dir))


def zone_month_over_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pickup zone's monthly rank and month-over-month growth."""
    return trends.compute_month_over_month(build_silver_view(spark, sf_dir))


def zone_daily_revenue_rolling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily trips and revenue per pickup zone, with rolling seven-day and month-to-date totals."""
    return trends.compute_rolling_revenue(build_silver_view(spark, sf_dir))


def zone_net_flow_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return net inflow (dropoffs minus pickups) for every zone and hour of the week."""
    return traffic.compute_net_flow_by_hour(
        build_silver_view(spark, sf_dir), read_table(spark, sf_dir, "zones")
    )


def route_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact median, p90 and p99 trip durations per route."""
    return traffic.compute_duration_percentiles(build_silver_view(spark, sf_dir))


def borough_speed_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return speed and congestion by pickup borough, day of week and hour."""
    return traffic.compute_speed_by_hour(build_silver_view(spark, sf_dir))


def peak_concurrent_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return fleet.compute_peak_concurrency(build_silver_view(spark, sf_dir))


def shareable_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts of rides that departed within five minutes of another ride on the same route."""
    return fleet.shareable_rides(build_silver_view(spark, sf_dir))


def dropoff_to_next_pickup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean wait between a dropoff and the next pickup in the same zone."""
    return fleet.compute_next_fare_waits(build_silver_view(spark, sf_dir))


def minimum_cab_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum number of cab shifts needed to serve each day's rides."""
    return fleet.fewest_shifts(build_silver_view(spark, sf_dir))


def approx_distinct_rides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct ride counts per delivery, per month and overall, using persisted sketches."""
    hll_sketches = sketches.ride_sketches(read_table(spark, sf_dir, "trips"))
    return sketches.estimate_distinct_rides(
        stored_as(hll_sketches, f"{create_scratch_dir(spark, 'lake')}/ride_sketches")
    )


def approx_fare_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate median, p90 and p99 fares by month and distance bucket."""
    return sketches.estimate_fare_quantiles(build_silver_view(spark, sf_dir))


def approx_heavy_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2 percent of a month's trips."""
    return sketches.find_heavy_hitter_routes(build_silver_view(spark, sf_dir))
