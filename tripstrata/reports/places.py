"""Trip origin and destination reports.

Reports that include zone names also take the zone dimension. They aggregate by ID and join the names
afterwards to avoid hashing long strings for every trip.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    isnotnull,
    row_number,
    sort_array,
    when,
)

from tripstrata.functions.money import is_positive, positive_sum, rounded_sum
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import aggregate_by_month, rollup_levels, row_count
from tripstrata.operators.roles import unpivot_roles
from tripstrata.plans.gold import LOCATION_FREQUENCY
from tripstrata.plans.silver import has_passenger_count, with_zones
from tripstrata.plans.zones import zone_versions
from tripstrata.schema import (
    LONG,
    MONTH,
    PICKUP_ROLE,
    PICKUP_TIME,
    ROUTE_KEY,
    ZONE_KEY,
    ZONE_ROLES,
)

AIRFIELD = "Airfield"


def compute_borough_flows(silver: DataFrame) -> DataFrame:
    """Compute monthly trips and revenue per borough pair, with its share of origin trips and the reverse count."""
    borough_cols = ["pu_borough", "do_borough"]
    trip_count = col("trip_count")
    origin_total = F.sum(trip_count).over(Window.partitionBy(MONTH, "pu_borough"))
    bidirectional_total = F.sum(trip_count).over(
        Window.partitionBy(MONTH, sort_array(array(*borough_cols)))
    )
    reverse_count = when(
        col("pu_borough").eqNullSafe(col("do_borough")), trip_count
    ).otherwise(bidirectional_total - trip_count)
    flows = aggregate_by_month(
        silver,
        borough_cols,
        row_count().alias("trip_count"),
        rounded_sum("total_amount").alias("total_amount"),
    )
    return flows.withColumns(
        {"origin_share": trip_count / origin_total, "reverse_count": reverse_count}
    )


def get_top_routes(silver: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` routes by trip count per month and pickup borough, breaking ties by ascending zone IDs."""
    routes = aggregate_by_month(
        silver,
        ROUTE_KEY,
        row_count().alias("trip_count"),
        rounded_sum("total_amount").alias("total_amount"),
    )
    rank_window = Window.partitionBy(MONTH, "pu_borough").orderBy(
        desc("trip_count"), *ROUTE_KEY
    )
    return (
        with_zones(routes, zones)
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top)
        .select(
            MONTH,
            "pu_borough",
            "route_rank",
            *ROUTE_KEY,
            "pu_zone",
            "do_zone",
            "trip_count",
            "total_amount",
        )
    )


def compute_revenue_rollup(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, revenue and tips by month, pickup borough and zone name, with subtotals and a grand total."""
    zone_totals = aggregate_by_month(
        silver,
        ["pulocationid"],
        row_count().alias("trip_count"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )
    return rollup_levels(
        with_zones(zone_totals, zones, PICKUP_ROLE),
        {"month": MONTH, "borough": "pu_borough", "zone": "pu_zone"},
        "trip_count",
        rounded_sum("revenue").alias("total_amount"),
        rounded_sum("tips").alias("total_tip"),
    )


def compute_airfield_traffic(silver: DataFrame) -> DataFrame:
    """Compute monthly trips, airport fees and mean fare by airfield, direction and the other endpoint's borough."""
    is_airfield_pickup = col("pu_service_zone") == AIRFIELD
    is_airfield_dropoff = col("do_service_zone") == AIRFIELD
    roles = {
        "pickup": {
            "at_airfield": is_airfield_pickup,
            ZONE_KEY: "pulocationid",
            "other_borough": "do_borough",
        },
        "dropoff": {
            "at_airfield": is_airfield_dropoff,
            ZONE_KEY: "dolocationid",
            "other_borough": "pu_borough",
        },
    }
    endpoints = unpivot_roles(
        silver.filter(is_airfield_pickup | is_airfield_dropoff),
        roles,
        PICKUP_TIME,
        "airport_fee",
        "fare_amount",
    )
    return aggregate_by_month(
        endpoints.filter("at_airfield"),
        [col(ZONE_KEY).cast(LONG).alias(ZONE_KEY), "type", "other_borough"],
        row_count().alias("trip_count"),
        count_if(is_positive("airport_fee")).alias("fee_count"),
        positive_sum("airport_fee").alias("fee_amount"),
        avg("fare_amount").alias("avg_fare"),
    )


def compute_zone_frequency_as_of(
    bronze: DataFrame, zones: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build the zone frequency mart with a point-in-time join to the zone names valid at pickup.

    A trip is included only if both its zones existed at pickup time. Only name changes create a new
    version here, which limits the join to a few candidate rows per trip.
    """
    name_history = zone_versions(zones, updates, tracked=["zone"]).select(
        ZONE_KEY, "zone", "valid_from", "valid_to"
    )
    name_history = broadcast_if_small(name_history)
    trips = bronze.filter(has_passenger_count() & isnotnull(PICKUP_TIME))
    pickup_time = col(PICKUP_TIME)
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_valid_at_pickup = (valid_from.isNull() | (pickup_time >= valid_from)) & (
        valid_to.isNull() | (pickup_time < valid_to)
    )
    for role, zone_id_col in ZONE_ROLES.items():
        joined = trips.join(
            name_history, (col(zone_id_col) == col(ZONE_KEY)) & is_valid_at_pickup
        )
        trips = joined.select(*trips.columns, col("zone").alias(f"{role}_zone"))
    return LOCATION_FREQUENCY.from_silver(trips)
