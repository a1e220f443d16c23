"""Traffic reports: net flow by hour of the week, trip durations and speeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, hour, try_divide

from tripstrata.functions.clock import (
    MICROS_PER_SECOND,
    day_of_week,
    interval_to_micros,
    interval_to_seconds,
    time_bucket_start,
)
from tripstrata.functions.trips import (
    has_plausible_distance,
    has_plausible_duration,
    trip_duration,
)
from tripstrata.operators.keyed import row_count
from tripstrata.operators.ranks import (
    ceil_div,
    floor_div,
    rank_distinct_values,
    value_at_rank,
)
from tripstrata.operators.roles import unpivot_roles
from tripstrata.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEY, ZONE_KEY

DURATION_PERCENTILES = {"median_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def compute_net_flow_by_hour(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) and its running total per zone for all 168 hours of the week."""
    roles = {
        "pickup": {ZONE_KEY: "pulocationid", "time": PICKUP_TIME},
        "dropoff": {ZONE_KEY: "dolocationid", "time": DROPOFF_TIME},
    }
    counts = (
        unpivot_roles(silver, roles)
        .groupBy(ZONE_KEY, *_hour_of_week("time"))
        .agg(*(count_if(col("type") == role).alias(f"{role}s") for role in roles))
    )
    zone_hour_grid = zones.select(
        ZONE_KEY, expr("explode(sequence(1, 7)) AS day_of_week")
    ).withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
    cumulative_window = Window.partitionBy(ZONE_KEY).orderBy(
        "day_of_week", "hour_of_day"
    )
    return (
        zone_hour_grid.join(counts, zone_hour_grid.columns, "left")
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(cumulative_window))
    )


def compute_duration_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of plausible trip durations per route."""
    durations = silver.filter(has_plausible_duration()).select(
        *ROUTE_KEY, interval_to_micros(trip_duration()).alias("duration")
    )
    ranked = rank_distinct_values(
        durations,
        ROUTE_KEY,
        "duration",
        time_bucket_start("duration", timedelta(minutes=5)),
    )
    percentiles = (
        (_percentile("duration", percent) / MICROS_PER_SECOND).alias(name)
        for name, percent in DURATION_PERCENTILES.items()
    )
    return ranked.groupBy(*ROUTE_KEY).agg(
        F.sum("rows").alias("trip_count"), *percentiles
    )


def compute_speed_by_hour(silver: DataFrame) -> DataFrame:
    """Compute mph by pickup borough and hour of the week, with slowdown relative to the borough's fastest hour."""
    mph = F.sum("trip_distance") / (F.sum(interval_to_seconds(trip_duration())) / 3600)
    return (
        silver.filter(has_plausible_distance() & has_plausible_duration())
        .groupBy("pu_borough", *_hour_of_week(PICKUP_TIME))
        .agg(row_count().alias("trip_count"), mph.alias("mph"))
        .withColumn(
            "slowdown",
            try_divide(F.max("mph").over(Window.partitionBy("pu_borough")), "mph"),
        )
    )


def _hour_of_week(timestamp_col: str) -> list[Column]:
    return [
        day_of_week(timestamp_col).alias("day_of_week"),
        hour(timestamp_col).alias("hour_of_day"),
    ]


def _percentile(value_col: str, percent: int) -> Column:
    scaled_index = percent * (col("group_rows") - 1)
    lower = value_at_rank(value_col, floor_div(scaled_index, 100) + 1)
    upper = value_at_rank(value_col, ceil_div(scaled_index, 100) + 1)
    return lower + (upper - lower) * F.max(scaled_index % 100) / 100
