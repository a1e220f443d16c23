"""Fleet demand reports. All use timeline operators to avoid self-joins on trips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, isnotnull, struct, try_divide, when

from tripstrata.functions.clock import (
    MICROS_PER_SECOND,
    date_of,
    epoch_micros,
    from_epoch_micros,
)
from tripstrata.functions.trips import has_plausible_duration
from tripstrata.operators.keyed import row_count
from tripstrata.operators.matching import count_unserved_requests
from tripstrata.operators.roles import unpivot_roles
from tripstrata.operators.timeline import (
    with_rolling_sum,
    count_overlapping_intervals,
    forward_asof_join,
)
from tripstrata.schema import DATE, DROPOFF_TIME, PICKUP_TIME, RIDE_KEY, ROUTE_KEY
from tripstrata.session import small_tasks
from tripstrata.workspace import materialize


def compute_peak_concurrency(silver: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent trips, measured at pickup times, and when the peak was first reached."""
    trips = _with_epoch_times(silver.filter(has_plausible_duration()))
    peak = F.min(struct((-col("covering")).alias("rank"), "at"))
    return (
        count_overlapping_intervals(
            trips.selectExpr("pickup AS start", "dropoff AS end"), []
        )
        .groupBy(date_of(from_epoch_micros("at")).alias(DATE))
        .agg(
            F.sum("opened").alias("trip_count"),
            F.max("covering").alias("peak_trips"),
            from_epoch_micros(peak["at"]).alias("peak_at"),
        )
    )


def shareable_rides(
    silver: DataFrame, within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count rides with another departure on the same route at most `within` apart, by pickup zone and day."""
    rides = silver.filter(isnotnull(PICKUP_TIME)).select(*RIDE_KEY).distinct()
    departures = rides.groupBy(*ROUTE_KEY, epoch_micros(PICKUP_TIME).alias("at")).agg(
        row_count().alias("rows")
    )
    partner_count = col("nearby") - 1
    daily_counts = (
        with_rolling_sum(departures, ROUTE_KEY, "rows", within, within)
        .groupBy("pulocationid", date_of(from_epoch_micros("at")).alias(DATE))
        .agg(
            F.sum("rows").alias("ride_count"),
            F.sum(when(partner_count > 0, col("rows")).otherwise(0)).alias(
                "shareable_count"
            ),
            F.sum(col("rows") * partner_count).alias("partner_links"),
            F.max(partner_count).alias("max_partners"),
        )
    )
    with small_tasks(silver):
        return materialize(daily_counts, "shareable-rides")


def compute_next_fare_waits(
    silver: DataFrame, patience: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute the mean wait for the next same-zone pickup within `patience`, by dropoff zone and hour of day."""
    roles = {
        True: {"dolocationid": "pulocationid", "at": "pickup"},
        False: {"dolocationid": "dolocationid", "at": "dropoff"},
    }
    endpoints = unpivot_roles(_with_epoch_times(silver), roles, name="is_event").filter(
        isnotnull("at")
    )
    matched_count = F.sum(when(isnotnull("wait"), col("probes")).otherwise(0))
    return (
        forward_asof_join(endpoints, ["dolocationid"], patience)
        .groupBy("dolocationid", hour(from_epoch_micros("at")).alias("hour_of_day"))
        .agg(
            F.sum("probes").alias("dropoffs"),
            matched_count.alias("matched_count"),
            try_divide(
                F.sum(col("wait") / MICROS_PER_SECOND * col("probes")), matched_count
            ).alias("avg_wait_seconds"),
        )
    )


def fewest_shifts(
    silver: DataFrame, patience: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Compute the exact minimum number of shifts needed to serve each day's rides.

    A cab can take its next fare only in its dropoff zone and within `patience`. A ride starts a new
    shift when no idle cab is available. Matching runs independently for each zone and day.
    """
    rides = _with_epoch_times(
        silver.filter(has_plausible_duration()).select(*RIDE_KEY).distinct()
    )
    roles = {
        True: {"zone": "dolocationid", "at": "dropoff"},
        False: {"zone": "pulocationid", "at": "pickup"},
    }
    endpoints = unpivot_roles(
        rides, roles, date_of(PICKUP_TIME).alias(DATE), name="is_offer"
    )
    daily_shifts = (
        count_unserved_requests(endpoints, [DATE, "zone"], patience)
        .groupBy(DATE)
        .agg(
            F.sum("requests").alias("ride_count"), F.sum("unserved").alias("min_shifts")
        )
    )
    with small_tasks(silver):
        return materialize(daily_shifts, "shifts")


def _with_epoch_times(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"pickup": epoch_micros(PICKUP_TIME), "dropoff": epoch_micros(DROPOFF_TIME)}
    )
