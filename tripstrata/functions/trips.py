"""Trip metrics and the plausibility checks used to filter out meter faults."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tripstrata.functions.clock import MICROSECOND, interval
from tripstrata.schema import CHARGE_COLUMNS, DROPOFF_TIME, PICKUP_TIME

# Values above these thresholds indicate a meter that is faulty or was left running.
MAX_TRIP_DURATION = timedelta(hours=6)
MAX_TRIP_MILES = 100


def trip_duration() -> Column:
    """Return the interval from pickup to dropoff."""
    return col(DROPOFF_TIME) - col(PICKUP_TIME)


def surcharges() -> Column:
    """Sum all charges except the fare and tip, treating nulls as 0."""
    return sum(
        coalesce(name, lit(0.0))
        for name in CHARGE_COLUMNS
        if name not in ("fare_amount", "tip_amount")
    )


def has_duration_between(min_duration: timedelta, max_duration: timedelta) -> Column:
    """Return whether the duration is within the inclusive bounds, or null if either timestamp is null."""
    return trip_duration().between(interval(min_duration), interval(max_duration))


def has_plausible_duration() -> Column:
    return has_duration_between(MICROSECOND, MAX_TRIP_DURATION)


def has_plausible_distance() -> Column:
    return (col("trip_distance") > 0) & (col("trip_distance") <= MAX_TRIP_MILES)
