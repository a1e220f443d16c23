"""Estimate the tariff applied by each vendor's meters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, covar_pop, expr

from tripstrata.functions.clock import interval_to_seconds
from tripstrata.functions.labels import STANDARD_RATE
from tripstrata.functions.trips import (
    has_plausible_distance,
    has_plausible_duration,
    trip_duration,
)
from tripstrata.operators.keyed import aggregate_by_month, row_count
from tripstrata.schema import MONTH

MAX_METERED_FARE = 500


def fit_tariffs(silver: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit a least squares regression of standard-rate fares on miles and minutes for each month and vendor.

    A single aggregation computes the means and covariances, from which both rates are solved in
    closed form. The estimates are null if miles and minutes are collinear or either is constant.
    """
    metered_trips = silver.filter(
        (col("ratecodeid") == STANDARD_RATE)
        & (col("fare_amount") > 0)
        & (col("fare_amount") <= MAX_METERED_FARE)
        & has_plausible_distance()
        & has_plausible_duration()
    )
    # d is distance, t is time and f is fare; two-letter columns hold their covariances.
    variables = {
        "d": col("trip_distance"),
        "t": interval_to_seconds(trip_duration()) / 60,
        "f": col("fare_amount"),
    }
    moments = aggregate_by_month(
        metered_trips.withColumns(variables),
        ["vendorid"],
        row_count().alias("trip_count"),
        *(avg(name).alias(name) for name in variables),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("dd", "tt", "ff", "dt", "df", "tf")
        ),
    )
    # The tolerances are just above the floating-point error of a true zero variance.
    is_nonsingular = "dd > 1e-24 * d * d AND tt > 1e-24 * t * t AND dd * tt - dt * dt > 1e-12 * dd * tt"
    return (
        moments.filter(col("trip_count") >= min_trips)
        .withColumn(
            "determinant", expr(f"if({is_nonsingular}, dd * tt - dt * dt, NULL)")
        )
        .withColumn("per_mile", expr("(df * tt - tf * dt) / determinant"))
        .withColumn("per_minute", expr("(tf * dd - df * dt) / determinant"))
        .selectExpr(
            MONTH,
            "vendorid",
            "trip_count",
            "f - per_mile * d - per_minute * t AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(abs(ff - per_mile * df - per_minute * tf)) AS rmse",
        )
    )
