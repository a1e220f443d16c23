"""Predict trip duration from features known at pickup."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, hour, least, lit, log, log1p, sqrt

from tripstrata.functions.clock import (
    day_of_week,
    interval_to_seconds,
    timestamp_ntz_literal,
)
from tripstrata.functions.trips import (
    has_plausible_distance,
    has_duration_between,
    trip_duration,
)
from tripstrata.models.features import GroupEffects, Moments, linear_score
from tripstrata.schema import PICKUP_TIME, ROUTE_KEY

SHORTEST = timedelta(minutes=1)
LONGEST = timedelta(hours=3)
# Fallback pace when there is no training data.
_DEFAULT_SECONDS_PER_MILE = 240


def predict_durations(silver: DataFrame, train_before: datetime) -> DataFrame:
    """Return `actual_seconds` and `predicted_seconds` for plausible trips on or after `train_before`.

    The model is linear in log duration, so it estimates the median and suits an absolute error
    metric. Its features are distance and target-encoded pace by time and location.
    """
    trips = silver.filter(
        has_duration_between(SHORTEST, LONGEST) & has_plausible_distance()
    ).withColumns(
        {
            "actual_seconds": interval_to_seconds(trip_duration()),
            "log_miles": log1p("trip_distance"),
            "root_log_miles": sqrt(log1p("trip_distance")),
            "square_log_miles": log1p("trip_distance") * log1p("trip_distance"),
        }
    )
    is_training = col(PICKUP_TIME) < timestamp_ntz_literal(train_before)
    train_df = trips.filter(is_training).withColumn("label", log("actual_seconds"))
    test_df = trips.filter(~is_training)

    groupings = {
        "hour": [day_of_week(PICKUP_TIME) > 5, hour(PICKUP_TIME)],
        "districts": ["pu_service_zone", "do_service_zone"],
        "pickup": ["pulocationid"],
        "dropoff": ["dolocationid"],
    }
    effects = GroupEffects.fit(
        train_df, groupings, {"pace": col("label") - col("log_miles")}, prior_rows=20
    )
    if effects.rows:
        features = ["log_miles", "root_log_miles", "square_log_miles", *effects.columns]
        scored_df = effects.attach(test_df).withColumn(
            "prediction", _fit_least_squares(effects.attach(train_df), features)
        )
    else:
        scored_df = test_df.withColumn(
            "prediction", col("log_miles") + log(lit(_DEFAULT_SECONDS_PER_MILE))
        )

    seconds = least(
        greatest(exp("prediction"), lit(SHORTEST.total_seconds())),
        lit(LONGEST.total_seconds()),
    )
    return scored_df.select(
        PICKUP_TIME,
        *ROUTE_KEY,
        "trip_distance",
        "actual_seconds",
        seconds.alias("predicted_seconds")
    )


def _fit_least_squares(train_df: DataFrame, features: list[str]) -> Column:
    """Fit `label` by least squares and return the prediction expression.

    This takes a single pass, whereas MLlib makes a second one for its training summary.
    """
    moments = Moments.of(train_df, [*features, "label"])
    # A small ridge penalty keeps the system solvable when features are collinear.
    feature_covariance = moments.covariance[:-1, :-1] + 1e-8 * np.eye(len(features))
    weights = np.linalg.solve(feature_covariance, moments.covariance[:-1, -1])
    return linear_score(
        features, weights, moments.mean[-1] - weights @ moments.mean[:-1]
    )
