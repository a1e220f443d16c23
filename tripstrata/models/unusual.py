"""Compute an anomaly score for each trip to detect meter faults and fraud.

Six log-scaled trip features are compared with the baseline for the trip's locations, rate code and
time. The residuals are scored jointly by Mahalanobis distance: a detour raises distance, duration
and fare together and scores low, while a high fare for a short ride scores high.
"""

import math
import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log1p,
    signum,
    size,
    sqrt,
    when,
)

from tripstrata.functions import ColumnOrName
from tripstrata.functions.clock import day_of_week
from tripstrata.functions.trips import surcharges, trip_duration
from tripstrata.models.features import GroupEffects, Moments, linear_score
from tripstrata.schema import PICKUP_TIME, RIDE_KEY, ROUTE_KEY

ANOMALY_FEATURES = ("distance", "duration", "fare", "surcharges", "tip", "total")
# Residuals beyond this threshold (a factor of four) are treated as outliers.
# Fitting on them would inflate the variance enough to mask them.
_INLIER_THRESHOLD = math.log(4)
# Minimum variance per feature, so a near-constant feature does not flag tiny deviations.
_VARIANCE_FLOOR = 0.1**2
# Values that no working meter can produce are mapped to infinity on the log scale. They are excluded
# from fitting, and their residual is capped at this value (a factor of a million) for scoring.
_MAX_DEVIATION = math.log(1e6)


def score_trips(silver: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Return each trip with its `score` in standard deviations, the main `reason` and an `unusual` flag.

    Null features are counted in `missing_readings` and imputed with the baseline. NaN and infinite values
    are treated as faults, as are charged rides that lasted at least a minute but covered no distance.
    Reversals are accounting entries rather than faults, so they score the same as the original trip.
    """
    # The array filter also splits whole-stage codegen in two. A single stage is too large for the JVM to compile.
    residuals = _with_anomaly_features(silver).withColumn(
        "missing_readings", size(F.filter(array(*ANOMALY_FEATURES), isnull))
    )
    # Fit the coarse groups first, so a route with few trips falls back to its borough pair.
    coarse_groupings = {
        "places": [
            "pu_borough",
            "pu_service_zone",
            "do_borough",
            "do_service_zone",
            "ratecodeid",
        ]
    }
    fine_groupings = {
        "route": ROUTE_KEY,
        "hour": [day_of_week(PICKUP_TIME) > 5, hour(PICKUP_TIME)],
        "payment": ["payment_type"],
    }
    residuals = _subtract_group_baselines(
        residuals, coarse_groupings, learn_within=sys.float_info.max
    )
    residuals = _subtract_group_baselines(
        residuals, fine_groupings, learn_within=_INLIER_THRESHOLD
    )
    capped = {
        name: least(coalesce(name, lit(0.0)), lit(_MAX_DEVIATION))
        for name in ANOMALY_FEATURES
    }
    residuals = residuals.withColumns(capped)

    is_inlier = " AND ".join(
        f"abs({name}) <= {_INLIER_THRESHOLD}D" for name in ANOMALY_FEATURES
    )
    scored = _with_anomaly_score(
        residuals,
        Moments.of(residuals, ANOMALY_FEATURES, weight=f"double({is_inlier})"),
    )
    measure_cols = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    is_anomaly = (col("score") > threshold).alias("unusual")
    return scored.select(
        *RIDE_KEY, *measure_cols, "missing_readings", "score", "reason", is_anomaly
    )


def _with_anomaly_score(residuals: DataFrame, inlier_moments: Moments) -> DataFrame:
    """Add the Mahalanobis distance as `score` and the top contributing feature as `reason`."""
    precision = np.linalg.inv(
        inlier_moments.covariance + _VARIANCE_FLOOR * np.eye(len(ANOMALY_FEATURES))
    )
    centred = {
        name: col(name) - mean
        for name, mean in zip(ANOMALY_FEATURES, inlier_moments.mean.tolist())
    }
    contributions = {
        f"{name}_part": col(name) * linear_score(ANOMALY_FEATURES, row)
        for name, row in zip(ANOMALY_FEATURES, precision)
    }
    reason = coalesce(
        *(
            when(col(f"{name}_part") == col("largest_part"), name)
            for name in ANOMALY_FEATURES
        )
    )
    return (
        residuals.withColumns(centred)
        .withColumns(contributions)
        .withColumn("largest_part", greatest(*contributions))
        .withColumns(
            {"score": sqrt(F.abs(sum(map(col, contributions)))), "reason": reason}
        )
    )


def _subtract_group_baselines(
    trips: DataFrame,
    groupings: Mapping[str, Sequence[ColumnOrName]],
    learn_within: float,
) -> DataFrame:
    """Replace each feature with its residual after subtracting the global mean and group effects."""
    targets = {
        name: when(F.abs(name) <= learn_within, col(name)) for name in ANOMALY_FEATURES
    }
    baselines = GroupEffects.fit(trips, groupings, targets, prior_rows=5)
    residuals = {
        name: col(name)
        - mean
        - sum(col(f"{grouping}_{name}") for grouping in groupings)
        for name, mean in baselines.means.items()
    }
    return baselines.attach(trips).withColumns(residuals).drop(*baselines.columns)


def _with_anomaly_features(trips: DataFrame) -> DataFrame:
    """Add the log-scaled `ANOMALY_FEATURES`. A reversal gets the same features as the original charge."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    total = col("total_amount")
    sign = col("sign")
    expected_total = (
        coalesce(fare, lit(0.0)) + coalesce(tip, lit(0.0)) + col("surcharges")
    )
    miles = col("trip_distance")
    minutes = trip_duration().cast("long") / 60
    features = {
        "distance": when(
            (miles <= 0) & (fare != 0) & (minutes >= 1), math.inf
        ).otherwise(miles),
        "duration": minutes,
        "fare": sign * fare,
        "surcharges": sign * col("surcharges"),
        "tip": sign * tip / (F.abs(fare) + 1),
        "total": sign * (total - expected_total),
    }
    return (
        trips.withColumns(
            {
                "sign": when((fare < 0) & (total < 0), -1.0).otherwise(1.0),
                "surcharges": surcharges(),
            }
        )
        .withColumns(features)
        .withColumns({name: _log_or_infinite(name) for name in ANOMALY_FEATURES})
    )


def _log_or_infinite(feature: str) -> Column:
    """Apply a signed log1p, preserving nulls. NaN maps to infinity because Spark orders it above infinity."""
    return when(F.abs(feature) >= math.inf, math.inf).otherwise(
        signum(feature) * log1p(F.abs(feature))
    )
