"""Infer a trip's rate code from its route and charges."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, signum, struct, when

from tripstrata.functions.clock import timestamp_ntz_literal
from tripstrata.functions.labels import STANDARD_RATE
from tripstrata.functions.money import to_cents
from tripstrata.models.features import (
    GroupEffects,
    assemble_features,
    round_to_bin,
    signed_log,
    aggregate_weighted_rows,
)
from tripstrata.schema import PICKUP_TIME, ROUTE_KEY
from tripstrata.workspace import cached

# Rate codes that map to a known tariff.
TARIFF_CODES = (1, 2, 3, 4, 5, 6)
# Replaces null or NaN feature values. It is lower than the signed log of any double.
_MISSING_SENTINEL = -1000.0


def infer_rate_codes(
    silver: DataFrame, train_before: datetime, tasks: int | None = None
) -> DataFrame:
    """Train on trips with a valid code before `train_before` and return a `predicted_code` for all other trips.

    `row_role` is 'test' where the true code is known and 'fill' otherwise. A decision tree combines
    meter readings with the most frequent code for the trip's zones and for its exact fare, which
    identifies flat fares. Training runs in `tasks` tasks, by default one per shuffle partition.
    """
    code = col("ratecodeid")
    has_valid_code = code.isin(*TARIFF_CODES).eqNullSafe(True)
    is_training = has_valid_code & (
        col(PICKUP_TIME) < timestamp_ntz_literal(train_before)
    ).eqNullSafe(True)

    groupings = {
        "pickup": ["pulocationid", "do_service_zone"],
        "dropoff": ["dolocationid", "pu_service_zone"],
        "boroughs": ["pu_borough", "do_borough", "pu_service_zone", "do_service_zone"],
        "fare": [to_cents("fare_amount")],
    }
    targets = {f"is_{value}": code == value for value in TARIFF_CODES}
    effects = GroupEffects.fit(
        silver.filter(is_training), groupings, targets, prior_rows=2
    )

    features = {
        "miles": round_to_bin(signed_log("trip_distance"), 3),
        "fare_for_miles": round_to_bin(
            signed_log("fare_amount") - signed_log("trip_distance"), 6
        ),
        "taxed": signum(signed_log(F.abs("mta_tax"))),
    }
    for grouping in groupings:
        most_frequent = _most_frequent_code(effects, grouping)
        features |= {
            f"{grouping}_code": most_frequent["code"],
            f"{grouping}_share": round_to_bin(most_frequent["share"], 4),
        }
    features_df = (
        effects.attach(silver)
        .withColumns(features)
        .fillna(_MISSING_SENTINEL, list(features))
    )

    scored_df = silver.filter(~is_training).withColumn("prediction", lit(STANDARD_RATE))
    if effects.rows:
        with cached(
            aggregate_weighted_rows(
                features_df.filter(is_training), list(features), code, tasks
            )
        ) as train_df:
            tree = DecisionTreeClassifier(weightCol="weight", maxDepth=7, seed=0).fit(
                train_df
            )
        scored_df = tree.transform(
            assemble_features(features_df.filter(~is_training), list(features))
        )
    return scored_df.select(
        PICKUP_TIME,
        *ROUTE_KEY,
        "trip_distance",
        "fare_amount",
        code,
        when(has_valid_code, "test").otherwise("fill").alias("row_role"),
        col("prediction").cast("long").alias("predicted_code"),
    )


def _most_frequent_code(effects: GroupEffects, grouping: str) -> Column:
    """Return a struct of the most frequent `code` in the trip's group and its smoothed `share`."""
    candidates = []
    for code in TARIFF_CODES:
        share = col(f"{grouping}_is_{code}") + effects.means[f"is_{code}"]
        candidates.append(struct(share.alias("share"), lit(float(code)).alias("code")))
    return greatest(*candidates)
