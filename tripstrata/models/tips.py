"""Predict which card trips get a generous tip, defined as at least 25% of the fare."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, hour, lit, log, try_divide

from tripstrata.functions.clock import timestamp_ntz_literal
from tripstrata.functions.labels import CARD_PAYMENT
from tripstrata.functions.money import is_finite, is_positive
from tripstrata.functions.trips import surcharges
from tripstrata.models.features import (
    GroupEffects,
    round_to_bin,
    linear_score,
    aggregate_weighted_rows,
)
from tripstrata.schema import PICKUP_TIME, ROUTE_KEY
from tripstrata.workspace import cached


def score_generous_tips(
    silver: DataFrame, train_before: datetime, tasks: int | None = None
) -> DataFrame:
    """Return the `generous` label and its predicted `probability` for card trips on or after `train_before`.

    Fit a logistic regression on the target-encoded log odds of a generous tip by vendor, pickup zone,
    hour, fare and surcharges. Surcharges matter because riders tip on the total bill. Training runs
    in `tasks` tasks, by default one per shuffle partition.
    """
    fare = col("fare_amount")
    tip = col("tip_amount")
    trips = silver.filter(
        (col("payment_type") == CARD_PAYMENT)
        & is_positive(fare)
        & is_finite(tip)
        & (tip >= 0)
    )
    trips = trips.withColumn("generous", 4 * tip >= fare)
    is_training = col(PICKUP_TIME) < timestamp_ntz_literal(train_before)

    groupings = {
        "vendor": ["vendorid"],
        "pickup": ["pulocationid"],
        "hour": [hour(PICKUP_TIME)],
        "fare": [round_to_bin(log(fare), 3)],
        "surcharges": [round_to_bin(try_divide(fare, fare + F.abs(surcharges())), 30)],
    }
    effects = GroupEffects.fit(
        trips.filter(is_training), groupings, {"rate": col("generous")}, prior_rows=15
    )
    base_rate = effects.means["rate"]
    probability, features_df = lit(base_rate), trips
    if 0 < base_rate < 1:
        log_odds = {
            name: round_to_bin(
                log((base_rate + col(name)) / (1 - base_rate - col(name))), 8
            )
            for name in effects.columns
        }
        features_df = effects.attach(trips).withColumns(log_odds)
        with cached(
            aggregate_weighted_rows(
                features_df.filter(is_training), effects.columns, col("generous"), tasks
            )
        ) as train_df:
            model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
                train_df
            )
        probability = 1 / (
            1
            + exp(
                -linear_score(
                    effects.columns, model.coefficients.toArray(), model.intercept
                )
            )
        )

    test_df = features_df.filter(~is_training)
    return test_df.select(
        "vendorid",
        PICKUP_TIME,
        *ROUTE_KEY,
        "fare_amount",
        "generous",
        probability.alias("probability")
    )
