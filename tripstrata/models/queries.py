"""Entry points that train and apply each model on a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripstrata.models import demand, duration, rate_codes, tariff, tips, unusual
from tripstrata.plans.silver import build_silver_view
from tripstrata.sources.tables import read_table

TRAIN_BEFORE = datetime(2024, 3, 1)


def fit_fare_tariff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each vendor's monthly base fare and per-mile and per-minute rates."""
    return tariff.fit_tariffs(build_silver_view(spark, sf_dir))


def predict_trip_duration(
    spark: SparkSession, sf_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return predicted and actual durations for trips after the training period."""
    return duration.predict_durations(build_silver_view(spark, sf_dir), train_before)


def predict_generous_tip(
    spark: SparkSession,
    sf_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    tasks: int | None = None,
) -> DataFrame:
    """Predict the probability of a generous tip for card trips after the training period."""
    return tips.score_generous_tips(
        build_silver_view(spark, sf_dir), train_before, tasks
    )


def infer_rate_code(
    spark: SparkSession,
    sf_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    tasks: int | None = None,
) -> DataFrame:
    """Predict rate codes for trips without a valid one, and for trips after the training period for evaluation."""
    return rate_codes.infer_rate_codes(
        build_silver_view(spark, sf_dir), train_before, tasks
    )


def forecast_zone_demand(
    spark: SparkSession, sf_dir: str, start_date: date = date(2024, 3, 25)
) -> DataFrame:
    """Return one week of forecast and actual daily pickups for every zone."""
    return demand.forecast_week(
        build_silver_view(spark, sf_dir), read_table(spark, sf_dir, "zones"), start_date
    )


def cluster_zone_profiles(
    spark: SparkSession, sf_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster zones by their hourly pickup profiles."""
    return demand.cluster_hourly_profiles(build_silver_view(spark, sf_dir), n_clusters)


def score_unusual_trips(
    spark: SparkSession, sf_dir: str, threshold: float = 8.0
) -> DataFrame:
    """Score every trip for possible meter faults or fraud and report its most anomalous feature."""
    return unusual.score_trips(build_silver_view(spark, sf_dir), threshold)
