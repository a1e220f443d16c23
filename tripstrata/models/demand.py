"""Zone demand models: a one-week forecast and clustering of hourly pickup profiles."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    median,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tripstrata.audits.drift import daily_pickups
from tripstrata.functions.clock import day_of_week
from tripstrata.operators.keyed import row_count
from tripstrata.schema import DATE, PICKUP_TIME, ZONE_KEY
from tripstrata.workspace import cached, materialize

_HALF_LIFE_DAYS = 28
# Shrinkage prior: a zone's own weekday effect gets half weight at this expected trip count.
_WEEKDAY_PRIOR_TRIPS = 100
_RECENT_WEEKS = 4
_CLUSTERING_SEEDS = range(10)


def forecast_week(silver: DataFrame, zones: DataFrame, start_date: date) -> DataFrame:
    """Return forecast, actual and previous-week daily pickups per zone for the week beginning `start_date`.

    The forecast is the citywide median for that weekday over recent weeks, which is robust to outliers
    such as storms, times the zone's exponentially weighted share of citywide trips on that weekday.
    The share uses the full history, with no lookback limit.
    """
    end_date = start_date + timedelta(days=6)
    daily_counts = materialize(daily_pickups(silver, None, end_date), "daily-pickups")
    age_days = date_diff(lit(start_date), DATE)
    history = daily_counts.filter(age_days > 0).withColumn("weekday", day_of_week(DATE))

    city_stats = (
        history.groupBy("weekday", DATE)
        .agg(F.sum("trip_count").alias("trips"))
        .withColumn(
            "weeks_back",
            row_number().over(Window.partitionBy("weekday").orderBy(desc(DATE))),
        )
        .groupBy("weekday")
        .agg(
            median(when(col("weeks_back") <= _RECENT_WEEKS, col("trips"))).alias(
                "city_forecast"
            ),
            F.sum(col("trips") * F.pow(0.5, age_days / _HALF_LIFE_DAYS)).alias(
                "city_trips"
            ),
        )
    )
    zone_stats = history.groupBy(ZONE_KEY, "weekday").agg(
        F.sum(col("trip_count") * F.pow(0.5, age_days / _HALF_LIFE_DAYS)).alias(
            "zone_trips"
        ),
        F.sum(when(age_days <= 7, col("trip_count"))).alias("last_week_trips"),
    )

    zone_window = Window.partitionBy(ZONE_KEY)
    share = try_divide(
        F.sum("zone_trips").over(zone_window), F.sum("city_trips").over(zone_window)
    )
    weekday_factor = (col("zone_trips") + _WEEKDAY_PRIOR_TRIPS) / (
        share * col("city_trips") + _WEEKDAY_PRIOR_TRIPS
    )
    return (
        zones.select(
            ZONE_KEY, explode(sequence(lit(start_date), lit(end_date))).alias(DATE)
        )
        .withColumn("weekday", day_of_week(DATE))
        .join(
            daily_counts.withColumnRenamed("trip_count", "actual_trips"),
            [ZONE_KEY, DATE],
            "left",
        )
        .join(zone_stats, [ZONE_KEY, "weekday"], "left")
        .join(city_stats, "weekday", "left")
        .fillna(0)
        .withColumn(
            "forecast_trips",
            coalesce(col("city_forecast") * share * weekday_factor, lit(0.0)),
        )
        .select(ZONE_KEY, DATE, "actual_trips", "last_week_trips", "forecast_trips")
    )


def cluster_hourly_profiles(
    silver: DataFrame, n_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster pickup zones with k-means on their share of trips in each hour of the day.

    Each cluster is identified by its lowest zone id. `centre_distance` is the zone's Euclidean distance to the centroid.
    """
    hourly_counts = (
        silver.filter(isnotnull(PICKUP_TIME))
        .groupBy("pulocationid", F.hour(PICKUP_TIME).alias("hour"))
        .agg(row_count().alias("trips"))
    )
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, trips, 0)) / sum(trips)" for hour in range(24)
    )
    profiles = (
        hourly_counts.groupBy("pulocationid")
        .agg(
            F.sum("trips").alias("trip_count"),
            min_by("hour", struct(-col("trips"), "hour")).alias("peak_hour"),
            expr(f"array({shares_sql})").alias("profile"),
        )
        .filter(col("trip_count") >= min_trips)
    )
    profiles = materialize(profiles, "zone-profiles").withColumn(
        "features", array_to_vector("profile")
    )

    n_clusters = min(n_clusters, profiles.select("profile").distinct().count())
    if n_clusters > 1:
        clustered = _fit_kmeans(profiles, n_clusters).transform(profiles)
    else:
        clustered = profiles.withColumn("prediction", lit(0))
    centroids = clustered.groupBy("prediction").agg(
        F.min("pulocationid").alias("cluster_id"),
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))})"
        ).alias("centre"),
    )
    distance = expr(
        "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b))"
    )
    return clustered.join(centroids, "prediction").select(
        "pulocationid",
        "trip_count",
        "peak_hour",
        "cluster_id",
        distance.alias("centre_distance"),
    )


def _fit_kmeans(profiles: DataFrame, n_clusters: int) -> KMeansModel:
    """Run k-means to convergence, retrying with another seed if any cluster is empty."""
    # Random initialization depends on partitioning and row order, so fix both for reproducibility.
    with cached(
        profiles.repartition(4, "pulocationid").sortWithinPartitions("pulocationid")
    ) as train_df:
        for seed in _CLUSTERING_SEEDS:
            model = KMeans(k=n_clusters, seed=seed, tol=1e-9, maxIter=1000).fit(
                train_df
            )
            if all(model.summary.clusterSizes):
                return model
    raise RuntimeError(f"k-means found no {n_clusters} non-empty clusters")
