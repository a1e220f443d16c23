"""Pickup zone trend reports. Window functions run on monthly or daily zone aggregates, never on individual trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    desc,
    isnotnull,
    lag,
    rank,
    try_divide,
    unix_date,
    when,
)

from tripstrata.functions.clock import date_of, month_of, month_start
from tripstrata.functions.money import positive_sum
from tripstrata.operators.keyed import row_count
from tripstrata.schema import DATE, MONTH, PICKUP_TIME


def compute_month_over_month(silver: DataFrame) -> DataFrame:
    """Compare each zone's monthly trip count and rank with the previous calendar month."""
    zone_window = Window.partitionBy("pulocationid").orderBy("month")
    has_previous_month = lag("month").over(zone_window) == add_months("month", -1)
    return (
        silver.filter(isnotnull(PICKUP_TIME))
        .groupBy(month_start(PICKUP_TIME).alias("month"), "pulocationid")
        .agg(row_count().alias("trip_count"))
        .withColumn(
            "zone_rank",
            rank().over(Window.partitionBy("month").orderBy(desc("trip_count"))),
        )
        .select(
            month_of("month").alias(MONTH),
            "pulocationid",
            "trip_count",
            "zone_rank",
            when(has_previous_month, lag("trip_count").over(zone_window))
            .otherwise(0)
            .alias("previous_count"),
            when(has_previous_month, lag("zone_rank").over(zone_window)).alias(
                "previous_rank"
            ),
        )
        .withColumn(
            "growth",
            try_divide(col("trip_count") - col("previous_count"), "previous_count"),
        )
    )


def compute_rolling_revenue(silver: DataFrame) -> DataFrame:
    """Compute daily trips and gross revenue per zone, with rolling seven-calendar-day and month-to-date totals."""
    seven_day_window = (
        Window.partitionBy("pulocationid").orderBy(unix_date(DATE)).rangeBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy(
        "pulocationid", month_start(DATE)
    ).orderBy(DATE)
    return (
        silver.filter(isnotnull(PICKUP_TIME))
        .groupBy("pulocationid", date_of(PICKUP_TIME).alias(DATE))
        .agg(
            row_count().alias("trip_count"),
            positive_sum("total_amount").alias("gross_amount"),
        )
        .withColumns(
            {
                "trips_7d": F.sum("trip_count").over(seven_day_window),
                "gross_7d": F.sum("gross_amount").over(seven_day_window),
            }
        )
        .withColumn(
            "gross_month_to_date", F.sum("gross_amount").over(month_to_date_window)
        )
    )
