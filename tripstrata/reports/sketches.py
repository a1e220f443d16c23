"""Approximate reports from bounded-size sketches, for when an exact result does not justify a full shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    percentile_approx,
    xxhash64,
)

from tripstrata.functions.labels import distance_bucket
from tripstrata.functions.money import is_finite
from tripstrata.operators.keyed import aggregate_by_month, rollup_levels, row_count
from tripstrata.schema import MONTH, RIDE_KEY, ROUTE_KEY

# 2^15 registers take 32 KiB per sketch and give a standard error of 0.6 percent.
_SKETCH_BITS = 15
# The relative rank error of a reported quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
FARE_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}


def ride_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of ride keys for each month and delivery."""
    # xxhash64 skips nulls, so include null indicators to distinguish which columns were null.
    ride_hash = xxhash64(*RIDE_KEY, *map(isnull, RIDE_KEY))
    return aggregate_by_month(
        bronze,
        ["delivery_id"],
        row_count().alias("row_count"),
        hll_sketch_agg(ride_hash, _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_rides(sketches: DataFrame) -> DataFrame:
    """Estimate distinct rides per delivery, per month and overall. Totals are deduplicated across deliveries."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_rides")
    return rollup_levels(
        sketches, {"month": MONTH, "delivery": "delivery_id"}, "row_count", estimate
    )


def estimate_fare_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate median, p90 and p99 fares by month and distance bucket. Each estimate is an observed fare."""
    quantiles = percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return aggregate_by_month(
        silver.filter(is_finite("fare_amount")),
        [distance_bucket().alias("distance_bucket")],
        row_count().alias("trip_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(FARE_QUANTILES)),
    )


def find_heavy_hitter_routes(
    silver: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return the routes that account for at least 1 / `share_denominator` of a month's trips.

    A task needs one counter per month and zone pair, so the zone dimension bounds its memory use.
    Exact counters can therefore replace a sketch, and `approx_count` is exact despite its name.
    """
    return (
        aggregate_by_month(silver, ROUTE_KEY, row_count().alias("approx_count"))
        .withColumn(
            "month_trips", F.sum("approx_count").over(Window.partitionBy(MONTH))
        )
        .filter(col("approx_count") * share_denominator >= col("month_trips"))
        .select(MONTH, *ROUTE_KEY, "month_trips", "approx_count")
    )
