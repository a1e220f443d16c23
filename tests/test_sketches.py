"""Tests that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

from tests.compare import sql_rows
from tripstrata.reports.queries import approx_distinct_rides, approx_fare_quantiles
from tripstrata.reports.sketches import FARE_QUANTILES


def test_distinct_ride_counts_are_within_three_percent_at_every_rollup_level(
    spark, data_dir
):
    statement = """
        SELECT ['delivery', 'month', NULL, 'all'][grouping(month, delivery_id) + 1], month, delivery_id, count(*),
               count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid))
        FROM (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trips)
        GROUP BY ROLLUP (month, delivery_id)"""
    exact = {row[:4]: row[4] for row in sql_rows(statement, data_dir)}
    estimated = {
        tuple(row[:4]): row.approx_rides
        for row in approx_distinct_rides(spark, data_dir).collect()
    }

    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - ride_count) <= 0.03 * ride_count
        for group, ride_count in exact.items()
    )


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    statement = """SELECT pickup_month, distance_bucket, list(fare_amount ORDER BY fare_amount)
                   FROM silver WHERE isfinite(fare_amount) GROUP BY ALL"""
    fares_by_group = {
        (month, bucket): fares for month, bucket, fares in sql_rows(statement, data_dir)
    }
    rows = approx_fare_quantiles(spark, data_dir).collect()

    assert len(rows) == len(fares_by_group)
    for row in rows:
        fares = fares_by_group[row.pickup_month, row.distance_bucket]
        assert row.trip_count == len(fares)
        for column, quantile in FARE_QUANTILES.items():
            min_rank = bisect_left(fares, row[column]) + 1
            max_rank = bisect_right(fares, row[column])
            tolerance = 0.001 * len(fares) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(fares)
                <= max_rank + tolerance
            )
