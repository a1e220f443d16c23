"""Test the operators that replace range joins against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, sql_rows
from tripstrata.operators.matching import count_unserved_requests
from tripstrata.operators.near_matches import cluster_near_matches
from tripstrata.operators.timeline import (
    aggregate_activity_slots,
    sessionize,
    with_rolling_sum,
    count_overlapping_intervals,
    forward_asof_join,
)
from tripstrata.reports.queries import minimum_cab_shifts

TEN_MICROSECONDS = timedelta(microseconds=10)
MICROS_PER_MINUTE = 60_000_000


def test_counts_overlapping_intervals_spanning_multiple_slices(spark):
    rng = random.Random(1)
    starts = [(rng.choice([1, None]), rng.randint(-50, 50)) for _ in range(200)]
    intervals = [(key, start, start + rng.randint(1, 45)) for key, start in starts]
    expected = [
        (
            key,
            ts,
            starts.count((key, ts)),
            sum(other == key and start <= ts < end for other, start, end in intervals),
        )
        for key, ts in set(starts)
    ]
    assert_same_rows(
        count_overlapping_intervals(
            spark.createDataFrame(intervals, "key int, start long, end long"),
            ["key"],
            TEN_MICROSECONDS,
        ),
        expected,
    )


@pytest.mark.parametrize("before, after", [(0, 0), (3, 3), (15, 0), (1, 40)])
def test_rolling_sum_spans_slices_with_inclusive_bounds(spark, before, after):
    rng = random.Random(5)
    events = {
        (
            rng.choice([1, None]),
            rng.randint(-130, 130) * MICROS_PER_MINUTE + rng.choice([0, 0, 1]),
        )
        for _ in range(700)
    }
    rows = [(key, ts, ts % 7) for key, ts in events]
    expected = []
    for key, ts, value in rows:
        rolling_sum = sum(
            row[2]
            for row in rows
            if row[0] == key
            and -before * MICROS_PER_MINUTE <= row[1] - ts <= after * MICROS_PER_MINUTE
        )
        expected.append((key, ts, value, rolling_sum))

    bounds = timedelta(minutes=before), timedelta(minutes=after)
    actual = with_rolling_sum(
        spark.createDataFrame(rows, "key int, at long, value long"),
        ["key"],
        "value",
        *bounds,
    )
    assert_same_rows(actual.drop("slice"), expected)


def test_forward_asof_join_spans_slices_and_excludes_exact_matches(spark):
    rng = random.Random(2)
    rows = [
        (rng.randint(1, 6), rng.randint(-60, 60), rng.random() < 0.15)
        for _ in range(600)
    ]
    expected = []
    for key, ts in {(key, ts) for key, ts, is_event in rows if not is_event}:
        waits = [
            time - ts
            for other, time, is_event in rows
            if is_event and other == key and 0 < time - ts <= 10
        ]
        expected.append(
            (key, ts, rows.count((key, ts, False)), min(waits, default=None))
        )
    actual = forward_asof_join(
        spark.createDataFrame(rows, "key int, at long, is_event boolean"),
        ["key"],
        TEN_MICROSECONDS,
    )
    assert_same_rows(actual, expected)


def test_gap_equal_to_limit_does_not_split_session(spark):
    events = spark.createDataFrame(
        [(1, ts) for ts in (-11, -1, 9, 9, 20, 21, 40)], "key int, at long"
    )
    actual = sessionize(
        aggregate_activity_slots(events, ["key"], TEN_MICROSECONDS),
        ["key"],
        TEN_MICROSECONDS,
    )
    assert_same_rows(actual, [(1, -11, 9, 4), (1, 20, 21, 2), (1, 40, 40, 1)])


@pytest.mark.parametrize("piece", [2, 4096])
def test_unserved_requests_agree_with_maximum_matching(spark, piece):
    rng, rows, expected = random.Random(3), [], []
    for key in range(150):
        offers, requests = (
            [
                rng.randint(-70, 70) * MICROS_PER_MINUTE
                for _ in range(rng.randint(min_count, 40))
            ]
            for min_count in (0, 1)
        )
        rows += [(key, ts, True) for ts in offers] + [
            (key, ts, False) for ts in requests
        ]
        candidates = [
            [
                i
                for i, offer in enumerate(offers)
                if 0 <= ts - offer <= 15 * MICROS_PER_MINUTE
            ]
            for ts in requests
        ]
        expected.append(
            (
                key,
                len(requests),
                len(requests) - brute_force.max_matching_size(candidates),
            )
        )
    rows = spark.createDataFrame(rows, "key int, at long, is_offer boolean")
    assert_same_rows(
        count_unserved_requests(rows, ["key"], timedelta(minutes=15), piece), expected
    )


def test_minimum_cab_shifts_match_minimum_path_cover(spark, data_dir):
    rides_by_day = defaultdict(list)
    statement = """SELECT DISTINCT pickup_date, pulocationid, dolocationid, pickup, dropoff, vendorid
                   FROM silver WHERE duration > 0 AND duration <= 21600"""
    for day, *ride, _ in sql_rows(statement, data_dir):
        rides_by_day[day].append(ride)
    expected = []
    for day, rides in rides_by_day.items():
        successors = [
            [
                i
                for i, ride in enumerate(rides)
                if ride[0] == zone and 0 <= (ride[2] - dropoff).total_seconds() <= 900
            ]
            for _, zone, _, dropoff in rides
        ]
        expected.append(
            (day, len(rides), len(rides) - brute_force.max_matching_size(successors))
        )
    assert_same_rows(minimum_cab_shifts(spark, data_dir), expected)


def test_near_match_clusters_agree_with_pairwise_comparison(spark):
    rng = random.Random(4)
    points = list(
        {
            (rng.randint(1, 12), rng.randint(-60, 60), rng.randint(-60, 60))
            for _ in range(900)
        }
    )
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if a[0] == b[0] and abs(a[1] - b[1]) <= 10 and abs(a[2] - b[2]) <= 10
    ]
    actual = cluster_near_matches(
        spark.createDataFrame(points, "key int, x long, y long"),
        ["key"],
        TEN_MICROSECONDS,
    ).collect()

    clusters = brute_force.group_members_by_label(
        (tuple(row[:3]), row.chain) for row in actual
    )
    assert {cluster for cluster in clusters if len(cluster) > 1} == {
        cluster
        for cluster in brute_force.connected_components(points, edges)
        if len(cluster) > 1
    }
