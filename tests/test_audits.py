"""Test the landing and revision drift audits on small, hand-verifiable datasets."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.rows import NAN, delivery, frame, trip
from tripstrata.audits.drift import diff_marts
from tripstrata.audits.landing import (
    compute_daily_coverage,
    compute_month_completeness,
    diff_refetched_files,
)
from tripstrata.plans.silver import to_silver
from tripstrata.schema import DELIVERY_SCHEMA


def test_daily_coverage_flags_days_from_truncated_delivery(spark):
    deliveries = [
        delivery(1, "a", file_month="2024-02"),
        delivery(2, "b", status="truncated", file_month="2024-13"),
    ]
    rows = [
        trip(datetime(2024, 2, day), delivery_id=2 if day in (12, 13) else 1)
        for day in range(1, 30)
    ] * 8
    late_trip = trip(datetime(2024, 2, 13))
    days = compute_daily_coverage(
        frame(spark, [*rows, late_trip]), frame(spark, deliveries, DELIVERY_SCHEMA)
    ).collect()

    assert len(days) == 29
    assert_same_rows(
        [day for day in days if day.coverage != "ok"],
        [(date(2024, 2, 12), 0, 8.0, "missing"), (date(2024, 2, 13), 1, 8.0, "thin")],
    )


@pytest.mark.parametrize(
    "january_landed, verdict", [("ok", "thin"), ("failed", "unknown")]
)
def test_daily_coverage_flags_month_with_only_late_arriving_rows(
    spark, january_landed, verdict
):
    deliveries = [
        delivery(1, "january", status=january_landed, file_month="2024-01"),
        delivery(2, "february", status="failed", file_month="2024-02"),
        delivery(3, "stragglers", file_month="2024-02"),
    ]
    rows = [trip(datetime(2024, 1, day)) for day in range(1, 32)] * 8
    rows += [trip(datetime(2024, 2, day), delivery_id=3) for day in range(1, 30)]
    days = compute_daily_coverage(
        frame(spark, rows), frame(spark, deliveries, DELIVERY_SCHEMA)
    ).collect()
    assert [day.coverage for day in days if day.pickup_date.month == 2] == [
        verdict
    ] * 29


def test_month_is_complete_after_late_arriving_rows_land(spark):
    deliveries = [
        delivery(1, "a", day=1),
        delivery(2, "a", day=2),
        delivery(3, "stragglers", day=9),
    ]
    rows = [trip(delivery_id=delivery_id) for delivery_id in (1, 1, 1, 2, 3)] + [
        trip(None)
    ]
    assert_same_rows(
        compute_month_completeness(
            frame(spark, rows), frame(spark, deliveries, DELIVERY_SCHEMA)
        ),
        [
            ("2024-02", date(2024, 3, 1), 1, 3, 0.75),
            ("2024-02", date(2024, 3, 9), 9, 1, 1.0),
        ],
    )


def test_refetched_file_diff_counts_duplicate_rows(spark):
    valid = trip()
    invalid = trip(None, trip_distance=NAN)
    contents = {
        1: [valid, valid, invalid],
        2: [invalid, valid, valid],
        3: [valid, invalid, invalid, trip(vendorid=2)],
        4: [],
        5: [invalid],
    }
    rows = [
        row | {"delivery_id": delivery_id}
        for delivery_id, trips in contents.items()
        for row in trips
    ]
    deliveries = [
        *(delivery(delivery_id, "a") for delivery_id in (1, 2, 3, 4)),
        delivery(5, "a", status="truncated"),
    ]
    assert_same_rows(
        diff_refetched_files(
            frame(spark, rows), frame(spark, deliveries, DELIVERY_SCHEMA)
        ),
        [(2, "a", 1, 3, 0, 0), (3, "a", 1, 4, 2, 1), (4, "a", 1, 0, 0, 3)],
    )


def test_mart_diff_reports_only_changed_metrics(spark, zones):
    old, new = (
        [trip(), corrected]
        for corrected in (trip(), trip(tip_amount=4.0, dolocationid=3))
    )
    changes = diff_marts(
        to_silver(frame(spark, old), zones), to_silver(frame(spark, new), zones)
    )
    expected = [
        ("tip_by_payment", "Credit card", None, "avg_tip", 2.0, 3.0),
        ("tip_by_payment", "Credit card", None, "total_tip", 4.0, 6.0),
        ("location_frequency", "quay ", "dropoff", "count", 2.0, 1.0),
        ("location_frequency", None, "dropoff", "count", None, 1.0),
    ]
    assert_same_rows(changes.drop("pickup_month"), expected)
