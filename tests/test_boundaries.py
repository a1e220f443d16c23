"""Boundary tests for each report and audit, using small inputs and hand-calculated expected results.

The trips are synthetic. By default, a trip runs from zone 1 (Quay, North) to zone 2 at noon on Saturday,
10 February 2024, lasts ten minutes, covers two miles, and has a fare of 10 and a tip of 2.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.rows import INF, NAN, NOON, ZONES, delivery, trip, write_tables, zone
from tripstrata.audits import queries as audits
from tripstrata.reports import queries as reports

FEB = "2024-02"
DAY = date(2024, 2, 10)
MIDNIGHT = datetime(2024, 2, 11)
JANUARY = datetime(2024, 1, 31, 23, 59, 59, 999_999)
SIX_HOURS = 21_600
TICK = 1e-6


def after(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


@pytest.fixture
def on(spark, tmp_path):
    return lambda query, trips, **tables: query(
        spark, write_tables(tmp_path, trips=trips, zones=ZONES, **tables)
    )


def test_airport_summary_counts_both_airports_and_only_valid_fees(on):
    fees = [(1.75, 10.0), (0.0, 20.0), (INF, None)]
    trips = [
        trip(pulocationid=4, dolocationid=-5, airport_fee=fee, fare_amount=fare)
        for fee, fare in fees
    ]
    expected = [
        (FEB, 4, "pickup", "South", 3, 1, 1.75, 15.0),
        (FEB, -5, "dropoff", "South", 3, 1, 1.75, 15.0),
    ]
    assert_same_rows(on(reports.airport_trip_summary, [*trips, trip()]), expected)


def test_heavy_routes_include_route_at_frequency_threshold(on):
    trips = [trip()] * 1995 + [trip(dolocationid=3)] * 4 + [trip(dolocationid=4)]
    assert_same_rows(
        on(reports.approx_heavy_routes, trips),
        [(FEB, 1, 2, 2000, 1995), (FEB, 1, 3, 2000, 4)],
    )


def test_flow_matrix_matches_reverse_flow_for_null_borough(on):
    trips = [trip(dolocationid=3)] * 3 + [
        trip(pulocationid=3),
        trip(dolocationid=4, total_amount=None),
    ]
    expected = [
        (FEB, "North", None, 3, 36.0, 0.75, 1),
        (FEB, None, "North", 1, 12.0, 1.0, 3),
        (FEB, "North", "South", 1, None, 0.25, 0),
    ]
    assert_same_rows(on(reports.borough_flow_matrix, trips), expected)


def test_speed_is_total_miles_over_total_hours_for_valid_trips(on):
    valid = [
        trip(seconds=SIX_HOURS, trip_distance=100.0),
        trip(seconds=7200, trip_distance=92.0),
        trip(MIDNIGHT),
    ]
    invalid = [
        trip(seconds=SIX_HOURS + TICK),
        trip(seconds=0),
        trip(trip_distance=100.01),
        trip(trip_distance=0.0),
    ]
    expected = [("North", 6, 12, 2, 24.0, 1.0), ("North", 7, 0, 1, 12.0, 2.0)]
    assert_same_rows(on(reports.borough_speed_by_hour, valid + invalid), expected)


def test_wait_time_is_strictly_positive_and_at_most_one_hour(on):
    dropoffs = [trip(), trip(seconds=600 - TICK), trip(seconds=4200)]
    pickup = trip(after(4200), None, pulocationid=2)
    expected = [(2, 12, 2, 1, 3600.0), (2, 13, 1, 0, None)]
    assert_same_rows(on(reports.dropoff_to_next_pickup, [*dropoffs, pickup]), expected)


def test_as_of_zone_lookup_treats_valid_from_as_inclusive(on):
    names = [(1, "Overruled"), (1, "New"), (7, "Built")]
    updates = [
        zone(key, name, update_id=update_id, valid_from=NOON)
        for update_id, (key, name) in enumerate(names)
    ]
    trips = [
        trip(dolocationid=7),
        trip(after(-TICK)),
        trip(after(-TICK), dolocationid=7),
    ]
    endpoints = [
        ("New", "pickup"),
        ("Built", "dropoff"),
        ("Quay", "pickup"),
        ("quay ", "dropoff"),
    ]
    counts_df = on(reports.location_frequency_as_of, trips, zone_updates=updates)
    assert_same_rows(counts_df, [(FEB, *endpoint, 1) for endpoint in endpoints])


def test_cube_distinguishes_null_values_from_subtotals(on):
    cube = on(
        reports.payment_rate_distance_cube,
        [trip(trip_distance=1.0), trip(payment_type=None, dolocationid=3)],
    )
    expected = [
        (FEB, 2, 1, None, "1-3 miles", 1, 1, 12.0),
        (FEB, 2, None, None, "1-3 miles", 1, 1, 12.0),
        (FEB, 6, None, None, "1-3 miles", 2, 2, 24.0),
    ]
    assert_same_rows(cube.filter("rolled_up IN (2, 6)"), expected)


def test_peak_concurrency_spans_midnight_and_excludes_dropoff_time(on):
    trips = [
        trip(),
        trip(after(600)),
        trip(after(-60, MIDNIGHT)),
        trip(MIDNIGHT),
        trip(seconds=0),
    ]
    assert_same_rows(
        on(reports.peak_concurrent_trips, trips),
        [(DAY, 3, 1, NOON), (MIDNIGHT.date(), 1, 2, MIDNIGHT)],
    )


def test_half_cents_round_away_from_zero_before_aggregation(on):
    trips = [
        trip(extra=value)
        for value in (0.125, -0.125, 0.004, 1e6, 1e6 + 0.25, NAN, None)
    ]
    extras_df = on(reports.revenue_by_component, trips).filter("component = 'extra'")
    assert_same_rows(extras_df, [(FEB, 1, "extra", 2, 3, 100_000_013, 13, 100_000_000)])


def test_rollup_level_distinguishes_null_locations_from_subtotals(on):
    rollup_df = on(
        reports.revenue_rollup_by_place,
        [trip(None, pulocationid=3, tip_amount=None)] * 2,
    )
    levels = ("zone", "borough", "month", "all")
    assert_same_rows(
        rollup_df, [(level, None, None, None, 2, 24.0, None) for level in levels]
    )


def test_percentiles_interpolate_between_valid_durations(on):
    trips = [
        trip(seconds=seconds) for seconds in (0, 100, 600, SIX_HOURS, SIX_HOURS + TICK)
    ]
    assert_same_rows(
        on(reports.route_duration_percentiles, trips),
        [(1, 2, 3, 600.0, 17_400.0, 21_180.0)],
    )


def test_shareable_trips_match_within_five_minutes_across_midnight(on):
    trips = [
        trip(after(seconds, MIDNIGHT)) for seconds in (-300, 0, 0, 300, 600 + TICK)
    ]
    assert_same_rows(
        on(reports.shareable_trips, trips),
        [(1, DAY, 1, 1, 1, 1), (1, MIDNIGHT.date(), 3, 2, 3, 2)],
    )


def test_tip_rate_bin_includes_lower_bound(on):
    trips = [
        trip(fare_amount=14.5, tip_amount=tip) for tip in (2.89, 2.9, 2.9, 99.0, -0.01)
    ] + [trip(payment_type=2)]
    expected = [
        (FEB, "North", 15, 1, 0.25),
        (FEB, "North", 20, 2, 0.75),
        (FEB, "North", 50, 1, 1.0),
    ]
    assert_same_rows(on(reports.tip_rate_histogram, trips), expected)


def test_top_routes_break_ties_by_zone_id_and_limit_to_ten(on):
    routes = [(start, end) for start in (1, 2) for end in (-5, 1, 2, 3, 4, 6)]
    top_df = on(
        reports.top_routes_by_month,
        [trip(pulocationid=pu, dolocationid=do) for pu, do in [*routes, (2, 6)]],
    )
    expected = [(rank, *route) for rank, route in enumerate([(2, 6), *routes[:9]], 1)]
    assert_same_rows(
        top_df.select("route_rank", "pulocationid", "dolocationid"), expected
    )


def test_equal_amounts_can_span_deciles(on):
    deciles = on(
        reports.trip_revenue_deciles,
        [trip(total_amount=total) for total in (5.0, 5.0, 10.0, 0.0, INF)],
    )
    totals = {4: 5.0, 7: 5.0, 10: 10.0}
    assert_same_rows(
        deciles,
        [
            (FEB, decile, 1, total, total, total, total / 20)
            for decile, total in totals.items()
        ],
    )


def test_rolling_window_covers_seven_calendar_days_and_month_to_date_resets(on):
    trips = [
        trip(JANUARY),
        trip(datetime(2024, 2, 6)),
        trip(datetime(2024, 2, 7), total_amount=-12.0),
    ]
    expected = [
        (1, date(2024, 1, 31), 1, 12.0, 1, 12.0, 12.0),
        (1, date(2024, 2, 6), 1, 12.0, 2, 24.0, 12.0),
        (1, date(2024, 2, 7), 1, 0.0, 2, 12.0, 12.0),
    ]
    assert_same_rows(on(reports.zone_daily_revenue_rolling, trips), expected)


def test_growth_uses_previous_calendar_month_and_ties_share_rank(on):
    trips = [
        trip(datetime(2023, 12, 1), pulocationid=2),
        trip(JANUARY),
        *[trip(), trip(pulocationid=2)] * 2,
    ]
    expected = [
        ("2023-12", 2, 1, 1, 0, None, None),
        ("2024-01", 1, 1, 1, 0, None, None),
        (FEB, 1, 2, 1, 1, 1, 1.0),
        (FEB, 2, 2, 1, 0, None, None),
    ]
    assert_same_rows(on(reports.zone_month_over_month, trips), expected)


def test_net_flow_wraps_around_week_boundary(on):
    flow = on(
        reports.zone_net_flow_by_hour,
        [trip(datetime(2024, 2, 11, 23, 55), dolocationid=1)],
    ).collect()
    assert (
        len(flow) == 168 * len(ZONES) and sum(row.running_inflow for row in flow) == 167
    )
    assert_same_rows(
        [row for row in flow if row.net_inflow],
        [(1, 1, 0, 0, 1, 1, 1), (1, 7, 23, 1, 0, -1, 0)],
    )


def test_payment_shares_group_null_and_unknown_codes(on):
    shares_df = on(
        reports.zone_payment_shares,
        [trip(payment_type=code) for code in (6, 0, 7, None)],
    )
    assert_same_rows(
        shares_df, [(FEB, 1, "Quay", 4, 0.0, 0.0, 0.0, 0.0, 0.0, 0.25, 0.75)]
    )


def test_profile_distinct_count_merges_signed_zeros_and_excludes_nan(on):
    values = [(0.0, ""), (-0.0, "N"), (NAN, "N "), (None, None), (2.0, "N")]
    trips = [
        trip(datetime(1970, 1, 2), trip_distance=miles, store_and_fwd_flag=flag)
        for miles, flag in values
    ]
    profile = {
        row[0]: row[1:] for row in on(audits.bronze_column_profile, trips).collect()
    }
    assert profile["trip_distance"] == (5, 1, 1, 2, 0.0, 2.0)
    assert profile["store_and_fwd_flag"] == (5, 1, 0, 3, None, None)
    assert profile["tpep_pickup_datetime"] == (5, 0, 0, 1, 86_400.0, 86_400.0)


def test_fare_reconciliation_rounds_each_charge_individually(on):
    trips = [
        trip(extra=None),
        trip(extra=0.125, mta_tax=0.125, total_amount=12.25),
        trip(total_amount=12.05),
    ]
    unchecked = [trip(total_amount=None), trip(extra=NAN)]
    assert_same_rows(
        on(audits.fare_total_reconciliation, trips + unchecked),
        [(FEB, 1, 5, 3, 1, 1, 4)],
    )


def test_distinguishes_duplicates_within_and_across_files(on):
    trips = [trip(delivery_id=delivery_id) for delivery_id in (1, 1, 1, 2, 2)] + [
        trip(total_amount=-12.0)
    ]
    assert_same_rows(
        on(audits.duplicate_overcount_audit, trips), [(FEB, 1, 6, 2, 3, 1, 48.0)]
    )


def test_file_month_audit_uses_microsecond_precision(on):
    trips = [
        trip(JANUARY),
        trip(after(TICK, JANUARY)),
        trip(datetime(2024, 3, 1)),
        trip(None),
        trip(delivery_id=9),
    ]
    placements = {
        "2024-01": "earlier",
        FEB: "same",
        "2024-03": "later",
        None: "unknown",
    }
    expected = [
        (1, month, FEB, placement, 1, 0.25) for month, placement in placements.items()
    ]
    audit_df = on(
        audits.file_month_audit,
        trips,
        deliveries=[delivery(1, "a", file_month=FEB), delivery(2, "b")],
    )
    assert_same_rows(audit_df, [*expected, (9, FEB, None, "unknown", 1, 1.0)])


def test_gold_reconciliation_treats_publish_time_as_exclusive(on):
    deliveries = [delivery(1, "a", day=4), delivery(2, "b", day=5)]
    trips = [
        trip(),
        trip(delivery_id=2),
        trip(payment_type=2),
        trip(delivery_id=9, payment_type=None),
    ]
    expected = [
        (FEB, "Credit card", 1, 2, 12.0, 24.0, "stale"),
        (FEB, "Cash", 1, 1, 12.0, 12.0, "match"),
        (FEB, None, 0, 1, None, 12.0, "missing"),
    ]
    assert_same_rows(
        on(audits.gold_reconciliation, trips, deliveries=deliveries), expected
    )


def test_drift_treats_null_as_category_and_requires_previous_month(on):
    trips = [
        trip(JANUARY),
        trip(JANUARY, vendorid=2),
        trip(),
        *[trip(vendorid=None)] * 3,
        trip(datetime(2024, 4, 1)),
    ]
    drift_df = on(audits.monthly_mix_drift, trips).filter(
        "feature IN ('vendorid', 'ratecodeid')"
    )
    assert_same_rows(
        drift_df, [("vendorid", FEB, 0.75, 1, 1), ("ratecodeid", FEB, 0.0, 0, 0)]
    )


def test_reversal_cancels_one_charge_unless_trip_key_has_null(on):
    trips = [
        trip(total_amount=total)
        for total in (12.0, 12.0, 12.0, -12.0, -12.0, -11.99, 0.0, INF, -INF)
    ]
    trips += [trip(vendorid=None), trip(vendorid=None, total_amount=-12.0)]
    assert_same_rows(
        on(audits.net_reversed_trips, trips),
        [(FEB, 1, 9, 2, 24.0, 1, 4), (FEB, None, 2, 0, 0.0, 1, 1)],
    )


def test_orphan_zone_audit_counts_pickup_and_dropoff_separately(on):
    trips = [
        trip(pulocationid=9, dolocationid=None),
        trip(JANUARY, pulocationid=9, passenger_count=None),
        trip(),
    ]
    expected = [
        ("pickup", 9, 2, 1, 12.0, JANUARY, NOON),
        ("dropoff", None, 1, 1, 12.0, NOON, NOON),
    ]
    assert_same_rows(on(audits.orphan_zone_audit, trips), expected)


def test_resent_records_are_grouped_when_gap_is_at_most_ten_seconds(on):
    trips = [trip(after(seconds)) for seconds in (0, 0, 10, 20, 30 + TICK)] + [
        trip(seconds=700)
    ]
    assert_same_rows(
        on(audits.resent_trip_groups, trips),
        [(1, 1, 2, 12.0, NOON, after(600), after(20), 3, 4)],
    )


def test_fare_outliers_exclude_boundary_values_and_small_samples(on):
    trips = [
        trip(fare_amount=fare)
        for fare in (6.99, 10.0, 10.0, 11.0, 11.0, 11.0, 14.0, 14.01)
    ]
    trips += [trip(dolocationid=3, fare_amount=fare) for fare in [10.0] * 6 + [500.0]]
    expected = [
        (1, NOON, 1, 2, 699, 1000, 1100, "low"),
        (1, NOON, 1, 2, 1401, 1000, 1100, "high"),
    ]
    assert_same_rows(on(audits.route_fare_outliers, trips), expected)


def test_row_volume_audit_counts_rows_after_each_silver_filter(on):
    invalid = [
        trip(passenger_count=None),
        trip(pulocationid=None),
        trip(dolocationid=9),
    ]
    valid = [trip(passenger_count=0, dolocationid=3), trip(pulocationid=3)]
    assert_same_rows(on(audits.row_volume_audit, invalid + valid), [(5, 4, 3, 2, 1)])


def test_boundary_values_do_not_violate_rules(on):
    valid = trip(
        seconds=SIX_HOURS, trip_distance=100.0, passenger_count=6, total_amount=0.0
    )
    invalid = trip(
        seconds=SIX_HOURS + TICK,
        trip_distance=100.01,
        passenger_count=7,
        total_amount=-0.01,
    )
    trips = [
        valid,
        invalid,
        trip(seconds=0, store_and_fwd_flag="n", trip_distance=NAN),
        trip(seconds=None),
    ]
    rules = "missing_time non_positive_duration long_duration bad_passenger_count bad_total bad_flag".split()
    expected = [
        (1, "bad_distance", 4, 2, 0.5),
        *((1, rule, 4, 1, 0.25) for rule in rules),
    ]
    assert_same_rows(on(audits.trip_rule_violations, trips), expected)


def test_code_99_is_mapped_only_as_rate_code(on):
    trips = [
        trip(payment_type=99, ratecodeid=99),
        trip(payment_type=None, ratecodeid=7),
        trip(payment_type=6),
    ]
    codes = [("payment_type", 99), ("payment_type", None), ("ratecodeid", 7)]
    assert_same_rows(
        on(audits.unmapped_code_audit, trips),
        [(FEB, 1, *code, 1, 12.0) for code in codes],
    )


def test_reporting_gap_must_exceed_one_hour(on):
    trips = [
        trip(),
        trip(after(3600)),
        trip(after(7200.5)),
        trip(after(5000), vendorid=2),
    ]
    assert_same_rows(
        on(audits.vendor_reporting_gaps, trips), [(1, after(3600), after(7200.5), 3600)]
    )


def test_demand_anomalies_include_zero_trip_days_and_exclude_threshold_score(on):
    mondays = [trip(datetime(2024, 1, day)) for day in (1, 8, 15, 22)] * 10
    anomalies_df = on(
        audits.zone_demand_anomalies,
        mondays + [trip(pulocationid=2)] * 3 + [trip(pulocationid=3)] * 4,
    )
    assert_same_rows(
        anomalies_df,
        [(1, date(2024, 1, 29), 0, 10.0, -10 / math.sqrt(11)), (3, DAY, 4, 0.0, 4.0)],
    )
