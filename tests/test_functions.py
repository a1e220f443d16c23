"""Edge case tests for column expressions."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.rows import INF, NAN
from tripstrata.functions import clock, labels, money, text


@pytest.fixture
def check(spark):
    def assert_expression(expression, data_type: str, cases: list[tuple]) -> None:
        df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {data_type}"
        )
        assert [row[0] for row in df.select(expression).collect()] == [
            expected for _, expected in cases
        ]

    return assert_expression


def test_decode_returns_null_for_unmapped_and_null_codes(check):
    cases = [
        (1, "Standard rate"),
        (99, "Null/unknown"),
        (0, None),
        (7, None),
        (2**32 + 1, None),
        (None, None),
    ]
    check(labels.decode("value", labels.RATE_CODE_NAMES), "long", cases)


def test_distance_buckets_are_half_open_with_null_and_nan_in_last_bucket(check):
    values_by_bucket = {
        "<1 mile": [-2.0, -INF, 0.99],
        "1-3 miles": [1.0, 2.99],
        "3-6 miles": [3.0, 5.99],
        "6-10 miles": [6.0, 9.99],
        "10+ miles": [10.0, INF, NAN, None],
    }
    bucket = labels.bucketize(
        "value", labels.DISTANCE_BUCKETS, labels.LAST_DISTANCE_BUCKET
    )
    check(
        bucket,
        "double",
        [
            (miles, label)
            for label, values in values_by_bucket.items()
            for miles in values
        ],
    )


def test_to_cents_matches_decimal_half_up_rounding(check):
    thousandths = [base + step for base in (0, 999_990_000) for step in range(3000)]
    amounts = [
        sign * Decimal(number) / 1000 for sign in (1, -1) for number in thousandths
    ]
    cases = [
        (float(amount), int((amount * 100).quantize(1, ROUND_HALF_UP)))
        for amount in amounts
    ]
    check(
        money.to_cents("value"),
        "double",
        [*cases, (1e6, 10**8), (1e6 + 0.01, None), (NAN, None), (-INF, None)],
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_timestamp_ntz_arithmetic_ignores_session_time_zone(check, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    # Cover local times that do not exist in one of the time zones, and the Unix epoch boundary.
    times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1994, 12, 31, 23, 59),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    check(
        clock.month_of("value"),
        "timestamp_ntz",
        [(time, f"{time:%Y-%m}") for time in times],
    )
    check(
        clock.epoch_micros("value"),
        "timestamp_ntz",
        [(time, clock.timedelta_to_micros(time - clock.EPOCH)) for time in times],
    )
    check(
        clock.from_epoch_micros(clock.epoch_micros("value")),
        "timestamp_ntz",
        [(time, time) for time in times],
    )


def test_whole_seconds_floors_positive_and_negative_intervals(check):
    cases = [
        (timedelta(seconds=seconds), floor)
        for seconds, floor in [(1.9, 1), (0, 0), (-1e-6, -1), (-2, -2)]
    ]
    check(
        clock.interval_to_whole_seconds(col("value")), "interval day to second", cases
    )


def test_csv_lines_are_parsed_strictly(check):
    cases = [
        ('1,"a,b","say ""hi""", pad ', ["1", "a,b", 'say "hi"', " pad "]),
        (',"",', ["", "", ""]),
        ('"""",back\\,灯台\t', ['"', "back\\", "灯台\t"]),
        ('"' + '""' * 100_000 + '"', ['"' * 100_000]),
        ("," * 50_000, [""] * 50_001),
        *(
            (malformed, None)
            for malformed in (
                '1,"open',
                '1,mid"dle',
                '"a"b',
                '"a" ,b',
                "a\nb",
                "a\n",
                None,
            )
        ),
    ]
    check(text.parse_csv_fields("value"), "string", cases)


def test_only_exact_null_tokens_become_null(check):
    unchanged = [(value, value) for value in (" N/A", "Null", "NONE", " ")]
    check(
        text.null_if_token("value"),
        "string",
        [*((token, None) for token in text.NULL_TOKENS), *unchanged],
    )
