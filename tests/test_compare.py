"""Test that the shared comparison helper accepts matching results and rejects mismatches."""

import pytest

from tests.compare import assert_matches_sql

STATEMENT = "FROM (VALUES ('a', 0.3::DOUBLE), ('a', 0.3), (NULL, 'NaN')) AS given (label, amount)"
NAN = float("nan")


def test_ignores_row_order_and_floating_point_error(spark, empty):
    df = spark.createDataFrame(
        [(None, NAN), ("a", 0.1 + 0.2), ("a", 0.3)], "label string, amount double"
    )
    assert_matches_sql(df, STATEMENT, empty)


@pytest.mark.parametrize(
    "rows",
    [
        [("a", 0.3), (None, NAN)],
        [("a", 0.3), (None, NAN), (None, NAN)],
        [("a", 0.3), ("a", 0.31), (None, NAN)],
        [("a", 0.3), ("a ", 0.3), (None, NAN)],
        [("a", 0.3), ("a", 0.3), (None, None)],
    ],
)
def test_detects_duplicate_count_amount_whitespace_and_nan_mismatches(
    spark, empty, rows
):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spark.createDataFrame(rows, "label string, amount double"), STATEMENT, empty
        )
