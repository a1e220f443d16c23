"""Test per-key aggregations and exact ranks against plain Python reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor

from tests.compare import assert_same_rows
from tests.rows import frame, trip
from tripstrata.operators.keyed import (
    compare_key_counts,
    collect_partition_values,
    first_per_key,
    null_safe_isin,
    last_per_key,
)
from tripstrata.operators.ranks import rank_distinct_values
from tripstrata.plans.revisions import deduplicate_records


@pytest.mark.parametrize(
    "ids", [[None, -(2**63), -65, -1, 0, 1, 63, 64, 2**63 - 1], range(0, 9000, 64)]
)
def test_deduplication_counts_distinct_deliveries_exactly(spark, ids):
    rng = random.Random(1)
    pairs = [(rng.randint(1, 30), rng.choice(ids)) for _ in range(300)] + [(99, None)]
    expected = {
        key: len({v for k, v in pairs if k == key} - {None}) for key, _ in pairs
    }
    deduplicated_df = deduplicate_records(
        frame(spark, [trip(vendorid=k, delivery_id=v) for k, v in pairs])
    )
    assert (
        dict(deduplicated_df.select("vendorid", "delivery_count").collect()) == expected
    )


def test_first_and_last_per_key_return_whole_row_including_nulls(spark):
    values = [(1, 2, "b"), (1, 1, None), (1, 3, "c"), (None, None, "d")]
    df = spark.createDataFrame(values, "key int, n int, value string")
    assert_same_rows(
        first_per_key(df, ["key"], ["n"]), [(1, 1, None), (None, None, "d")]
    )
    assert_same_rows(last_per_key(df, ["key"], ["n"]), [(1, 3, "c"), (None, None, "d")])


def test_compare_key_counts_matches_null_nan_and_signed_zero_keys(spark):
    def create_df(*values):
        return spark.createDataFrame([(value,) for value in values], "value double")

    nan = float("nan")
    counts_df = compare_key_counts(
        create_df(None, nan, nan, 0.0, 1.0), create_df(None, nan, -0.0, 2.0), ["value"]
    )
    assert_same_rows(
        counts_df, [(None, 1, 1), (nan, 2, 1), (0.0, 1, 1), (1.0, 1, 0), (2.0, 0, 1)]
    )


def test_collect_partition_values_includes_null_and_enforces_limit(spark, monkeypatch):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "month string")
    partition_values = collect_partition_values(
        df.filter("month IS DISTINCT FROM 'b'"), "month"
    )
    assert_same_rows(
        df.filter(null_safe_isin("month", partition_values)), [("a",), ("a",), (None,)]
    )

    monkeypatch.setattr("tripstrata.operators.keyed.MAX_PARTITIONS", 2)
    with pytest.raises(ValueError, match="more than 2 partitions"):
        collect_partition_values(df, "month")


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_ranks_are_independent_of_bucket_width(spark, band_width):
    rng = random.Random(2)
    pairs = [
        (rng.choice([1, 2, None]), rng.choice([5, rng.randint(-40, 40)]))
        for _ in range(400)
    ]
    expected = []
    for (key, value), count in Counter(pairs).items():
        group = sorted(v for k, v in pairs if k == key)
        expected.append(
            (key, value, group.index(value) + 1, group.index(value) + count, len(group))
        )

    count = spark.createDataFrame(pairs, "key int, value int")
    ranked_df = rank_distinct_values(
        count, ["key"], "value", floor(col("value") / band_width)
    )
    assert_same_rows(
        ranked_df.select("key", "value", "first_rank", "last_rank", "group_rows"),
        expected,
    )
