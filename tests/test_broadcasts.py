"""Test that skew joins match a regular join and keep hot keys out of the shuffle."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows
from tripstrata.operators.broadcasts import join_skewed_groups
from tripstrata.operators.keyed import row_count


def aggregate_by_keys(df, keys):
    return df.groupBy(*keys).agg(
        F.min("id").alias("first_id"), row_count().alias("rows")
    )


@pytest.mark.parametrize(
    "n_rows, max_hot_groups", [(0, 10), (300, 1), (300, 10), (300, 4096)]
)
def test_skew_join_matches_regular_join_for_any_hot_group_limit(
    spark, n_rows, max_hot_groups
):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN NULL ELSE id div 4 END AS key"
    df = spark.range(n_rows).selectExpr("id", key_expr, "id % 2 AS side")
    keys = ["key", "side"]
    groups_df = aggregate_by_keys(df, keys)
    assert_same_rows(
        join_skewed_groups(df, groups_df, keys, max_hot_groups),
        df.join(groups_df.drop("rows"), keys),
    )


def test_hot_key_is_distributed_across_partitions_without_aqe(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = join_skewed_groups(df, aggregate_by_keys(df, ["key"]), ["key"])
    rows_per_partition = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 24_000 and max(rows_per_partition) < 24_000 / 8
