"""Broadcast helpers for inputs of checked or bounded size. No other module adds broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

# Spark's default broadcast threshold. Hints under this limit still apply when auto-broadcast is disabled.
BROADCAST_LIMIT_BYTES = 10 * 2**20


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the file-based size estimate of `rows` is within the limit, or False if it is unknown."""
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= BROADCAST_LIMIT_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is within the limit. Otherwise the join shuffles and AQE handles skew."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], max_hot_groups: int = 4096
) -> DataFrame:
    """Join each row to its group's columns, broadcasting hot keys to handle skew.

    `groups` has one row per key, with the group size in a `rows` column that is dropped from the output.
    A group is hot if it has multiple rows and more than 1 / `max_hot_groups` of the total. There are always
    fewer than `max_hot_groups` of these, so they are broadcast and their rows avoid a shuffle. The remaining
    rows are shuffled, and no key sends more than that fraction to a task.

    As in any inner join, rows with a null key or no matching group are dropped. Both inputs are scanned more
    than once, so they should be materialized.
    """
    total_rows = groups.agg(F.sum("rows")).first()[0] or 0
    is_hot = col("rows") > max(1, total_rows // max_hot_groups)
    hot_groups = broadcast(groups.filter(is_hot).drop("rows"))
    other_groups = groups.filter(~is_hot).drop("rows")
    keys = list(keys)
    return rows.join(hot_groups, keys).union(
        rows.join(hot_groups, keys, "left_anti").join(other_groups, keys)
    )
