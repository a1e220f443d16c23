"""Grouping and joining by key. All reductions use partial aggregation before the shuffle."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    max_by,
    min_by,
    struct,
)

from tripstrata.functions import ColumnOrName, as_column
from tripstrata.functions.clock import month_of, month_start
from tripstrata.schema import MONTH, PICKUP_TIME

# Sanity limit, well above the partition count of any table partitioned by month or day.
MAX_PARTITIONS = 100_000


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def row_count() -> Column:
    return count(lit(1))


def aggregate_by_month(
    trips: DataFrame, keys: Sequence[ColumnOrName], *measures: Column
) -> DataFrame:
    """Aggregate by `pickup_month` and `keys`. The month is formatted once per group, not per trip."""
    grouped = trips.groupBy(month_start(PICKUP_TIME).alias(MONTH), *keys).agg(*measures)
    return grouped.withColumn(MONTH, month_of(MONTH))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row when sorted by `order`."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row when sorted by `order`."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    selected_row = agg_func(
        struct(*(rows[f"`{name}`"] for name in rows.columns)), struct(*order)
    )
    return rows.groupBy(*keys).agg(selected_row.alias("chosen")).select("chosen.*")


def compare_key_counts(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct key with its row counts, `old_copies` and `new_copies`. Key matching is null-safe.

    Uses one aggregation over the union instead of a join, so duplicates are combined before the shuffle.
    """
    tagged = old.select(*keys, lit(False).alias("is_new")).union(
        new.select(*keys, lit(True))
    )
    is_new = col("is_new")
    return tagged.groupBy(*keys).agg(
        count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner and left joins."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def collect_partition_values(rows: DataFrame, partition_col: ColumnOrName) -> list:
    """Collect the distinct values of a partition column, such as month or day."""
    return [
        value for (value,) in collect_partitions(rows.select(partition_col).distinct())
    ]


def collect_partitions(partitions: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per table partition. Raises ValueError if it exceeds `MAX_PARTITIONS`."""
    collected = partitions.head(MAX_PARTITIONS + 1)
    if len(collected) > MAX_PARTITIONS:
        raise ValueError(f"the rows fall in more than {MAX_PARTITIONS} partitions")
    return collected


def null_safe_isin(column: ColumnOrName, values: Collection) -> Column:
    """Like `isin`, but None in `values` matches nulls. Supports partition pruning."""
    column = as_column(column)
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def rollup_levels(
    groups: DataFrame, levels: Mapping[str, str], count_col: str, *measures: Column
) -> DataFrame:
    """Roll up pre-aggregated `groups` along `levels`, which maps level names to keys from coarse to fine.

    `level` distinguishes subtotals from actual null keys. The grand total, level 'all', is returned even
    for empty input. `count_col` is the column that holds each group's row count.
    """
    keys = list(levels.values())
    level = get(lit([*reversed(levels), "all"]), bit_count(grouping_id()))
    zero_count_row = groups.sparkSession.range(1, numPartitions=1).toDF(count_col)
    rolled_up = (
        groups.unionByName(zero_count_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(F.sum(count_col).alias(count_col), *measures, level.alias("level"))
    )
    return rolled_up.select("level", *rolled_up.columns[:-1]).filter(
        (col(count_col) > 0) | (col("level") == "all")
    )
