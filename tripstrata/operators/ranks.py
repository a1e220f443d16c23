"""Exact ranks and order statistics for groups of any size.

Spark's `percentile` buffers a group's values in a single task, and a window sorts them in one. This
module first aggregates equal values into counts, then splits each group into value ranges (bands)
that are sorted independently. The group-level window processes only one total per band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, lit, log2, when

from tripstrata.functions import ColumnOrName
from tripstrata.operators.keyed import row_count


def with_rank_ranges(
    counts: DataFrame, keys: Sequence[str], value_col: str, band: Column
) -> DataFrame:
    """Add `first_rank`, `last_rank` and `group_rows` to a histogram.

    `counts` has one row per key and non-null `value_col`, with its frequency in `rows`. Each value spans
    the 1-based ranks `first_rank` to `last_rank`. Rows are ranked by `band`, then by `value_col`.
    """
    banded = counts.withColumn("band", band)
    group_window = Window.partitionBy(*keys)
    # A null-valued sentinel row sorts first in each band and holds the row count of all preceding bands.
    band_offsets = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("rows").alias("band_rows"))
        .select(
            *keys,
            "band",
            (
                F.sum("band_rows").over(group_window.orderBy("band")) - col("band_rows")
            ).alias("rows"),
            F.sum("band_rows").over(group_window).alias("group_rows"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        banded.unionByName(band_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "last_rank": F.sum("rows").over(running_window),
                "group_rows": F.max("group_rows").over(running_window),
            }
        )
        .filter(col(value_col).isNotNull())
        .withColumn("first_rank", col("last_rank") - col("rows") + 1)
        .drop("band")
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, band: Column
) -> DataFrame:
    """Return each group's distinct values, ranked by `with_rank_ranges`. `value_col` must not contain nulls."""
    return with_rank_ranges(
        df.groupBy(*keys, value_col).agg(row_count().alias("rows")),
        keys,
        value_col,
        band,
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate `with_rank_ranges` output to the value at `rank`, which may reference `group_rows`."""
    return F.min(when(col("last_rank") >= rank, col(value_col)))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers using exact arithmetic, rounding up."""
    return floor_div(numerator + denominator - 1, denominator)


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers using exact arithmetic, rounding down."""
    return call_function("div", numerator, lit(denominator))


def log_band(value_col: ColumnOrName, per_doubling: int) -> Column:
    """Assign log-scale bands to positive values of unknown range, with `per_doubling` bands between x and 2x."""
    return floor(log2(value_col) * per_doubling)
