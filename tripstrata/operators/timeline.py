"""Time-based range and as-of operators that avoid row-to-row joins.

Timestamps are epoch microseconds. Rows with the same timestamp are pre-aggregated before the shuffle,
and each key is partitioned into time slices that include the data they need from neighbouring slices.
This mitigates skew: a hot key with a third of the rows is spread over as many tasks as it has slices.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    posexplode,
    sequence,
    when,
)

from tripstrata.functions.clock import timedelta_to_micros, time_bucket_start
from tripstrata.operators.keyed import row_count

SLICE_WIDTH = timedelta(hours=1)


def count_overlapping_intervals(
    df: DataFrame, keys: Sequence[str], width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Count overlapping half-open intervals [`start`, `end`). Each `end` must be after its `start`.

    Returns one row per key and distinct start time `at`, with the number of intervals that start
    at that time (`opened`) and the number that contain it (`covering`).
    """
    # Sweep line: an interval adds +1 at its start and at each later slice boundary, and -1 at its end.
    end_pos, start_pos = 0, 1
    timestamps = array_prepend(
        sequence(
            time_bucket_start("start", width), "end", lit(timedelta_to_micros(width))
        ),
        col("end"),
    )
    position = col("position")
    slice_window = Window.partitionBy(*keys, time_bucket_start("at", width)).orderBy(
        "at"
    )
    return (
        df.select(*keys, "start", posexplode(timestamps).alias("position", "at"))
        .groupBy(*keys, greatest("start", "at").alias("at"))
        .agg(
            count_if(position == start_pos).alias("opened"),
            F.sum(when(position == end_pos, -1).otherwise(1)).alias("change"),
        )
        .select(
            *keys,
            "at",
            "opened",
            F.sum("change").over(_cumulative_window(0, slice_window)).alias("covering"),
        )
        .filter(col("opened") > 0)
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Add each row's time `slice` and `nearby`, the sum of `value_col` over [at - before, at + after].

    `df` must have one row per key and timestamp `at`. The sum is the difference of two cumulative sums,
    because a sliding window frame would be re-aggregated for every row.
    """
    width = max(SLICE_WIDTH, 2 * (before + after))
    at = col("at")
    first_slice = time_bucket_start(at - timedelta_to_micros(after), width)
    last_slice = time_bucket_start(at + timedelta_to_micros(before), width)
    slice_window = Window.partitionBy(*keys, "slice").orderBy("at")

    def cumulative_sum(offset: int) -> Column:
        return coalesce(
            F.sum(value_col).over(
                slice_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    return (
        df.withColumn(
            "slice",
            explode(sequence(first_slice, last_slice, lit(timedelta_to_micros(width)))),
        )
        .withColumn(
            "nearby",
            cumulative_sum(timedelta_to_micros(after))
            - cumulative_sum(-timedelta_to_micros(before) - 1),
        )
        .filter(col("slice") == time_bucket_start(at, width))
    )


def forward_asof_join(
    df: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Forward as-of join probe rows to event rows, both given in `df` with a timestamp `at` and an `is_event` flag.

    Returns one row per key and probe timestamp, with the number of `probes` and the `wait`
    until the key's next strictly later event. `wait` is null if it would exceed `tolerance`.
    """
    # Replicate each event to the end of the previous slice, where only the earliest replica is kept.
    is_replica = explode(
        when(col("is_event"), lit([False, True])).otherwise(lit([False]))
    )
    slice_start = time_bucket_start("at", tolerance)
    aggregated_df = (
        df.select(
            *keys,
            "at",
            when(col("is_event"), col("at")).alias("event"),
            is_replica.alias("back"),
        )
        .groupBy(
            *keys,
            when(col("back"), slice_start - timedelta_to_micros(tolerance))
            .otherwise(slice_start)
            .alias("slice"),
            when(col("back"), slice_start).otherwise(col("at")).alias("at"),
        )
        .agg(count_if(isnull("event")).alias("probes"), F.min("event").alias("event"))
    )
    wait = F.min("event").over(
        _cumulative_window(-1, Window.partitionBy(*keys, "slice").orderBy(desc("at")))
    ) - col("at")
    return (
        aggregated_df.withColumn("wait", wait)
        .filter(col("probes") > 0)
        .select(
            *keys,
            "at",
            "probes",
            when(col("wait") <= timedelta_to_micros(tolerance), col("wait")).alias(
                "wait"
            ),
        )
    )


def aggregate_activity_slots(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Aggregate timestamps `at` into `first`, `last` and `rows` per key and time slot of length `max_gap`.

    A gap longer than `max_gap` cannot fall within a slot, so all such gaps are preserved. The result
    has at most one row per key and slot, regardless of input size.
    """
    if max_gap <= timedelta(0):
        raise ValueError("the pause must be positive")
    return df.groupBy(*keys, time_bucket_start("at", max_gap).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), row_count().alias("rows")
    )


def with_gap_start(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add `pause_start`: the latest `last` of the preceding intervals, if more than `max_gap` before `first`."""
    previous_end = F.max("last").over(
        _cumulative_window(-1, Window.partitionBy(*keys).orderBy("first"))
    )
    return intervals.withColumn(
        "pause_start",
        when(col("first") - previous_end > timedelta_to_micros(max_gap), previous_end),
    )


def sessionize(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge intervals into sessions (`first`, `last`, `rows`), splitting at gaps longer than `max_gap`.

    Accepts the output of `aggregate_activity_slots`, or possibly overlapping sessions from subsets of the data.
    """
    session_id = count("pause_start").over(Window.partitionBy(*keys).orderBy("first"))
    return (
        with_gap_start(intervals, keys, max_gap)
        .withColumn("session", session_id)
        .groupBy(*keys, "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
        )
        .drop("session")
    )


def _cumulative_window(offset: int, window):
    return window.rowsBetween(Window.unboundedPreceding, offset)
