"""Compute the size of a maximum matching between requests and offers with a fixed validity period.

Matching requests sequentially would put a key's entire timeline in one task. Instead, by Hall's
theorem, the number of unmatched requests equals the maximum excess of requests over the offers
available to them, taken over all sets of disjoint time intervals.

Interval selection is a two-state dynamic program (outside or inside an interval), so each timestamp
is a 2x2 transition matrix of gains in (max, +) algebra. The matrix product is associative, so
chunks of a timeline are reduced independently and their partial products are then combined.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
)

from tripstrata.operators.ranks import floor_div
from tripstrata.operators.timeline import with_rolling_sum

_STATES = ("out", "in")


def count_unserved_requests(
    events: DataFrame, keys: Sequence[str], max_wait: timedelta, chunk_size: int = 4096
) -> DataFrame:
    """Count the total `requests` per key and how many remain `unserved` under a maximum matching.

    Each event has a timestamp `at` and is an offer if `is_offer` is true, otherwise a request. An offer
    serves one request arriving at most `max_wait` later. Collected arrays are bounded by `chunk_size`
    timestamps, the number of chunks in a slice, or the number of slices for a key.
    """
    is_offer = col("is_offer")
    counts = count_if(is_offer).alias("offers"), count_if(~is_offer).alias("requests")
    event_counts = with_rolling_sum(
        events.groupBy(*keys, "at").agg(*counts), keys, "offers", max_wait, timedelta(0)
    )

    # An interval subtracts all offers open at its start, then each new offer as it arrives.
    entry_gain = col("requests") - col("nearby")
    continuation_gain = col("requests") - col("offers")
    gains = struct(
        greatest(entry_gain, lit(0)).alias("out_out"),
        entry_gain.alias("out_in"),
        continuation_gain.alias("in_out"),
        continuation_gain.alias("in_in"),
    )
    position = row_number().over(Window.partitionBy(*keys, "slice").orderBy("at"))
    transitions = event_counts.withColumns(
        {"piece": floor_div(position, chunk_size), "gains": gains}
    )
    per_chunk = _reduce_transition_matrices(
        transitions, [*keys, "slice", "piece"], order="at"
    )
    per_slice = _reduce_transition_matrices(per_chunk, [*keys, "slice"], order="piece")
    per_key = _reduce_transition_matrices(per_slice, keys, order="slice")
    return per_key.select(*keys, "requests", col("gains.out_out").alias("unserved"))


def _reduce_transition_matrices(
    transitions: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    # Null represents negative infinity: it propagates through addition, and `greatest` ignores it.
    identity = expr(
        "named_struct('out_out', 0L, 'out_in', bigint(null), 'in_out', bigint(null), 'in_in', 0L)"
    )
    sorted_matrices = sort_array(collect_list(struct(order, "gains")))["gains"]
    return transitions.groupBy(*keys).agg(
        aggregate(sorted_matrices, identity, _max_plus_product).alias("gains"),
        F.sum("requests").alias("requests"),
    )


def _max_plus_product(first: Column, second: Column) -> Column:
    def max_gain(start: str, end: str) -> Column:
        return greatest(
            *(first[f"{start}_{via}"] + second[f"{via}_{end}"] for via in _STATES)
        )

    return struct(
        *(
            max_gain(start, end).alias(f"{start}_{end}")
            for start in _STATES
            for end in _STATES
        )
    )
