"""Readable labels for coded and numeric trip columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

from tripstrata.functions import ColumnOrName, as_column

# Codes from the trip data dictionary, mapped to the labels published in the marts.
PAYMENT_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
RATE_CODE_NAMES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}
CARD_PAYMENT = 1
STANDARD_RATE = 1

# Distance buckets for the marts, keyed by exclusive upper bound in miles. The last bucket is unbounded.
DISTANCE_BUCKETS = {1: "<1 mile", 3: "1-3 miles", 6: "3-6 miles", 10: "6-10 miles"}
LAST_DISTANCE_BUCKET = "10+ miles"


def decode(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Return the label for a code, or null if the code is null or unmapped."""
    lookup = map_from_arrays(
        lit(list(labels)).cast("array<long>"), lit(list(labels.values()))
    )
    return try_element_at(lookup, as_column(code))


def bucketize(
    value: ColumnOrName, buckets: Mapping[float, str], default: str
) -> Column:
    """Return the label of the smallest bound above `value`, or `default` if there is none or `value` is null or NaN."""
    value = as_column(value)
    return coalesce(
        *(when(value < bound, buckets[bound]) for bound in sorted(buckets)),
        lit(default)
    )


def payment_name() -> Column:
    return decode("payment_type", PAYMENT_NAMES)


def rate_code_name() -> Column:
    return decode("ratecodeid", RATE_CODE_NAMES)


def distance_bucket() -> Column:
    return bucketize("trip_distance", DISTANCE_BUCKETS, LAST_DISTANCE_BUCKET)


TRIP_LABELS = {
    "payment_name": payment_name,
    "rate_code_name": rate_code_name,
    "distance_bucket": distance_bucket,
}
