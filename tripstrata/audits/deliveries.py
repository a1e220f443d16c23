"""Delivery audits: rule violations, file month mismatches, reporting gaps and near-duplicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, struct, when

from tripstrata.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    interval,
)
from tripstrata.functions.money import is_finite
from tripstrata.functions.trips import (
    MAX_TRIP_DURATION,
    has_plausible_distance,
    trip_duration,
)
from tripstrata.operators.keyed import aggregate_by_month, row_count
from tripstrata.operators.near_matches import cluster_near_matches
from tripstrata.operators.ranks import floor_div
from tripstrata.operators.roles import unpivot_roles
from tripstrata.operators.timeline import aggregate_activity_slots, with_gap_start
from tripstrata.schema import DROPOFF_TIME, MONTH, PICKUP_TIME, ROUTE_KEY


def rule_violation_conditions() -> dict[str, Column]:
    """Map each validation rule's name to the condition under which a record violates it."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "missing_time": isnull(PICKUP_TIME) | isnull(DROPOFF_TIME),
        "non_positive_duration": col(DROPOFF_TIME) <= col(PICKUP_TIME),
        "long_duration": trip_duration() > interval(MAX_TRIP_DURATION),
        "bad_distance": is_false_or_null(has_plausible_distance()),
        "bad_passenger_count": is_false_or_null(col("passenger_count").between(1, 6)),
        "bad_total": is_false_or_null(
            is_finite("total_amount") & (col("total_amount") >= 0)
        ),
        "bad_flag": is_false_or_null(col("store_and_fwd_flag").isin("Y", "N")),
    }


def count_rule_violations(bronze: DataFrame) -> DataFrame:
    """Count violations by delivery and rule, evaluating all rules in a single aggregation."""
    rules = rule_violation_conditions()
    counts = bronze.groupBy("delivery_id").agg(
        row_count().alias("rows_checked"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items())
    )
    rate = col("violations") / col("rows_checked")
    return unpivot_roles(
        counts, {rule: {"violations": rule} for rule in rules}, "*", name="rule"
    ).select(
        "delivery_id",
        "rule",
        "rows_checked",
        "violations",
        rate.alias("violation_rate"),
    )


def reconcile_file_months(bronze: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare the pickup months in each delivery with the file's declared month."""
    month = col(MONTH)
    declared = col("file_month")
    placement = (
        when(month < declared, "earlier")
        .when(month == declared, "same")
        .when(month > declared, "later")
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("delivery_id")
    )
    return (
        aggregate_by_month(bronze, ["delivery_id"], row_count().alias("row_count"))
        .join(deliveries, "delivery_id", "left")
        .withColumns({"placement": placement.otherwise("unknown"), "file_share": share})
        .select(
            "delivery_id", MONTH, "file_month", "placement", "row_count", "file_share"
        )
    )


def reporting_gaps(
    bronze: DataFrame, max_gap: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Find gaps longer than `max_gap` between a vendor's consecutive pickups."""
    pickups = bronze.dropna(subset=["vendorid", PICKUP_TIME]).select(
        "vendorid", epoch_micros(PICKUP_TIME).alias("at")
    )
    slots = with_gap_start(
        aggregate_activity_slots(pickups, ["vendorid"], max_gap), ["vendorid"], max_gap
    )
    return slots.filter(isnotnull("pause_start")).select(
        "vendorid",
        from_epoch_micros("pause_start").alias("gap_start"),
        from_epoch_micros("first").alias("gap_end"),
        floor_div(col("first") - col("pause_start"), MICROS_PER_SECOND).alias(
            "gap_seconds"
        ),
    )


def find_near_duplicate_groups(
    bronze: DataFrame, tolerance: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Find groups of two or more distinct records of the same trip whose timestamps differ due to clock drift.

    Records with the same vendor, route and total match if both their pickup and dropoff times are at most
    `tolerance` apart. Groups are the connected components of these matches.
    """
    keys = ["vendorid", *ROUTE_KEY, "total_amount"]
    records = (
        bronze.dropna(subset=[*keys, PICKUP_TIME, DROPOFF_TIME])
        .filter(is_finite("total_amount"))
        .groupBy(
            *keys,
            epoch_micros(PICKUP_TIME).alias("x"),
            epoch_micros(DROPOFF_TIME).alias("y")
        )
        .agg(row_count().alias("rows"))
    )
    earliest = F.min(struct("x", "y"))
    return (
        cluster_near_matches(records, keys, tolerance)
        .groupBy(*keys, "chain")
        .agg(
            from_epoch_micros(earliest["x"]).alias("first_pickup"),
            from_epoch_micros(earliest["y"]).alias("first_dropoff"),
            from_epoch_micros(F.max("x")).alias("last_pickup"),
            row_count().alias("record_count"),
            F.sum("rows").alias("row_count"),
        )
        .filter(col("record_count") > 1)
        .drop("chain")
    )
