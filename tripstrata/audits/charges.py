"""Charge audits: mismatched totals, duplicate and reversed charges, and fare outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    when,
)

from tripstrata.functions.money import (
    MAX_AMOUNT,
    to_cents,
    is_finite,
    is_positive,
    rounded_sum,
)
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import aggregate_by_month, all_of, row_count
from tripstrata.operators.ranks import (
    ceil_div,
    log_band,
    rank_distinct_values,
    value_at_rank,
)
from tripstrata.plans.revisions import deduplicate_records
from tripstrata.plans.silver import to_silver
from tripstrata.schema import CHARGE_COLUMNS, PICKUP_TIME, RIDE_KEY, ROUTE_KEY
from tripstrata.workspace import materialize


def summarize_total_mismatches(silver: DataFrame) -> DataFrame:
    """Count the trips whose total is above or below the sum of their charges, by month and vendor.

    Amounts are compared in cents and null charges count as 0. Trips with a null total or an out-of-range
    amount are not checked.
    """
    charge_cents = sum(
        to_cents(coalesce(charge, lit(0.0))) for charge in CHARGE_COLUMNS
    )
    diff_cents = col("gap")
    return aggregate_by_month(
        silver.withColumn("gap", to_cents("total_amount") - charge_cents),
        ["vendorid"],
        row_count().alias("trip_count"),
        count(diff_cents).alias("checked_count"),
        count_if(diff_cents > 0).alias("over_count"),
        count_if(diff_cents < 0).alias("under_count"),
        coalesce(F.sum(diff_cents), lit(0)).alias("gap_cents"),
    )


def summarize_duplicate_overcounts(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Measure how much duplicates inflate the marts, which do not deduplicate, by month and vendor.

    A record counts as `repeated_across_files` once per additional delivery that contains it, and its other
    duplicates as `repeated_in_file`. The former suggests a publisher or fetch issue, the latter a vendor meter issue.
    """
    copies = col("copies")
    delivery_count = col("delivery_count")
    surplus_amount = when(
        is_finite("total_amount"), (copies - 1) * col("total_amount")
    ).otherwise(0.0)
    return aggregate_by_month(
        to_silver(deduplicate_records(bronze), zones),
        ["vendorid"],
        F.sum(copies).alias("trip_count"),
        row_count().alias("distinct_count"),
        F.sum(copies - delivery_count).alias("repeated_in_file"),
        F.sum(delivery_count - 1).alias("repeated_across_files"),
        rounded_sum(surplus_amount).alias("surplus_amount"),
    )


def net_of_reversals(silver: DataFrame) -> DataFrame:
    """Count net trips by month and vendor, with each reversal cancelling one charge for the same ride.

    All metrics derive from counts by ride key and absolute amount, so the trips are scanned only once.
    """
    total = col("total_amount")
    has_ride_key = all_of(col(name).isNotNull() for name in RIDE_KEY)
    ride_counts = silver.groupBy(*RIDE_KEY, F.abs(total).alias("amount")).agg(
        row_count().alias("rows"),
        count_if(is_positive(total)).alias("charges"),
        count_if(is_positive(-total)).alias("reversals"),
    )
    return aggregate_by_month(
        ride_counts.withColumn(
            "pairs", when(has_ride_key, least("charges", "reversals")).otherwise(0)
        ),
        ["vendorid"],
        expr("sum(rows) AS trip_count"),
        expr("sum(pairs) AS cancelled_pairs"),
        expr("sum(if(pairs > 0, pairs * amount, 0)) AS cancelled_amount"),
        expr("sum(reversals - pairs) AS open_reversals"),
        expr("sum(rows - pairs - reversals) AS net_trips"),
    )


def fare_outliers(
    silver: DataFrame, iqr_factor: int = 3, min_trips: int = 8
) -> DataFrame:
    """Return the trips whose fare is more than `iqr_factor` interquartile ranges outside their route's quartiles.

    Exact quartiles are materialized, one row per route, and joined back in a second scan,
    which avoids sorting the trips.
    """
    fares = silver.filter(
        (col("fare_amount") > 0) & (col("fare_amount") <= MAX_AMOUNT)
    ).select(
        "vendorid", PICKUP_TIME, *ROUTE_KEY, to_cents("fare_amount").alias("fare_cents")
    )
    fare = col("fare_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    trip_count = col("group_rows")
    quartiles = (
        rank_distinct_values(
            fares, ROUTE_KEY, "fare_cents", log_band(fare + 1, per_doubling=2)
        )
        .filter(trip_count >= min_trips)
        .groupBy(*ROUTE_KEY)
        .agg(
            value_at_rank("fare_cents", ceil_div(trip_count, 4)).alias("q1_cents"),
            value_at_rank("fare_cents", ceil_div(3 * trip_count, 4)).alias("q3_cents"),
        )
    )
    side = when(fare < q1 - iqr_factor * (q3 - q1), "low").when(
        fare > q3 + iqr_factor * (q3 - q1), "high"
    )
    fares_with_quartiles = fares.join(
        broadcast_if_small(materialize(quartiles, "quartiles")), list(ROUTE_KEY)
    )
    return fares_with_quartiles.select(
        *fares.columns, q1, q3, side.alias("side")
    ).filter(isnotnull("side"))
