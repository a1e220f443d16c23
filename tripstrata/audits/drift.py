"""Audits of changes over time: distribution drift, demand anomalies and stale marts."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    sqrt,
    when,
)

from tripstrata.functions.clock import (
    date_of,
    month_of,
    month_start,
    timestamp_ntz_literal,
)
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import null_safe_join, row_count
from tripstrata.operators.roles import unpivot_roles
from tripstrata.plans.gold import MARTS, PAYMENT_TYPE, Mart, monthly_totals
from tripstrata.schema import (
    DATE,
    DOUBLE,
    LONG,
    MONTH,
    PICKUP_TIME,
    ROUTE_KEY,
    ZONE_KEY,
)
from tripstrata.workspace import materialize

DRIFT_FEATURES = (
    "vendorid",
    "passenger_count",
    "payment_type",
    "ratecodeid",
    *ROUTE_KEY,
)


def compute_distribution_drift(silver: DataFrame) -> DataFrame:
    """Compute the month-over-month drift in each feature's distribution.

    `drift` is the total variation distance: 0 for identical distributions, 1 if they share no values.
    """
    roles = {
        index: {"value": col(feature).cast(LONG)}
        for index, feature in enumerate(DRIFT_FEATURES)
    }
    trips_with_month = silver.filter(isnotnull(PICKUP_TIME)).withColumn(
        "month", month_start(PICKUP_TIME)
    )
    shares = (
        unpivot_roles(trips_with_month, roles, "month", name="feature")
        .groupBy("feature", "month", "value")
        .agg(row_count().alias("trips"))
        .withColumn(
            "share",
            col("trips") / F.sum("trips").over(Window.partitionBy("feature", "month")),
        )
    )
    # Emit each share for both its own month and the next to avoid a self-join and a second scan.
    stacked_shares = expr(
        "stack(2, month, share, 0D, add_months(month, 1), 0D, share) AS (month, now, before)"
    )
    return (
        shares.select("feature", "value", stacked_shares)
        .groupBy("feature", "month", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy(
            get(lit(list(DRIFT_FEATURES)), col("feature")).alias("feature"),
            month_of("month").alias(MONTH),
        )
        .agg(
            expr("least(sum(abs(now - before)) / 2, 1D)").alias("drift"),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("lost_values"),
            expr("max(now) > 0 AND max(before) > 0").alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def daily_pickups(
    silver: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Count pickups by `locationid` and `pickup_date` over an inclusive date range with an optional start."""
    day = date_of(PICKUP_TIME)
    return (
        silver.filter(
            day.between(start_date, end_date) if start_date else day <= end_date
        )
        .groupBy(col("pulocationid").cast(LONG).alias(ZONE_KEY), day.alias(DATE))
        .agg(row_count().alias("trip_count"))
    )


def demand_anomalies(
    silver: DataFrame,
    start_date: date,
    end_date: date,
    weeks: int = 4,
    threshold: float = 3.0,
) -> DataFrame:
    """Find the days when a zone's pickup count deviates from its mean for that weekday over the previous `weeks`.

    The score is measured in Poisson standard deviations. The first `weeks` of the range only provide the baseline.
    """
    # Explode each count onto the later dates whose baseline includes it, so days without trips also get a row.
    exploded = daily_pickups(silver, start_date, end_date).withColumn(
        "age", explode(lit(list(range(weeks + 1))))
    )
    score = (col("trip_count") - col("expected")) / sqrt(col("expected") + 1)
    return (
        exploded.withColumn(DATE, date_add(DATE, 7 * col("age")))
        .filter(col(DATE).between(start_date + timedelta(weeks=weeks), end_date))
        .groupBy(ZONE_KEY, DATE)
        .agg(
            expr("sum(if(age = 0, trip_count, 0))").alias("trip_count"),
            (expr("sum(if(age > 0, trip_count, 0))") / weeks).alias("expected"),
        )
        .withColumn("score", score)
        .filter(F.abs("score") > threshold)
    )


def fetched_before(
    trips: DataFrame, deliveries: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the trips whose delivery was fetched before `cutoff`."""
    delivery_ids = deliveries.filter(
        col("fetched_at") < timestamp_ntz_literal(cutoff)
    ).select("delivery_id")
    return trips.join(broadcast_if_small(delivery_ids), "delivery_id", "left_semi")


def reconcile_payment_mart(published: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile a published payment mart with current silver, labeling each group 'match', 'stale' or 'missing'."""
    keys = [MONTH, *PAYMENT_TYPE.keys]
    silver_totals = PAYMENT_TYPE.from_silver(silver).toDF(
        *keys, "silver_count", "silver_amount"
    )
    published_totals = published.select(*PAYMENT_TYPE.schema.names).toDF(
        *keys, "published_count", "published_amount"
    )
    count = col("published_count")
    status = (
        when(count == 0, "missing")
        .when(count == col("silver_count"), "match")
        .otherwise("stale")
    )
    return (
        null_safe_join(silver_totals, published_totals, keys, "left")
        .fillna(0, ["published_count"])
        .select(
            *keys,
            count,
            "silver_count",
            "published_amount",
            "silver_amount",
            status.alias("status")
        )
    )


def diff_marts(old_silver: DataFrame, new_silver: DataFrame) -> DataFrame:
    """Return the old and new value of each measure in the five marts that differs between two versions of silver.

    A value is null if the group is missing from that version. Differences within floating-point tolerance are ignored.
    """
    versions = {"old_value": old_silver, "new_value": new_silver}
    versioned_totals = (
        monthly_totals(silver).withColumn("version", lit(name))
        for name, silver in versions.items()
    )
    totals = materialize(reduce(DataFrame.union, versioned_totals), "totals")

    def unpivot_measures(mart: Mart) -> DataFrame:
        keys = col(mart.keys[0]).alias("label"), (
            col("type") if mart.by_zone else lit(None)
        ).alias("type")
        values = {name: {"value": col(name).cast(DOUBLE)} for name in mart.measures}
        mart_df = mart.from_totals(totals, "version").withColumn("mart", lit(mart.name))
        return unpivot_roles(
            mart_df, values, "version", "mart", MONTH, *keys, name="measure"
        )

    old, new = map(col, versions)
    is_unchanged = old.eqNullSafe(new) | (
        F.abs(old - new) < 1e-6 + 1e-12 * F.abs(old)
    ).eqNullSafe(True)
    return (
        reduce(DataFrame.union, map(unpivot_measures, MARTS))
        .groupBy("mart", MONTH, "label", "type", "measure")
        .agg(
            *(
                F.max(when(col("version") == name, col("value"))).alias(name)
                for name in versions
            )
        )
        .filter(~is_unchanged)
    )
