"""Payment type and revenue breakdown reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
)

from tripstrata.functions.clock import month_of, month_start
from tripstrata.functions.labels import CARD_PAYMENT, distance_bucket
from tripstrata.functions.money import MAX_AMOUNT, to_cents, is_positive, rounded_sum
from tripstrata.operators.keyed import aggregate_by_month, row_count
from tripstrata.operators.ranks import (
    ceil_div,
    floor_div,
    log_band,
    rank_distinct_values,
)
from tripstrata.operators.roles import unpivot_roles
from tripstrata.plans.silver import with_zones
from tripstrata.schema import CHARGE_COLUMNS, MONTH, PICKUP_ROLE, PICKUP_TIME, ROUTE_KEY

# Maps each payment type code to the output column for its share of trips.
SHARE_COLUMNS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown_payment",
    6: "voided_trip",
}


def compute_payment_cube(silver: DataFrame) -> DataFrame:
    """Compute a monthly cube of trips, distinct routes and revenue over payment type, rate code and distance.

    `rolled_up` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). Trips are pre-aggregated
    by route, so the eightfold expansion and the distinct count run on groups rather than individual trips.
    """
    dimensions = ["payment_type", "ratecodeid", "distance_bucket"]
    route_totals = aggregate_by_month(
        silver.withColumn("distance_bucket", distance_bucket()),
        [*dimensions, *ROUTE_KEY],
        row_count().alias("trips"),
        F.sum("total_amount").alias("revenue"),
    )
    grouping_sets = [
        [MONTH, *(name for bit, name in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(8)
    ]
    return (
        route_totals.groupingSets(grouping_sets, MONTH, *dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trip_count"),
            count_distinct(*ROUTE_KEY).alias("route_count"),
            rounded_sum("revenue").alias("total_amount"),
        )
        .select(
            MONTH, "rolled_up", *dimensions, "trip_count", "route_count", "total_amount"
        )
    )


def compute_payment_shares(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per month and pickup zone, with a column for each payment type's share of trips."""
    trip_count = row_count()
    payment_type = col("payment_type")
    shares = {
        name: count_if(payment_type == code) / trip_count
        for code, name in SHARE_COLUMNS.items()
    }
    shares["unmapped"] = (
        trip_count - count_if(payment_type.isin(*SHARE_COLUMNS))
    ) / trip_count
    zone_shares = aggregate_by_month(
        silver,
        ["pulocationid"],
        trip_count.alias("trip_count"),
        *(share.alias(name) for name, share in shares.items()),
    )
    return with_zones(zone_shares, zones, PICKUP_ROLE).select(
        MONTH, "pulocationid", "pu_zone", "trip_count", *shares
    )


def compute_charge_breakdown(silver: DataFrame) -> DataFrame:
    """Compute charged and refunded amounts in exact cents by month, vendor and charge component.

    Charges are aggregated in wide format and then unpivoted, so each trip needs only one group lookup.
    """
    metrics = {
        "charged_count": "count_if({0} > 0)",
        "unusable_count": "count(1) - count({0})",
        "charged_cents": "sum(greatest({0}, 0))",
        "refunded_cents": "sum(greatest(-{0}, 0))",
    }
    wide_totals = aggregate_by_month(
        silver.withColumns({charge: to_cents(charge) for charge in CHARGE_COLUMNS}),
        ["vendorid"],
        *(
            expr(sql.format(charge)).alias(f"{charge}_{name}")
            for charge in CHARGE_COLUMNS
            for name, sql in metrics.items()
        ),
    )
    roles = {
        charge: {name: f"{charge}_{name}" for name in metrics}
        for charge in CHARGE_COLUMNS
    }
    breakdown = unpivot_roles(wide_totals, roles, MONTH, "vendorid", name="component")
    return breakdown.withColumn(
        "net_cents", col("charged_cents") - col("refunded_cents")
    )


def compute_tip_histogram(
    silver: DataFrame, bin_percent: int = 5, max_percent: int = 50
) -> DataFrame:
    """Count card trips by month, pickup borough and tip-to-fare percentage bin, with cumulative shares.

    Binning uses integer division on cents, so a tip of exactly 20 percent falls in the 20 percent bin.
    """
    card_trips = silver.filter(
        (col("payment_type") == CARD_PAYMENT)
        & col("fare_amount").between(0.01, MAX_AMOUNT)
        & col("tip_amount").between(0, MAX_AMOUNT)
    )
    bin_start = (
        floor_div(100 * to_cents("tip_amount"), bin_percent * to_cents("fare_amount"))
        * bin_percent
    )
    group_keys = [
        "pu_borough",
        least(bin_start, lit(max_percent)).cast("int").alias("percent_from"),
    ]
    borough_window = Window.partitionBy(MONTH, "pu_borough")
    share = F.sum("trip_count").over(borough_window.orderBy("percent_from")) / F.sum(
        "trip_count"
    ).over(borough_window)
    return aggregate_by_month(
        card_trips, group_keys, row_count().alias("trip_count")
    ).withColumn("cumulative_share", share)


def compute_revenue_deciles(silver: DataFrame) -> DataFrame:
    """Split each month's paid trips into exact deciles by total amount, with each decile's share of revenue."""
    paid_trips = silver.filter(is_positive("total_amount")).select(
        month_start(PICKUP_TIME).alias(MONTH), "total_amount"
    )
    ranked_amounts = rank_distinct_values(
        paid_trips, [MONTH], "total_amount", log_band("total_amount", per_doubling=64)
    )

    # Trips with the same total can span several deciles, so allocate them by the overlap of the rank ranges.
    first_rank = col("first_rank")
    last_rank = col("last_rank")
    trip_count = col("group_rows")
    decile = col("decile")
    spanned_deciles = explode(
        sequence(
            ceil_div(10 * first_rank, trip_count), ceil_div(10 * last_rank, trip_count)
        )
    )
    overlap_count = least(last_rank, floor_div(decile * trip_count, 10)) - greatest(
        first_rank - 1, floor_div((decile - 1) * trip_count, 10)
    )
    return (
        ranked_amounts.withColumn("decile", spanned_deciles)
        .withColumn("taken", overlap_count)
        .filter(col("taken") > 0)
        .groupBy(month_of(MONTH).alias(MONTH), decile.cast("int").alias("decile"))
        .agg(
            F.sum("taken").alias("trip_count"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
            F.sum(col("taken") * col("total_amount")).alias("total_amount"),
        )
        .withColumn(
            "revenue_share",
            col("total_amount") / F.sum("total_amount").over(Window.partitionBy(MONTH)),
        )
    )
