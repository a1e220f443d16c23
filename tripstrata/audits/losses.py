"""Audits of data loss in silver's inner joins and the marts' labels: dropped trips, unknown zones, unmapped codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from tripstrata.functions.labels import payment_name, rate_code_name
from tripstrata.functions.money import rounded_sum
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import aggregate_by_month, row_count
from tripstrata.operators.roles import unpivot_roles
from tripstrata.plans.silver import has_passenger_count, with_rejection_reason
from tripstrata.schema import PICKUP_TIME, ZONE_KEY


def row_volumes(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row of counts: input rows, rows left after each silver rule, and rows with a null pickup zone name."""
    is_valid = isnull("reason")
    return with_rejection_reason(bronze, zones).agg(
        row_count().alias("rows_in"),
        count_if(has_passenger_count()).alias("rows_clean"),
        count_if(has_passenger_count() & isnotnull("pu_locationid")).alias(
            "rows_pickup_known"
        ),
        count_if(is_valid).alias("rows_silver"),
        count_if(is_valid & isnull("pu_zone")).alias("null_zone"),
    )


def orphan_zones(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Find pickup and dropoff IDs missing from `zones`, including null, with the trips and revenue lost for each.

    A trip without a passenger count would be dropped anyway, so it does not count as lost.
    """
    roles = {
        "pickup": {"location_id": "pulocationid"},
        "dropoff": {"location_id": "dolocationid"},
    }
    trip_locations = unpivot_roles(
        bronze, roles, PICKUP_TIME, "total_amount", has_passenger_count().alias("lost")
    )
    return (
        trip_locations.join(
            broadcast_if_small(zones), col("location_id") == col(ZONE_KEY), "left_anti"
        )
        .groupBy("type", "location_id")
        .agg(
            row_count().alias("trip_count"),
            count_if("lost").alias("lost_count"),
            rounded_sum(when(col("lost"), col("total_amount"))).alias("lost_amount"),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
        )
    )


def find_unmapped_codes(silver: DataFrame) -> DataFrame:
    """Summarize the raw codes that map to null labels in the marts, by month and vendor."""
    labels = {"payment_type": payment_name(), "ratecodeid": rate_code_name()}
    roles = {
        column: {"code": column, "label": label} for column, label in labels.items()
    }
    codes = unpivot_roles(
        silver, roles, PICKUP_TIME, "vendorid", "total_amount", name="code_column"
    )
    return aggregate_by_month(
        codes.filter(isnull("label")),
        ["vendorid", "code_column", "code"],
        row_count().alias("trip_count"),
        rounded_sum("total_amount").alias("total_amount"),
    )
