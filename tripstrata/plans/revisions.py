"""Deduplicate trip records, and diff and merge the publisher's corrected reissues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, size, when
from pyspark.sql.types import StructType

from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import (
    compare_key_counts,
    null_safe_isin,
    null_safe_join,
    row_count,
)
from tripstrata.plans.silver import (
    filter_by_pickup_month,
    collect_pickup_months,
    with_month,
)
from tripstrata.schema import (
    DROPOFF_TIME,
    MONTH,
    PICKUP_TIME,
    ROLE_COLUMNS,
    TEXT,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    schema_of,
)
from tripstrata.sinks.parquet import finish_rewrite, swap_in
from tripstrata.sources.parquet import (
    read_with_schema,
    read_for_rewrite,
    validate_partitioning,
    read_stored_schema,
)
from tripstrata.workspace import materialize

# Identifies a ride across reissues. The dropoff zone is excluded because a reissue may correct it.
MERGE_KEY = ("vendorid", PICKUP_TIME, DROPOFF_TIME, "pulocationid")
_MERGED_SCHEMA = StructType(
    [*TRIP_SCHEMA, *schema_of(merge_action=TEXT, pickup_month=TEXT)]
)


def deduplicate_records(bronze: DataFrame) -> DataFrame:
    """Return each distinct record with its first delivery ID, occurrence count and number of deliveries.

    The fetch log bounds the size of each `collect_set`. A distinct count would shuffle twice.
    """
    # collect_set uses sort-based aggregation, which is fast only if the first grouping key has high cardinality.
    deduplicated = bronze.groupBy(
        PICKUP_TIME, *(name for name in TRIP_COLUMNS if name != PICKUP_TIME)
    ).agg(
        F.min("delivery_id").alias("first_delivery_id"),
        row_count().alias("copies"),
        size(collect_set("delivery_id")).cast("long").alias("delivery_count"),
    )
    return deduplicated.select(
        *TRIP_COLUMNS, "first_delivery_id", "copies", "delivery_count"
    )


def diff_month(original: DataFrame, revised: DataFrame, month: str) -> DataFrame:
    """Return the records of a month (yyyy-MM) whose occurrence count differs between two versions."""
    change_type = (
        when(col("old_copies") == 0, "added")
        .when(col("new_copies") == 0, "removed")
        .otherwise("recounted")
    )
    counts = compare_key_counts(
        filter_by_pickup_month(original, month),
        filter_by_pickup_month(revised, month),
        TRIP_COLUMNS,
    )
    return counts.filter("old_copies <> new_copies").withColumn("change", change_type)


def merge_rides(revised: DataFrame, target_path: str) -> DataFrame:
    """Upsert a reissue into a trip table partitioned by month, and return the table with `merge_action`.

    All existing rows with a matching merge key are replaced by all revised rows for that key. Only months with
    revised rows are read and rewritten. An interrupted merge loses no rows, and rerunning it completes it.
    Rejects tables with a different layout, and silver tables, since the revised rows have not passed silver validation.
    """
    spark = revised.sparkSession
    finish_rewrite(spark, target_path)
    validate_partitioning(spark, target_path, MONTH)
    columns = {name.lower() for name in read_stored_schema(spark, target_path).names}
    if columns and (not columns >= set(TRIP_COLUMNS) or columns & set(ROLE_COLUMNS)):
        raise ValueError(
            f"{target_path} is not a table of plain trips. For silver, give the reissue to the daily run"
        )
    months = collect_pickup_months(revised)
    existing = (
        read_for_rewrite(spark, target_path, _MERGED_SCHEMA)
        .filter(null_safe_isin(MONTH, months))
        .drop("merge_action")
    )

    # The right side has one materialized row per merge key, so both joins can split a skewed key.
    action = (
        when(col("old_copies") == 0, "inserted")
        .otherwise("replaced")
        .alias("merge_action")
    )
    revised_keys = (
        compare_key_counts(existing, revised, MERGE_KEY)
        .filter("new_copies > 0")
        .select(*MERGE_KEY, action)
    )
    revised_keys = broadcast_if_small(materialize(revised_keys, "revised-rides"))
    unchanged = null_safe_join(existing, revised_keys, MERGE_KEY, "left_anti")
    upserts = null_safe_join(
        with_month(revised.select(*TRIP_COLUMNS)), revised_keys, MERGE_KEY, "left"
    )
    swap_in(
        unchanged.unionByName(upserts, allowMissingColumns=True), target_path, MONTH
    )

    # Untouched months may still hold `merge_action` values from an earlier merge.
    current_action = coalesce(
        when(null_safe_isin(MONTH, months), col("merge_action")), lit("kept")
    )
    return read_with_schema(spark, target_path, _MERGED_SCHEMA).select(
        *TRIP_COLUMNS, current_action.alias("merge_action")
    )
