"""Maintain an existing silver table, unpartitioned or partitioned by month, without a full rebuild.

These jobs reject silver tables managed by the daily run, which handles its own orphan recovery and restatement.
"""

import logging
import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    pmod,
    struct,
    unix_date,
)

from tripstrata import filesystem
from tripstrata.functions.clock import month_start
from tripstrata.functions.money import rounded_sum
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.dealing import repartition_compressed
from tripstrata.operators.keyed import (
    aggregate_by_month,
    compare_key_counts,
    collect_partition_values,
    collect_partitions,
    null_safe_isin,
    null_safe_join,
    row_count,
)
from tripstrata.operators.roles import join_roles
from tripstrata.plans.silver import collect_pickup_months, to_silver, with_month
from tripstrata.schema import (
    MONTH,
    MONTHLY_SILVER_SCHEMA,
    PICKUP_TIME,
    ROUTE_KEY,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    TRIP_COLUMNS,
    ZONE_ATTRIBUTES,
    ZONE_KEY,
    ZONE_ROLES,
)
from tripstrata.sinks.parquet import append_rows, finish_rewrite, stored_as, swap_in
from tripstrata.sources.parquet import (
    read_with_schema,
    read_for_rewrite,
    validate_partitioning,
)
from tripstrata.workspace import materialize

log = logging.getLogger(__name__)

# Rows are assigned to files in contiguous chunks. Targeting below the row limit keeps larger files from exceeding it.
_RUNS_PER_FILE, _FILE_FILL = 1000, 0.9
_LAYOUT_SCHEMA = pa.schema(
    {"month": pa.int32(), "files": pa.int64(), "first_task": pa.int64()}
)


def compact_silver(
    spark: SparkSession, source: str, target: str, max_rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact silver into a few evenly sized files per month at `target`, and return its per-month statistics.

    Each file gets its own task, so a large month is written in parallel. The source is not modified,
    so an interrupted run loses no data. Point readers at `target` once the job has finished.
    """
    if filesystem.paths_overlap(spark, source, target):
        raise ValueError("the compacted table must lie apart from its source")

    trips = read_with_schema(spark, source, SILVER_SCHEMA)
    month = unix_date(month_start(PICKUP_TIME))
    num_files = ceil(row_count() / math.ceil(max_rows_per_file * _FILE_FILL))
    files_per_month = dict(collect_partitions(trips.groupBy(month).agg(num_files)))
    *task_offsets, num_tasks = accumulate(files_per_month.values(), initial=0)
    layout = spark.createDataFrame(
        pa.table(
            [list(files_per_month), list(files_per_month.values()), task_offsets],
            schema=_LAYOUT_SCHEMA,
        )
    )

    # Using a row's position in its source file spreads duplicates across tasks and is deterministic on retry.
    chunk_index = floor(
        col("_metadata.row_index") / max(1, max_rows_per_file // _RUNS_PER_FILE)
    )
    chunk_key = F.hash("_metadata.file_path") + chunk_index
    joined = null_safe_join(
        trips.withColumns({"month": month, "lot": chunk_key}),
        broadcast_if_small(layout),
        ["month"],
    )
    task_id = col("first_task") + pmod("lot", "files")
    compacted = repartition_compressed(
        joined.select(*SILVER_COLUMNS, task_id.alias("task")), max(num_tasks, 1), "task"
    )
    written = stored_as(
        with_month(compacted), target, MONTH, maxRecordsPerFile=max_rows_per_file
    )
    return written.groupBy(MONTH).agg(
        row_count().alias("trip_count"),
        rounded_sum("total_amount").alias("total_amount"),
        count_if(col("_metadata.row_index") == 0).alias("file_count"),
    )


def recover_orphans(bronze: DataFrame, zones: DataFrame, silver_path: str) -> DataFrame:
    """Backfill silver with the trips that newly added zones make valid, and return them.

    Missing trips are taken from the routes where silver has fewer rows than expected, so a rerun
    appends nothing, or only what an interrupted run missed. Logs the months whose marts are
    now stale.
    """
    existing, partition_col = _recover_and_read_silver(bronze.sparkSession, silver_path)
    existing = existing.select(*TRIP_COLUMNS)
    expected = to_silver(bronze, zones).select(*TRIP_COLUMNS)
    incomplete_routes = materialize(
        compare_key_counts(existing, expected, ROUTE_KEY).filter(
            "old_copies < new_copies"
        ),
        "short-routes",
    )
    missing = expected.join(
        broadcast_if_small(incomplete_routes), list(ROUTE_KEY), "left_semi"
    )
    if not incomplete_routes.filter("old_copies > 0").isEmpty():
        # Exclude zone attributes from the comparison because they may be stale in existing rows.
        missing = missing.exceptAll(
            existing.join(
                broadcast_if_small(incomplete_routes), list(ROUTE_KEY), "left_semi"
            )
        )
    missing = materialize(
        to_silver(missing, zones).select(*SILVER_COLUMNS), "recovered"
    )

    stale_months = collect_pickup_months(missing)
    if stale_months:
        append_rows(
            with_month(missing) if partition_col else missing,
            silver_path,
            partition_col,
        )
        log.warning(
            "%s: recovered trips make the marts of these months stale: %s",
            silver_path,
            sorted(stale_months, key=str),
        )
    return missing


def restate_silver(zones: DataFrame, silver_path: str) -> DataFrame:
    """Update existing silver rows with the current attributes from `zones`, without adding or dropping trips.

    Returns the trip count, restated trip count and revenue by month and updated pickup borough. If silver is
    partitioned by month, only months with a restated row are rewritten.
    """
    existing, partition_col = _recover_and_read_silver(zones.sparkSession, silver_path)
    zone_lookup = broadcast_if_small(
        zones.select(ZONE_KEY, struct(*ZONE_ATTRIBUTES).alias("state"))
    )
    is_changed, updates = lit(False), {}
    for role in ZONE_ROLES:
        old_attrs = struct(
            *(col(f"{role}_{name}").alias(name) for name in ZONE_ATTRIBUTES)
        )
        new_attrs = coalesce(f"{role}_state", old_attrs)
        is_changed |= old_attrs != new_attrs
        updates |= {f"{role}_{name}": new_attrs[name] for name in ZONE_ATTRIBUTES}
    restated = join_roles(
        existing, zone_lookup, ZONE_KEY, ZONE_ROLES, "left"
    ).withColumns({"changed": is_changed, **updates})

    report = aggregate_by_month(
        restated,
        ["pu_borough"],
        row_count().alias("trip_count"),
        count_if("changed").alias("restated_count"),
        rounded_sum("total_amount").alias("total_amount"),
    )
    report = materialize(report, "restatement")
    changed_months = collect_partition_values(
        report.filter(col("restated_count") > 0), MONTH
    )
    if changed_months:
        rows = restated.select(*existing.columns)
        swap_in(
            (
                rows.filter(null_safe_isin(MONTH, changed_months))
                if partition_col
                else rows
            ),
            silver_path,
            partition_col,
        )
    return report


def _recover_and_read_silver(
    spark: SparkSession, silver_path: str
) -> tuple[DataFrame, str | None]:
    """Complete any interrupted rewrite, then return the silver table and its partition column."""
    finish_rewrite(spark, silver_path)
    partition_col = validate_partitioning(spark, silver_path, MONTH, None)
    return (
        read_for_rewrite(
            spark,
            silver_path,
            MONTHLY_SILVER_SCHEMA if partition_col else SILVER_SCHEMA,
        ),
        partition_col,
    )
