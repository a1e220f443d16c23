"""Bronze completeness audits: missing days, incomplete months and files that changed between fetches.

Ingestion keeps the first complete fetch of each file and silently skips the rest. The marts can look
plausible even when data is missing, so these audits report the gaps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    isnotnull,
    last_day,
    least,
    percentile,
    sequence,
    when,
)

from tripstrata.functions.clock import date_of, day_of_week, month_of, month_start
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import row_count
from tripstrata.plans.bronze import fetch_succeeded, first_complete_fetches
from tripstrata.schema import DATE, MONTH, PICKUP_TIME, TRIP_COLUMNS
from tripstrata.workspace import materialize


def compute_daily_coverage(
    records: DataFrame, deliveries: DataFrame, min_ratio: float = 0.25
) -> DataFrame:
    """Compare the ingested row count with a baseline for every day in the months declared by fetched files.

    The baseline, `usual_rows`, is the upper quartile for that weekday across all months, so that missing data does
    not drag it down. It excludes months in which at least half the files were never ingested. A day's `coverage` is
    'missing' if it has no rows, 'unknown' if there is no baseline, 'thin' if it is below `min_ratio` of the baseline
    (e.g. when only its late-arriving rows were ingested), and 'ok' otherwise.
    """
    file_month = when(
        col("file_month").rlike(r"\A[0-9]{4}-[0-9]{2}\z"),
        col("file_month").try_cast("date"),
    )
    fetches = first_complete_fetches(deliveries)
    date_spine = (
        deliveries.select(file_month.alias("month"), "file_name")
        .distinct()
        .join(fetches, "file_name", "left")
        .groupBy("month")
        .agg((2 * count("delivery_id") > row_count()).alias("mostly_landed"))
        .select(
            "mostly_landed", explode(sequence("month", last_day("month"))).alias(DATE)
        )
    )
    ingested = records.join(broadcast_if_small(fetches), "delivery_id", "left_semi")
    daily_counts = ingested.groupBy(date_of(PICKUP_TIME).alias(DATE)).agg(
        row_count().alias("row_count")
    )

    rows = col("row_count")
    baseline = col("usual_rows")
    upper_quartile = percentile(when(col("mostly_landed"), rows), 0.75)
    coverage = (
        when(rows == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(rows < min_ratio * baseline, "thin")
    )
    return (
        date_spine.join(daily_counts, DATE, "left")
        .fillna(0, ["row_count"])
        .withColumn(
            "usual_rows", upper_quartile.over(Window.partitionBy(day_of_week(DATE)))
        )
        .select(DATE, rows, baseline, coverage.otherwise("ok").alias("coverage"))
    )


def compute_month_completeness(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each pickup month's ingested row count and cumulative share of rows by fetch date.

    `days_after_month` counts from the month's last day, which indicates how long to wait before publishing.
    """
    delivery_counts = (
        records.filter(isnotnull(PICKUP_TIME))
        .groupBy(month_start(PICKUP_TIME).alias("month"), "delivery_id")
        .agg(row_count().alias("rows"))
    )
    month_window = Window.partitionBy("month")
    share = F.sum("row_count").over(month_window.orderBy("fetch_date")) / F.sum(
        "row_count"
    ).over(month_window)
    return (
        delivery_counts.join(first_complete_fetches(deliveries), "delivery_id")
        .groupBy("month", date_of("fetched_at").alias("fetch_date"))
        .agg(F.sum("rows").alias("row_count"))
        .select(
            month_of("month").alias(MONTH),
            "fetch_date",
            date_diff("fetch_date", last_day("month")).alias("days_after_month"),
            "row_count",
            share.alias("complete_share"),
        )
    )


def diff_refetched_files(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each complete fetch that ingestion skips with the ingested fetch of the same file.

    `rows_added` counts rows only in the skipped fetch and `rows_withdrawn` those only in the ingested one,
    including duplicates. If either is above 0, the publisher has changed the file without renaming it.
    """
    ingested = first_complete_fetches(deliveries).select(
        "file_name", col("delivery_id").alias("landed_delivery_id")
    )
    fetches = (
        deliveries.filter(fetch_succeeded())
        .select("delivery_id", "file_name")
        .join(ingested, "file_name")
    )
    is_ingested = col("delivery_id") == col("landed_delivery_id")
    copies = col("copies")
    refetched = materialize(
        fetches.join(fetches.filter(~is_ingested), "file_name", "left_semi"),
        "refetched-files",
    )

    # Aggregate duplicates first, so a record's window partition has one row per fetch of its file.
    ingested_count = F.sum(when(is_ingested, copies).otherwise(0))
    counts = (
        records.join(broadcast_if_small(refetched), "delivery_id")
        .groupBy("landed_delivery_id", "delivery_id", *TRIP_COLUMNS)
        .agg(row_count().alias("copies"))
        .withColumn(
            "shared",
            least(
                copies,
                ingested_count.over(
                    Window.partitionBy("landed_delivery_id", *TRIP_COLUMNS)
                ),
            ),
        )
        .groupBy("delivery_id")
        .agg(F.sum(copies).alias("copies"), F.sum("shared").alias("shared"))
    )
    return (
        refetched.join(counts, "delivery_id", "left")
        .fillna(0, ["copies", "shared"])
        .select(
            "delivery_id",
            "file_name",
            "landed_delivery_id",
            copies.alias("rows_offered"),
            (copies - col("shared")).alias("rows_added"),
            (
                ingested_count.over(Window.partitionBy("landed_delivery_id"))
                - col("shared")
            ).alias("rows_withdrawn"),
        )
        .filter(~is_ingested)
    )
