"""Incremental demand aggregations over a stream of silver trips.

State consists of one aggregate per zone or borough and time period. It does not grow with the number
of trips, so no watermark is needed. Each batch rewrites only the month partitions that it affects.
`state_stores` sets the number of state stores on a query's first run. The default is one per shuffle partition.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnotnull, row_number, window
from pyspark.sql.types import DateType

from tripstrata.filesystem import require_location
from tripstrata.functions.clock import (
    date_of,
    epoch_micros,
    from_epoch_micros,
    month_of,
    month_start,
)
from tripstrata.functions.money import positive_sum
from tripstrata.operators.keyed import (
    collect_partition_values,
    null_safe_isin,
    row_count,
)
from tripstrata.operators.timeline import aggregate_activity_slots, sessionize
from tripstrata.plans.silver import with_zones
from tripstrata.schema import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONTH,
    PICKUP_ROLE,
    PICKUP_TIME,
    TEXT,
    TIMESTAMP_NTZ,
    schema_of,
)
from tripstrata.sinks.batches import BatchTable
from tripstrata.sinks.parquet import replace_partitions, upsert
from tripstrata.sources.parquet import read_if_present
from tripstrata.streaming.batches import run_foreach_batch, run_streaming_aggregation

# Maximum gap between consecutive pickups in the same session.
SESSION_GAP = timedelta(minutes=15)

SLIDING_DEMAND_SCHEMA = schema_of(
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    pu_borough=TEXT,
    trip_count=LONG,
    gross_amount=DOUBLE,
)
TOP_ZONES_SCHEMA = schema_of(
    pickup_date=DateType(),
    zone_rank=INT,
    pulocationid=INT,
    pu_zone=TEXT,
    trip_count=LONG,
)
_SESSION_SCHEMA = schema_of(
    pulocationid=INT, first=LONG, last=LONG, rows=LONG, pickup_month=TEXT
)


def track_sliding_demand(
    silver: DataFrame,
    target: str,
    checkpoint: str,
    length: str = "60 minutes",
    step: str = "15 minutes",
    state_stores: int | None = None,
) -> None:
    """Maintain trip counts and gross revenue per pickup borough and sliding window, upserting only changed windows."""
    windowed_df = (
        _drop_null_pickup_times(silver)
        .groupBy(window(PICKUP_TIME, length, step), "pu_borough")
        .agg(
            row_count().alias("trip_count"),
            positive_sum("total_amount").alias("gross_amount"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(
            *SLIDING_DEMAND_SCHEMA.names, month_of("window_start").alias("window_month")
        )
    )

    def upsert_windows(updates_df: DataFrame) -> None:
        upsert(updates_df, target, ["window_start", "pu_borough"], "window_month")

    run_streaming_aggregation(
        windowed_df, upsert_windows, checkpoint, target, state_stores
    )


def read_sliding_demand(spark: SparkSession, target: str) -> DataFrame:
    return read_if_present(spark, target, SLIDING_DEMAND_SCHEMA)


def track_top_zones(
    silver: DataFrame,
    zones: DataFrame,
    target: str,
    checkpoint: str,
    top: int = 5,
    state_stores: int | None = None,
) -> None:
    """Maintain each day's top pickup zones by trip count.

    Under `target`, `leaders` stores the top zones and `counts` stores the totals for all zones, so a zone
    that re-enters the ranking through late-arriving trips has its full count.
    """
    target, pickup_date = require_location(target), date_of(PICKUP_TIME).alias(DATE)
    counts_df = (
        _drop_null_pickup_times(silver)
        .groupBy(pickup_date, "pulocationid")
        .agg(row_count().alias("trip_count"))
    )
    rank = row_number().over(
        Window.partitionBy(MONTH, DATE).orderBy(desc("trip_count"), "pulocationid")
    )

    def update_top_zones(updates_df: DataFrame) -> None:
        affected_df = upsert(
            updates_df.withColumn(MONTH, month_of(DATE)),
            f"{target}/counts",
            [DATE, "pulocationid"],
            MONTH,
        )
        top_zones_df = (
            affected_df.repartition(MONTH)
            .withColumn("zone_rank", rank)
            .filter(col("zone_rank") <= top)
        )
        enriched_df = with_zones(top_zones_df, zones, PICKUP_ROLE, "left").select(
            *TOP_ZONES_SCHEMA.names, MONTH
        )
        replace_partitions(enriched_df, f"{target}/leaders", MONTH)

    run_streaming_aggregation(
        counts_df, update_top_zones, checkpoint, target, state_stores
    )


def read_top_zones(spark: SparkSession, target: str) -> DataFrame:
    return read_if_present(spark, f"{target}/leaders", TOP_ZONES_SCHEMA)


def track_busy_spells(
    silver: DataFrame, target: str, checkpoint: str, pause: timedelta = SESSION_GAP
) -> None:
    """Incrementally sessionize each zone's pickups, with a maximum gap of `pause`.

    A session window would sort all of a zone's trips in one task. Instead, each batch is sessionized separately
    and written to `ledger`, then each affected month's sessions are merged across batches into `spells`.
    This allows a late-arriving trip to merge two existing sessions.
    """
    ledger = BatchTable(f"{require_location(target)}/ledger", _SESSION_SCHEMA)
    keys = ["pulocationid", MONTH]
    pickups_df = _drop_null_pickup_times(silver).withColumns(
        {MONTH: month_start(PICKUP_TIME), "at": epoch_micros(PICKUP_TIME)}
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = sessionize(
            aggregate_activity_slots(batch_df, keys, pause), keys, pause
        ).withColumn(MONTH, month_of(MONTH))
        partition_filter = null_safe_isin(
            MONTH, collect_partition_values(ledger.write(sessions_df, batch_id), MONTH)
        )
        merged_df = sessionize(
            ledger.read(batch_df.sparkSession).filter(partition_filter), keys, pause
        )
        replace_partitions(merged_df, f"{target}/spells", MONTH)

    run_foreach_batch(
        pickups_df.select(*keys, "at"), update_sessions, checkpoint, owned=target
    )


def read_busy_sessions(
    spark: SparkSession, target: str, pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Read the stored sessions, merging across month boundaries. `pause` must match the value used by the stream."""
    return sessionize(
        read_if_present(spark, f"{target}/spells", _SESSION_SCHEMA),
        ["pulocationid"],
        pause,
    ).select(
        "pulocationid",
        from_epoch_micros("first").alias("first_pickup"),
        from_epoch_micros("last").alias("last_pickup"),
        col("rows").alias("trip_count"),
    )


def _drop_null_pickup_times(silver: DataFrame) -> DataFrame:
    return silver.filter(isnotnull(PICKUP_TIME))
