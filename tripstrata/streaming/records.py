"""Record-level streaming jobs: deduplication, reversal matching and late data routing.

A duplicate or reversal may arrive any time after its original, so every record has to be tracked.
This state is unbounded, so it is stored in tables rather than in the executors' state stores.
The tables hold fingerprints partitioned by pickup date, and each batch reads only the dates that it contains.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_date, when, xxhash64
from pyspark.sql.types import DateType, StructField, StructType

from tripstrata.filesystem import require_location
from tripstrata.functions import ColumnOrName
from tripstrata.functions.clock import date_of, interval_to_whole_seconds, interval
from tripstrata.functions.money import is_positive
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import (
    collect_partition_values,
    null_safe_isin,
    row_count,
)
from tripstrata.plans.silver import with_month
from tripstrata.schema import (
    DATE,
    DELIVERED_TRIP_SCHEMA,
    DOUBLE,
    LONG,
    MONTH,
    PICKUP_TIME,
    RIDE_KEY,
    TEXT,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    schema_of,
)
from tripstrata.session import unsorted_writes
from tripstrata.sinks.batches import BatchTable
from tripstrata.sources.parquet import read_if_present
from tripstrata.streaming.batches import run_foreach_batch, run_available_now
from tripstrata.workspace import materialize

_PAIR_KEY = (*RIDE_KEY, "amount")
_DELIVERY_ID_COLUMNS = ("charge_delivery_id", "reversal_delivery_id")
_RIDE_AMOUNT_SCHEMA = StructType(
    [*(TRIP_SCHEMA[name] for name in RIDE_KEY), StructField("amount", DOUBLE)]
)
_PAIR_SCHEMA = StructType(
    [*_RIDE_AMOUNT_SCHEMA, *(StructField(name, LONG) for name in _DELIVERY_ID_COLUMNS)]
)
# Values are treated as equal if their 128-bit fingerprints (two 64-bit hashes) match.
_FINGERPRINT_SCHEMA = schema_of(
    pickup_date=DateType(), first_hash=LONG, second_hash=LONG
)
_HASH_COLUMNS = ["first_hash", "second_hash"]
_LEDGER_SCHEMA = StructType(
    [
        *_FINGERPRINT_SCHEMA,
        *schema_of(side=TEXT, delivery_id=LONG, ride=_RIDE_AMOUNT_SCHEMA),
    ]
)
_ROUTED_SCHEMA = StructType(
    [*DELIVERED_TRIP_SCHEMA, *schema_of(age_seconds=LONG, lane=TEXT)]
)


def drop_copies(trips: DataFrame, target: str, checkpoint: str) -> None:
    """Deduplicate trips across batches and append new ones to `target`. Only fingerprints of earlier trips are read."""
    table = _monthly_table(target, TRIP_SCHEMA)
    fingerprint_table = BatchTable(
        f"{require_location(target)}/_seen/fingerprints", _FINGERPRINT_SCHEMA, DATE
    )

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        new_df = _add_fingerprint(batch_df, TRIP_COLUMNS).dropDuplicates(_HASH_COLUMNS)
        if batch_id > 0:
            seen_df = fingerprint_table.read(
                batch_df.sparkSession, before=batch_id
            ).filter(_build_date_filter(batch_df, date_of(PICKUP_TIME)))
            new_df = new_df.join(seen_df, _HASH_COLUMNS, "left_anti")
        written_df = _add_fingerprint(
            table.write(with_month(new_df), batch_id), TRIP_COLUMNS
        )
        fingerprint_table.write(
            written_df.select(DATE, *_HASH_COLUMNS).hint("rebalance", DATE), batch_id
        )

    run_foreach_batch(
        trips.select(*TRIP_COLUMNS), append_new_records, checkpoint, owned=target
    )


def read_distinct_trips(spark: SparkSession, target: str) -> DataFrame:
    return _monthly_table(target, TRIP_SCHEMA).read(spark).drop(MONTH)


def match_reversals(trips: DataFrame, target: str, checkpoint: str) -> None:
    """Match charges to their reversals, regardless of arrival order.

    Under `target`, `ledger` stores charges and reversals in separate partitions, and `pairs` stores each batch's
    matches. New charges are joined to all reversals, and new reversals to earlier charges, for the same pickup dates.
    """
    ledger = BatchTable(
        f"{require_location(target)}/ledger", _LEDGER_SCHEMA, ("side", DATE)
    )
    total = col("total_amount")
    entries_df = (
        trips.dropna(subset=RIDE_KEY)
        .withColumn("amount", F.abs(total))
        .filter(is_positive("amount"))
    )
    # Charges only need the fingerprint, since the matching reversal supplies the ride key and amount.
    entries_df = _add_fingerprint(entries_df, _PAIR_KEY).withColumns(
        {
            "side": when(total > 0, "charge").otherwise("reversal"),
            "ride": when(total < 0, struct(*_PAIR_KEY)),
        }
    )
    is_charge = col("side") == "charge"

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.groupBy(DATE, *_HASH_COLUMNS, "side", "ride").agg(
            F.min("delivery_id").alias("delivery_id")
        )
        written_df = ledger.write(deduped_df.hint("rebalance", "side", DATE), batch_id)
        charges = written_df.filter(is_charge)
        reversals = materialize(written_df.filter(~is_charge), "reversals")
        pairs = _join_reversal_pairs(charges, reversals)
        if batch_id > 0:
            history_df = ledger.read(batch_df.sparkSession, before=batch_id)
            prior_reversals = materialize(
                history_df.filter(~is_charge & _build_date_filter(charges, DATE)),
                "reversals",
            )
            prior_charges = history_df.filter(
                is_charge & _build_date_filter(reversals, DATE)
            )
            pairs = pairs.union(_join_reversal_pairs(charges, prior_reversals)).union(
                _join_reversal_pairs(prior_charges, reversals)
            )
        _monthly_table(f"{target}/pairs", _PAIR_SCHEMA).write(
            with_month(pairs), batch_id
        )

    run_foreach_batch(
        entries_df.select(*_LEDGER_SCHEMA.names), match_batch, checkpoint, owned=target
    )


def read_reversal_pairs(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per matched ride and amount, with the minimum charge and reversal delivery IDs across batches."""
    pairs = _monthly_table(f"{target}/pairs", _PAIR_SCHEMA).read(spark)
    return pairs.groupBy(*_PAIR_KEY).agg(
        *(F.min(name).alias(name) for name in _DELIVERY_ID_COLUMNS)
    )


def route_by_age(
    trips: DataFrame,
    deliveries: DataFrame,
    target: str,
    checkpoint: str,
    late_threshold: timedelta = timedelta(days=7),
) -> None:
    """Classify each row as on_time, late, future or undated, and write it to the matching `lane` partition.

    Age is measured against the fetch time of the row's own delivery, so an outlier cannot make other rows late.
    """
    age = col("fetched_at") - col(PICKUP_TIME)
    arrival_status = (
        when(age.isNull(), "undated")
        .when(age < interval(timedelta(0)), "future")
        .when(age > interval(late_threshold), "late")
        .otherwise("on_time")
    )
    fetch_times_df = broadcast_if_small(deliveries.select("delivery_id", "fetched_at"))
    routed_df = trips.join(fetch_times_df, "delivery_id", "left").select(
        *trips.columns,
        interval_to_whole_seconds(age).alias("age_seconds"),
        arrival_status.alias("lane"),
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("lane")
        .option("path", require_location(target))
    )
    with unsorted_writes(trips.sparkSession):
        run_available_now(writer, checkpoint)


def summarize_lanes(spark: SparkSession, target: str) -> DataFrame:
    """Return the row count and maximum age per pickup date and `lane`."""
    return (
        read_if_present(spark, target, _ROUTED_SCHEMA)
        .groupBy(date_of(PICKUP_TIME).alias(DATE), "lane")
        .agg(
            row_count().alias("row_count"),
            F.max("age_seconds").alias("max_age_seconds"),
        )
    )


def _monthly_table(path: str, schema: StructType) -> BatchTable:
    return BatchTable(path, StructType([*schema, StructField(MONTH, TEXT)]), MONTH)


def _add_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the pickup date and two hashes of `columns`. `xxhash64` skips nulls, so null indicators are hashed too."""
    hash_inputs = [*columns, *map(isnull, columns)]
    hashes = {
        name: xxhash64(lit(seed), *hash_inputs)
        for seed, name in enumerate(_HASH_COLUMNS)
    }
    return df.withColumns({DATE: date_of(PICKUP_TIME), **hashes})


def _build_date_filter(df: DataFrame, date_col: ColumnOrName) -> Column:
    return null_safe_isin(
        unix_date(DATE), collect_partition_values(df, unix_date(date_col))
    )


def _join_reversal_pairs(charges: DataFrame, reversals: DataFrame) -> DataFrame:
    """Join charges to reversals on fingerprint. Each input has at most one row per fingerprint and batch."""
    charge_delivery_id, reversal_delivery_id = (
        col("delivery_id").alias(name) for name in _DELIVERY_ID_COLUMNS
    )
    reversals = broadcast_if_small(
        reversals.select(*_HASH_COLUMNS, "ride", reversal_delivery_id)
    )
    return (
        charges.select(*_HASH_COLUMNS, charge_delivery_id)
        .join(reversals, _HASH_COLUMNS)
        .select("ride.*", *_DELIVERY_ID_COLUMNS)
    )
