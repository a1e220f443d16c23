"""Run the streaming jobs directly on the files in a data directory. Each query returns its final table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripstrata.plans.silver import to_silver
from tripstrata.schema import ZONE_UPDATE_SCHEMA
from tripstrata.sinks.parquet import replace_table
from tripstrata.sources.parquet import read_if_present
from tripstrata.sources.tables import read_table, stream_table
from tripstrata.streaming import demand, layers, records
from tripstrata.workspace import create_scratch_dir


def stream_silver_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the silver table from a stream of trip files."""
    target, checkpoint = _create_scratch_paths(spark)
    layers.append_to_silver(
        stream_table(spark, sf_dir, "trips"),
        read_table(spark, sf_dir, "zones"),
        target,
        checkpoint,
    )
    return layers.read_streamed_silver(spark, target)


def stream_zone_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the zone dimension after upserting a stream of out-of-order updates."""
    target, checkpoint = _create_scratch_paths(spark)
    replace_table(read_table(spark, sf_dir, "zones"), target)
    layers.upsert_zones(stream_table(spark, sf_dir, "zone_updates"), target, checkpoint)
    return read_if_present(spark, target, ZONE_UPDATE_SCHEMA)


def stream_reversal_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match charges to their reversals as they arrive."""
    target, checkpoint = _create_scratch_paths(spark)
    records.match_reversals(stream_table(spark, sf_dir, "trips"), target, checkpoint)
    return records.read_reversal_pairs(spark, target)


def stream_late_row_routing(
    spark: SparkSession, sf_dir: str, days: int = 7
) -> DataFrame:
    """Route rows to on-time, late, future and undated partitions, and summarize each by pickup date."""
    target, checkpoint = _create_scratch_paths(spark)
    trips = stream_table(spark, sf_dir, "trips")
    deliveries = read_table(spark, sf_dir, "deliveries")
    records.route_by_age(trips, deliveries, target, checkpoint, timedelta(days=days))
    return records.summarize_lanes(spark, target)


def stream_borough_sliding_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue per pickup borough over one-hour windows that slide every 15 minutes."""
    target, checkpoint = _create_scratch_paths(spark)
    demand.track_sliding_demand(_silver_stream(spark, sf_dir), target, checkpoint)
    return demand.read_sliding_demand(spark, target)


def stream_daily_top_zones(spark: SparkSession, sf_dir: str, top: int = 5) -> DataFrame:
    """Return each day's top pickup zones by trip count."""
    target, checkpoint = _create_scratch_paths(spark)
    demand.track_top_zones(
        _silver_stream(spark, sf_dir),
        read_table(spark, sf_dir, "zones"),
        target,
        checkpoint,
        top,
    )
    return demand.read_top_zones(spark, target)


def stream_zone_busy_spells(
    spark: SparkSession, sf_dir: str, minutes: int = 15
) -> DataFrame:
    """Sessionize each zone's pickups, with a maximum gap of `minutes`."""
    target, checkpoint = _create_scratch_paths(spark)
    session_gap = timedelta(minutes=minutes)
    demand.track_busy_spells(
        _silver_stream(spark, sf_dir), target, checkpoint, session_gap
    )
    return demand.read_busy_sessions(spark, target, session_gap)


def _silver_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return to_silver(
        stream_table(spark, sf_dir, "trips"), read_table(spark, sf_dir, "zones")
    )


def _create_scratch_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_dir(spark, "stream")
    return f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
