"""Streaming jobs match the batch results regardless of arrival order, restarts and batch replays."""

import logging
import os
import random
import re
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.rows import NOON, get_parquet_mtimes, trip, write_file
from tripstrata.catalog import all_statements
from tripstrata.plans.gold import PAYMENT_TYPE, read_marts
from tripstrata.plans.silver import to_silver
from tripstrata.schema import DELIVERED_TRIP_SCHEMA, ZONE_UPDATE_SCHEMA
from tripstrata.sinks.parquet import replace_table
from tripstrata.sources.parquet import read_with_schema, read_stream_with_schema
from tripstrata.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_table,
    table_path,
)
from tripstrata.streaming import demand, layers, records

STATEMENTS = all_statements()


class LandingZone:
    """A landing directory, with the checkpoint and target of the streaming job that reads it."""

    def __init__(self, spark, base_dir: Path, table: str = "trips"):
        self.spark = spark
        self.table = table
        self.schema = TABLE_SCHEMAS[table]
        self.files = base_dir / "landing"
        self.checkpoint = base_dir / "checkpoint"
        self.target = f"{base_dir}/target"
        self.files.mkdir()

    def drop(self, rows: list[dict]) -> str:
        return write_file(
            self.files / f"{len(get_parquet_mtimes(self.files))}.parquet",
            rows,
            self.schema,
        )

    def run(self, job, **options) -> None:
        job(
            read_stream_with_schema(
                self.spark, str(self.files), self.schema, **options
            ),
            self.target,
            str(self.checkpoint),
        )

    def forget_last_commit(self) -> None:
        """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
        last_batch_id = max(
            int(file.name) for file in (self.checkpoint / "commits").glob("[0-9]")
        )
        for file in (self.checkpoint / "commits").glob(f"*{last_batch_id}*"):
            file.unlink()

    def run_roughly(self, job, data_dir: str) -> None:
        """Land a table in random order as two files, restarting the job for each and replaying every batch."""
        rows = pq.read_table(table_path(data_dir, self.table)).to_pylist()
        random.Random(5).shuffle(rows)
        for batch in (rows[::2], rows[1::2]):
            self.drop(batch)
            self.run(job)
            self.forget_last_commit()
            self.run(job)
        mtimes_before = get_parquet_mtimes(self.target)
        self.run(job)
        assert get_parquet_mtimes(self.target) == mtimes_before


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def on_silver(job, zones):
    return lambda trips, *paths: job(to_silver(trips, zones), *paths)


def top_zones_job(zones, **options):
    return lambda trips, *paths: demand.track_top_zones(
        to_silver(trips, zones), zones, *paths, **options
    )


def make_gold_job(zones):
    def job(trips, lake_dir: str, checkpoint: str) -> None:
        layers.refresh_gold(
            trips, zones, f"{lake_dir}/silver", f"{lake_dir}/gold", checkpoint
        )

    return job


def test_bronze_ingests_every_row_exactly_once(spark, landing, awkward):
    landing.run_roughly(layers.ingest_bronze, awkward)
    assert_same_rows(
        read_with_schema(spark, landing.target, DELIVERED_TRIP_SCHEMA),
        read_table(spark, awkward, "trips"),
    )


def test_stream_table_reads_all_files_in_table_directory(spark, landing, tmp_path):
    for name in (
        "trips.parquet/a.parquet",
        "trips.parquet/b.parquet",
        "trips_revised.parquet",
    ):
        write_file(tmp_path / "data" / name, [trip()])
    layers.ingest_bronze(
        stream_table(spark, f"{tmp_path}/data", "trips"),
        landing.target,
        str(landing.checkpoint),
    )
    assert spark.read.parquet(landing.target).count() == 2


def test_ingests_files_with_old_modification_times(spark, landing):
    for file_times in (None, (0, 0), (10, 10)):
        os.utime(landing.drop([trip()]), file_times)
        landing.run(layers.ingest_bronze)
    assert spark.read.parquet(landing.target).count() == 3


def test_corrupt_file_fails_job_until_repaired(spark, landing):
    landing.drop([trip()])
    # Simulate an HTML error page saved as a Parquet file.
    (landing.files / "broken.parquet").write_text("<html>Try again later</html>")
    with pytest.raises(Exception, match="broken.parquet"):
        landing.run(layers.ingest_bronze)
    write_file(landing.files / "broken.parquet", [trip()])
    landing.run(layers.ingest_bronze)
    assert spark.read.parquet(landing.target).count() == 2


def test_splits_backlog_into_batches_and_logs_row_counts(spark, landing, zones, caplog):
    caplog.set_level(logging.INFO, "tripstrata")
    landing.drop([trip(), trip(passenger_count=None), trip(pulocationid=99)])
    landing.drop([trip(None)])
    landing.run(
        lambda trips, *paths: layers.append_to_silver(trips, zones, *paths),
        max_bytes_per_batch=1,
    )
    assert (
        "3 rows read, 2 with a passenger count, 1 kept" in caplog.text
        and "1 rows read" in caplog.text
    )
    assert layers.read_streamed_silver(spark, landing.target).count() == 2


@pytest.mark.parametrize("batches", [1, 2])
def test_rejects_new_checkpoint_for_populated_table(
    spark, landing, zones, tmp_path, batches
):
    def job(trips, *paths):
        layers.append_to_silver(trips, zones, *paths)

    for _ in range(batches):
        landing.drop([trip()])
        landing.run(job)
    landing.checkpoint, mtimes_before = tmp_path / "new checkpoint", get_parquet_mtimes(
        landing.target
    )
    with pytest.raises(Exception, match="a second time"):
        landing.run(job)
    assert get_parquet_mtimes(landing.target) == mtimes_before
    assert layers.read_streamed_silver(spark, landing.target).count() == batches


def test_batch_overwrites_only_affected_month_partitions(spark, landing, zones):
    def get_february_mtimes():
        return {
            name: mtime
            for name, mtime in get_parquet_mtimes(landing.target).items()
            if "=2024-02" in name
        }

    landing.drop([trip(), trip(None)])
    landing.run(make_gold_job(zones))
    mtimes_before = get_february_mtimes()
    for late_rows in (
        [trip(None), trip(datetime(2023, 12, 1))],
        [trip(passenger_count=None)],
    ):
        landing.drop(late_rows)
        landing.run(make_gold_job(zones))

    assert len(mtimes_before) == 5 and get_february_mtimes() == mtimes_before
    counts = PAYMENT_TYPE.read(spark, f"{landing.target}/gold").select(
        "pickup_month", "count"
    )
    assert_same_rows(counts, [("2023-12", 1), ("2024-02", 1), (None, 2)])


def test_zone_upsert_handles_out_of_order_updates(
    spark, tmp_path, awkward, zones, caplog
):
    landing = LandingZone(spark, tmp_path, "zone_updates")
    replace_table(zones, landing.target)
    landing.run_roughly(layers.upsert_zones, awkward)
    dimension = read_with_schema(spark, landing.target, ZONE_UPDATE_SCHEMA)
    assert_matches_sql(dimension, STATEMENTS["stream_zone_upsert"], awkward)
    assert "rejected for a null key or valid_from" in caplog.text


def test_deduplicates_records_across_batches(spark, landing, awkward):
    landing.run_roughly(records.drop_copies, awkward)
    expected = sql_rows("SELECT DISTINCT * EXCLUDE (delivery_id) FROM trips", awkward)
    assert_same_rows(records.read_distinct_trips(spark, landing.target), expected)


def test_matches_reversals_to_charges_across_restarts(spark, landing, awkward):
    landing.run_roughly(records.match_reversals, awkward)
    assert_matches_sql(
        records.read_reversal_pairs(spark, landing.target),
        STATEMENTS["stream_reversal_pairs"],
        awkward,
    )


@pytest.mark.parametrize(
    "job, memory",
    [(records.drop_copies, "fingerprints"), (records.match_reversals, "ledger")],
)
def test_fingerprint_lookup_prunes_partitions_to_batch_dates(
    landing, written, setting, job, memory
):
    setting("spark.sql.maxMetadataStringLength", "10000")
    landing.drop(
        [
            trip(NOON + timedelta(days), total_amount=total)
            for days in range(3)
            for total in (12.0, -12.0)
        ]
    )
    landing.run(job)
    # Corrupt the stored records and other days' fingerprints so that the next batch fails if it reads them.
    for name in get_parquet_mtimes(landing.target):
        if "pickup_date=2024-02-10" not in name:
            Path(landing.target, name).write_text("not to be read")
    written.clear()
    landing.drop([trip(), trip(total_amount=-12.0), trip(vendorid=2)])
    landing.run(job)

    scans = [
        line
        for plan in written
        for line in plan.splitlines()
        if "FileScan" in line and f"{memory}]" in line
    ]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*pickup_date", scan) for scan in scans
    )
    assert all(
        "vendorid" not in scan.partition("ReadSchema")[2]
        for scan in scans
        if "NOT (side" not in scan
    )


def test_updates_reversal_pair_when_earlier_delivery_arrives_late(spark, landing):
    pairs_per_batch = []
    for delivery_id, total in [(5, -12.0), (6, 12.0), (2, 12.0)]:
        landing.drop([trip(delivery_id=delivery_id, total_amount=total)])
        landing.run(records.match_reversals)
        pairs_per_batch.append(
            [
                row[-2:]
                for row in records.read_reversal_pairs(spark, landing.target).collect()
            ]
        )
    assert pairs_per_batch == [[], [(6, 5)], [(2, 5)]]


def test_routes_each_row_unchanged_to_exactly_one_lane(spark, landing, awkward):
    deliveries = read_table(spark, awkward, "deliveries")
    landing.run_roughly(
        lambda trips, *paths: records.route_by_age(trips, deliveries, *paths), awkward
    )
    assert_matches_sql(
        records.summarize_lanes(spark, landing.target),
        STATEMENTS["stream_late_row_routing"],
        awkward,
    )
    assert_same_rows(
        read_with_schema(spark, landing.target, DELIVERED_TRIP_SCHEMA),
        read_table(spark, awkward, "trips"),
    )
    assert len(list(Path(landing.target).glob("lane=*"))) == 4


def test_sliding_windows_include_late_rows(spark, landing, awkward, zones):
    landing.run_roughly(on_silver(demand.track_sliding_demand, zones), awkward)
    windows = demand.read_sliding_demand(spark, landing.target)
    assert_matches_sql(windows, STATEMENTS["stream_borough_sliding_demand"], awkward)


def test_busy_sessions_match_batch_result(spark, landing, awkward, zones):
    landing.run_roughly(on_silver(demand.track_busy_spells, zones), awkward)
    sessions = demand.read_busy_sessions(spark, landing.target)
    assert_matches_sql(sessions, STATEMENTS["stream_zone_busy_spells"], awkward)


def test_late_trip_merges_two_sessions(spark, landing, zones):
    counts = []
    for minutes in ([0, 30], [15]):
        landing.drop([trip(NOON + timedelta(minutes=minute)) for minute in minutes])
        landing.run(on_silver(demand.track_busy_spells, zones))
        counts.append(
            [
                row.trip_count
                for row in demand.read_busy_sessions(spark, landing.target).collect()
            ]
        )
    assert counts == [[1, 1], [3]]


def test_top_zones_match_batch_result(spark, landing, awkward, zones):
    landing.run_roughly(top_zones_job(zones), awkward)
    assert_matches_sql(
        demand.read_top_zones(spark, landing.target),
        STATEMENTS["stream_daily_top_zones"],
        awkward,
    )


@pytest.mark.parametrize(
    "make_job",
    [
        top_zones_job,
        partial(on_silver, demand.track_sliding_demand),
        partial(on_silver, demand.track_busy_spells),
    ],
)
def test_demand_jobs_do_not_rewrite_months_without_new_trips(landing, zones, make_job):
    landing.drop([trip()])
    landing.run(make_job(zones))
    february_mtimes = get_parquet_mtimes(landing.target)
    for new_rows in ([trip(datetime(2024, 3, 9))], [trip(None)]):
        landing.drop(new_rows)
        landing.run(make_job(zones))
    assert (
        february_mtimes
        and february_mtimes.items() < get_parquet_mtimes(landing.target).items()
    )


def test_zone_enters_top_zones_with_cumulative_count(spark, landing, zones):
    leaders = []
    for pickup_zones in ([1, 2, 2], [1], [3, 3, 3]):
        landing.drop([trip(pulocationid=zone) for zone in pickup_zones])
        landing.run(top_zones_job(zones, top=1))
        leaders += (
            demand.read_top_zones(spark, landing.target)
            .select("pulocationid", "pu_zone", "trip_count")
            .collect()
        )
        landing.forget_last_commit()
    assert leaders == [(2, "quay ", 2), (1, "Quay", 2), (3, None, 3)]


@pytest.mark.parametrize("asked, stores", [(None, 21), (3, 3)])
def test_state_store_count_uses_parameter_or_shuffle_partitions(
    spark, landing, zones, setting, asked, stores
):
    setting("spark.sql.shuffle.partitions", "21")
    landing.drop([trip()])
    landing.run(
        on_silver(partial(demand.track_sliding_demand, state_stores=asked), zones)
    )
    assert len(list((landing.checkpoint / "state" / "0").glob("[0-9]*"))) == stores
    assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
