"""Tests that partitioned writes skip the pre-write sort, which would buffer or spill every row."""

from contextlib import ExitStack
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from tests.compare import assert_matches_sql
from tests.rows import ZONES, delivery, trip, write_tables, zone
from tripstrata.catalog import all_statements
from tripstrata.plans import queries, steps
from tripstrata.plans.silver import build_silver_view
from tripstrata.plans.upkeep import compact_silver
from tripstrata.session import unsorted_writes
from tripstrata.sinks.parquet import (
    append_rows,
    replace_partitions,
    replace_table,
    swap_in,
)
from tripstrata.sources.tables import read_table, stream_table
from tripstrata.streaming.records import route_by_age

STATEMENTS = all_statements()
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = 32 * 2**20
JANUARY = datetime(2024, 1, 31, 23, 59, 59)
MARCH = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def mixed(tmp_path_factory) -> str:
    """Create a data directory with source files and pickup months interleaved across rows."""
    trips = [
        trip(pickup, delivery_id=delivery_id)
        for delivery_id in (1, 2, 3) * 2
        for pickup in (MARCH, None, JANUARY)
    ]
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        trips=[*trips, trip(), trip(dolocationid=7)],
        trips_revised=[trip(vendorid=2), trip(MARCH), trip(vendorid=2, dolocationid=7)],
        trips_legacy=trips,
        deliveries=[
            delivery(delivery_id, file_name)
            for delivery_id, file_name in enumerate("aba", 1)
        ],
        zones=ZONES,
        zone_updates=[
            zone(zone_id, "Renamed", valid_from=MARCH, update_id=zone_id)
            for zone_id in (2, 7)
        ],
        zone_lines=[
            dict(line_id=n, edition=1, line_no=n + 1, line_text=f"{n},North,Quay,Core")
            for n in (1, 2)
        ],
    )


@pytest.fixture(scope="module")
def scattered(tmp_path_factory) -> str:
    """Create a data directory whose synthetic bad timestamps span more months than a task's concurrent writer limit."""
    pickups = [datetime(year, 1, 1) for year in range(1990, 2024)]
    trips = [
        trip(pickup, delivery_id=delivery_id)
        for delivery_id in (1, 2, 3)
        for pickup in pickups[delivery_id // 3 :]
    ]
    return write_tables(
        tmp_path_factory.mktemp("scattered"),
        trips=[*trips, trip(), trip(dolocationid=7)],
        trips_revised=[trip(vendorid=2), trip(vendorid=2, dolocationid=7)],
        trips_legacy=trips[:2],
        deliveries=[
            delivery(delivery_id, file_name)
            for delivery_id, file_name in enumerate("aba", 1)
        ],
        zones=ZONES,
        zone_updates=[zone(7, "New", valid_from=MARCH, update_id=1)],
        zone_lines=[
            dict(line_id=n, edition=1, line_no=n + 1, line_text=f"{n},North,Quay,Core")
            for n in (1, 2)
        ],
    )


@pytest.fixture
def splits(monkeypatch) -> set[tuple[str, int]]:
    """Record the partition column and maximum input split size, in bytes, of each partitioned write."""
    writes = set()
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        if column := kwargs.get("partitionBy"):
            writes.add(
                (
                    column,
                    writer._spark._jsparkSession.sessionState()
                    .conf()
                    .filesMaxPartitionBytes(),
                )
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.fixture
def partitioned(monkeypatch) -> set[tuple[str, str]]:
    """Record the partition column of each partitioned write and whether Spark was configured to sort by it."""
    writes = set()
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        if column := kwargs.get("partitionBy"):
            writes.add(
                (
                    column,
                    (
                        "unsorted"
                        if int(writer._spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 1
                        else "sorted"
                    ),
                )
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.mark.parametrize(
    "write", [replace_table, replace_partitions, swap_in, append_rows]
)
def test_rows_are_written_before_input_is_exhausted(spark, tmp_path, write):
    def check_write_started(batches):
        yield from batches
        if len(list(tmp_path.rglob("key=*"))) < 3:
            raise RuntimeError("the rows were held back")

    df = spark.range(2_000_000, numPartitions=1).selectExpr("id", "id % 3 AS key")
    write(df.mapInArrow(check_write_started, df.schema), f"{tmp_path}/table", "key")
    assert (
        spark.read.parquet(f"{tmp_path}/table").filter("key = id % 3").count()
        == 2_000_000
    )
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_all_partitions_are_written_when_writer_limit_is_exceeded(spark, tmp_path):
    replace_table(
        spark.range(500, numPartitions=1).selectExpr("id", "id % 50 AS key"),
        f"{tmp_path}/table",
        "key",
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/table").collect()) == [
        (n, n % 50) for n in range(500)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 50


def test_writer_limit_stays_set_until_last_overlapping_write_ends(spark):
    with ExitStack() as first_write:
        first_write.enter_context(unsorted_writes(spark))
        with unsorted_writes(spark):
            first_write.close()
            assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "32"
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_explicit_session_writer_limit_is_preserved(spark, setting):
    setting(MAX_CONCURRENT_WRITERS_KEY, "0")
    with unsorted_writes(spark):
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == "0"


def test_replace_refetched_files_writes_without_sorting(spark, mixed, partitioned):
    result = queries.replace_refetched_files(spark, mixed)
    assert_matches_sql(result, STATEMENTS["replace_refetched_files"], mixed)
    assert partitioned == {("source_file", "unsorted"), ("pickup_month", "unsorted")}


def test_land_bronze_files_writes_without_sorting(spark, mixed, partitioned):
    result = queries.land_bronze_files(spark, mixed)
    assert_matches_sql(result, STATEMENTS["land_bronze_files"], mixed)
    assert partitioned == {("source_file", "unsorted")}


def test_daily_run_with_corrections_writes_without_sorting(spark, mixed, partitioned):
    result = queries.daily_run_with_corrections(spark, mixed)
    assert_matches_sql(result, STATEMENTS["daily_run_with_corrections"], mixed)
    assert partitioned == {("source_file", "unsorted"), ("pickup_month", "unsorted")}


def test_routed_rows_are_written_before_input_is_exhausted(spark, mixed, tmp_path):
    def check_write_started(batches):
        yield from batches
        if not list(tmp_path.glob("lanes/lane=*")):
            raise RuntimeError("the rows were held back")

    trips = stream_table(spark, mixed, "trips")
    exploded = trips.withColumn("vendorid", explode(sequence(lit(1), lit(10_000))))
    deliveries = read_table(spark, mixed, "deliveries")
    route_by_age(
        exploded.mapInArrow(check_write_started, trips.schema),
        deliveries,
        f"{tmp_path}/lanes",
        f"{tmp_path}/checkpoint",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/lanes").count()
        == 10_000 * read_table(spark, mixed, "trips").count()
    )


def test_monthly_silver_writes_without_sorting(spark, mixed, partitioned):
    result = steps.write_partitioned(spark, mixed)
    assert_matches_sql(result, STATEMENTS["write_partitioned"], mixed)
    assert partitioned == {("pickup_month", "unsorted")}


def test_compaction_writes_without_sorting(spark, mixed, partitioned, tmp_path):
    replace_table(
        build_silver_view(spark, mixed), f"{tmp_path}/fragmented", "delivery_id"
    )
    monthly_stats = compact_silver(
        spark, f"{tmp_path}/fragmented", f"{tmp_path}/compact"
    ).collect()
    result = {
        row.pickup_month: (row.trip_count, row.file_count) for row in monthly_stats
    }
    assert result == {
        "2024-01": (6, 1),
        "2024-02": (1, 1),
        "2024-03": (6, 1),
        None: (6, 1),
    }
    assert partitioned == {("delivery_id", "unsorted"), ("pickup_month", "unsorted")}


def test_published_folder_run_writes_without_sorting(spark, mixed, partitioned):
    result = queries.published_folder_run(spark, mixed)
    assert_matches_sql(result, STATEMENTS["published_folder_run"], mixed)
    assert partitioned == {("source_file", "unsorted"), ("pickup_month", "unsorted")}


def test_bronze_to_gold_run_writes_without_sorting(spark, mixed, partitioned):
    result = queries.bronze_to_gold_run(spark, mixed)
    assert_matches_sql(result, STATEMENTS["bronze_to_gold_run"], mixed)
    assert partitioned == {("source_file", "unsorted"), ("pickup_month", "unsorted")}


@pytest.mark.parametrize(
    "partition_by, own_size, tasks",
    [("key", None, 3), ("key", "48m", 2), (None, None, 1)],
)
def test_partitioned_write_defaults_to_small_input_splits(
    spark, setting, tmp_path, partition_by, own_size, tasks
):
    padded = pa.table(
        {"id": range(80), "key": [0, 1] * 40, "padding": [bytes(2**20)] * 80}
    )
    pq.write_table(
        padded,
        tmp_path / "large.parquet",
        row_group_size=1,
        compression="none",
        use_dictionary=False,
    )
    setting("spark.sql.files.minPartitionNum", "1")
    if own_size:
        setting("spark.sql.files.maxPartitionBytes", own_size)
    df = spark.read.parquet(f"{tmp_path}/large.parquet").select(
        "id", "key", spark_partition_id().alias("task")
    )
    replace_table(df, f"{tmp_path}/table", partition_by)
    stored_rows = spark.read.parquet(f"{tmp_path}/table").collect()
    assert sorted(row.id for row in stored_rows) == list(range(80))
    assert len({row.task for row in stored_rows}) == tasks
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) == own_size


def test_monthly_silver_uses_small_splits_with_outlier_months(spark, scattered, splits):
    result = steps.write_partitioned(spark, scattered)
    assert_matches_sql(result, STATEMENTS["write_partitioned"], scattered)
    assert splits == {("pickup_month", SMALL_SPLIT_BYTES)}


def test_replace_refetched_files_uses_small_splits_with_outlier_months(
    spark, scattered, splits
):
    result = queries.replace_refetched_files(spark, scattered)
    assert_matches_sql(result, STATEMENTS["replace_refetched_files"], scattered)
    assert splits == {
        ("source_file", SMALL_SPLIT_BYTES),
        ("pickup_month", SMALL_SPLIT_BYTES),
    }


def test_land_bronze_files_uses_small_splits(spark, scattered, splits):
    result = queries.land_bronze_files(spark, scattered)
    assert_matches_sql(result, STATEMENTS["land_bronze_files"], scattered)
    assert splits == {("source_file", SMALL_SPLIT_BYTES)}


def test_daily_run_with_corrections_uses_small_splits_with_outlier_months(
    spark, scattered, splits
):
    result = queries.daily_run_with_corrections(spark, scattered)
    assert_matches_sql(result, STATEMENTS["daily_run_with_corrections"], scattered)
    assert splits == {
        ("source_file", SMALL_SPLIT_BYTES),
        ("pickup_month", SMALL_SPLIT_BYTES),
    }


def test_published_folder_run_uses_small_splits_with_outlier_months(
    spark, scattered, splits
):
    result = queries.published_folder_run(spark, scattered)
    assert_matches_sql(result, STATEMENTS["published_folder_run"], scattered)
    assert splits == {
        ("source_file", SMALL_SPLIT_BYTES),
        ("pickup_month", SMALL_SPLIT_BYTES),
    }


def test_bronze_to_gold_run_uses_small_splits_with_outlier_months(
    spark, scattered, splits
):
    result = queries.bronze_to_gold_run(spark, scattered)
    assert_matches_sql(result, STATEMENTS["bronze_to_gold_run"], scattered)
    assert splits == {
        ("source_file", SMALL_SPLIT_BYTES),
        ("pickup_month", SMALL_SPLIT_BYTES),
    }


def test_compaction_uses_small_splits_with_outlier_months(
    spark, scattered, splits, tmp_path
):
    replace_table(
        build_silver_view(spark, scattered), f"{tmp_path}/fragmented", "delivery_id"
    )
    monthly_stats = compact_silver(
        spark, f"{tmp_path}/fragmented", f"{tmp_path}/compact"
    ).collect()
    result = {
        row.pickup_month: (row.trip_count, row.file_count) for row in monthly_stats
    }
    assert result == {"1990-01": (2, 1), "2024-02": (1, 1)} | {
        f"{year}-01": (3, 1) for year in range(1991, 2024)
    }
    assert splits == {
        ("delivery_id", SMALL_SPLIT_BYTES),
        ("pickup_month", SMALL_SPLIT_BYTES),
    }


@pytest.mark.parametrize("own_size, size", [("1g", SMALL_SPLIT_BYTES), ("1m", 2**20)])
def test_backlog_ingestion_caps_session_split_size(
    spark, setting, splits, tmp_path, own_size, size
):
    backlog_dir = write_tables(
        tmp_path,
        trips=[trip(delivery_id=i % 40) for i in range(80)],
        deliveries=[
            delivery(delivery_id, f"file {delivery_id}") for delivery_id in range(40)
        ],
    )
    setting(MAX_PARTITION_BYTES_KEY, own_size)
    assert_matches_sql(
        queries.land_bronze_files(spark, backlog_dir),
        STATEMENTS["land_bronze_files"],
        backlog_dir,
    )
    assert splits == {("source_file", size)}
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own_size


@pytest.fixture
def trip_splits(monkeypatch, setting) -> list[int]:
    """Set a large session split size and record the effective limit, in bytes, for each partitioned write of trips."""
    setting(MAX_PARTITION_BYTES_KEY, "1g")
    split_sizes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        if kwargs.get("partitionBy") and "vendorid" in writer._df.columns:
            split_sizes.append(
                writer._spark._jsparkSession.sessionState()
                .conf()
                .filesMaxPartitionBytes()
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return split_sizes


def test_daily_run_with_corrections_caps_session_split_size(
    spark, scattered, trip_splits
):
    result = queries.daily_run_with_corrections(spark, scattered)
    assert_matches_sql(result, STATEMENTS["daily_run_with_corrections"], scattered)
    assert trip_splits == [SMALL_SPLIT_BYTES] * 5
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_published_folder_run_caps_session_split_size(spark, scattered, trip_splits):
    result = queries.published_folder_run(spark, scattered)
    assert_matches_sql(result, STATEMENTS["published_folder_run"], scattered)
    assert trip_splits == [SMALL_SPLIT_BYTES] * 4


def test_bronze_to_gold_run_caps_session_split_size(spark, scattered, trip_splits):
    result = queries.bronze_to_gold_run(spark, scattered)
    assert_matches_sql(result, STATEMENTS["bronze_to_gold_run"], scattered)
    assert trip_splits == [SMALL_SPLIT_BYTES] * 2
