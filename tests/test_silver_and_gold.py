"""Tests for the storage layout and maintenance of the silver and gold tables."""

from datetime import datetime
from functools import reduce
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from tests.compare import assert_same_rows
from tests.rows import ZONES, get_parquet_mtimes, frame, trip, write_file, zone
from tripstrata.filesystem import move_folder
from tripstrata.plans import gold
from tripstrata.plans.revisions import merge_rides
from tripstrata.plans.silver import (
    SilverCounts,
    build_silver_view,
    split_bronze,
    to_silver,
    with_month,
    write_silver,
)
from tripstrata.plans.steps import sort_asc, sort_mixed
from tripstrata.plans.upkeep import compact_silver, recover_orphans, restate_silver
from tripstrata.schema import (
    MONTH,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from tripstrata.sinks.parquet import replace_table
from tripstrata.sources.parquet import read_with_schema

JANUARY = datetime(2024, 1, 31, 23, 59, 59)
TRIPS = [
    trip(),
    trip(),
    trip(passenger_count=0, payment_type=2, tip_amount=None, total_amount=None),
    trip(JANUARY, pulocationid=3, dolocationid=3),
    trip(None, payment_type=7),
    trip(passenger_count=None),
    trip(pulocationid=None),
    trip(dolocationid=7),
    trip(dolocationid=7),
    trip(None, pulocationid=7),
]


@pytest.fixture
def bronze(spark):
    return frame(spark, TRIPS)


@pytest.fixture
def silver(tmp_path) -> str:
    return f"{tmp_path}/silver"


def read_stored_silver(spark, path: str):
    return read_with_schema(spark, path, SILVER_SCHEMA)


def recompute_silver(bronze, zones):
    return to_silver(bronze, zones).select(*SILVER_COLUMNS)


def test_write_silver_returns_counts_and_overwrites_table(spark, bronze, zones, silver):
    assert write_silver(bronze, zones, silver, by_month=True) == SilverCounts(
        read=10, clean=9, kept=5
    )
    assert write_silver(bronze, zones, silver) == SilverCounts(read=10, clean=9, kept=5)
    assert_same_rows(spark.read.parquet(silver), recompute_silver(bronze, zones))


@pytest.mark.parametrize("files", [None, 2])
def test_write_silver_returns_correct_counts_for_empty_output(
    spark, bronze, zones, silver, files
):
    assert write_silver(
        bronze, zones.filter("zone = 'none'"), silver, files
    ) == SilverCounts(10, 9, 0)
    assert write_silver(frame(spark, []), zones, silver, files) == SilverCounts(0, 0, 0)


def test_write_silver_produces_requested_file_count(spark, zones, silver):
    write_silver(frame(spark, [trip()] * 200), zones, silver, files=5)
    assert len(get_parquet_mtimes(silver)) == 5


def test_balanced_input_splits_are_written_without_shuffle(
    spark, zones, silver, tmp_path, written
):
    for file_index in range(10):
        write_file(tmp_path / "bronze" / f"{file_index}.parquet", TRIPS)
    splits = [spark.read.parquet(str(file)) for file in (tmp_path / "bronze").iterdir()]
    bronze = reduce(DataFrame.union, splits)

    assert write_silver(bronze, zones, silver, files=5) == SilverCounts(
        read=100, clean=90, kept=50
    )
    assert [
        pq.read_metadata(file).num_rows for file in Path(silver).glob("*.parquet")
    ] == [10] * 5
    assert_same_rows(read_stored_silver(spark, silver), recompute_silver(bronze, zones))
    [plan] = written
    assert " Exchange " not in plan


@pytest.mark.parametrize("kept", [[50, 50, 50, 50, 0], [160, 10, 10, 10, 10]])
def test_skewed_input_splits_produce_balanced_files(
    spark, zones, silver, tmp_path, setting, kept
):
    setting("spark.sql.files.minPartitionNum", "8")
    for file_index, valid_count in enumerate(kept):
        write_file(
            tmp_path / "bronze" / f"{file_index}.parquet",
            [trip(passenger_count=None), *[trip()] * valid_count],
        )
    write_silver(spark.read.parquet(f"{tmp_path}/bronze"), zones, silver, files=5)
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(silver).glob("*.parquet")
    ]
    assert len(row_counts) == 5 and sum(row_counts) == 200 and max(row_counts) <= 45


def test_quarantine_and_silver_counts_must_reconcile_with_bronze(
    spark, bronze, zones, silver, tmp_path
):
    assert split_bronze(bronze, zones, silver, f"{tmp_path}/quarantine").count() == 5
    assert_same_rows(read_stored_silver(spark, silver), recompute_silver(bronze, zones))
    with pytest.raises(RuntimeError, match="but bronze has 10"):
        split_bronze(bronze, zones.union(zones), silver, f"{tmp_path}/quarantine")


def test_marts_keep_null_groups_and_count_dropoffs_by_pickup_month(
    spark, bronze, zones, tmp_path
):
    gold.publish_marts(to_silver(bronze, zones), str(tmp_path))
    expected_tips = [
        ("2024-01", "Credit card", 1, 2.0, 2.0),
        ("2024-02", "Credit card", 2, 2.0, 4.0),
        ("2024-02", "Cash", 1, None, None),
        (None, None, 1, 2.0, 2.0),
    ]
    assert_same_rows(gold.TIP_BY_PAYMENT.read(spark, str(tmp_path)), expected_tips)
    january_counts = gold.LOCATION_FREQUENCY.read(spark, str(tmp_path)).filter(
        "pickup_month = '2024-01'"
    )
    assert_same_rows(
        january_counts,
        [("2024-01", None, "pickup", 1), ("2024-01", None, "dropoff", 1)],
    )


def test_each_mart_has_one_sorted_file_per_month_and_accounts_for_every_trip(
    spark, city, tmp_path
):
    silver = build_silver_view(spark, city)
    gold.publish_marts(silver, str(tmp_path))
    trip_count = silver.count()
    month_count = with_month(silver).select(MONTH).distinct().count()
    sort_orders = {
        "payment_type": ("count", True),
        "rate_code_type": ("count", True),
        "location_frequency": ("count", True),
        "fare_by_distance": ("distance_bucket", False),
        "tip_by_payment": ("avg_tip", True),
    }
    assert {path.name for path in tmp_path.iterdir()} == sort_orders.keys()
    for mart in gold.MARTS:
        column, descending = sort_orders[mart.name]
        files = [
            pq.ParquetFile(file).read()
            for file in (tmp_path / mart.name).glob("pickup_month=*/*.parquet")
        ]
        assert len(files) == month_count
        assert sum(
            sum(file[mart.measures[0]].to_pylist()) for file in files
        ) == trip_count * (2 if mart.by_zone else 1)
        for file in files:
            values = file[column].drop_null().to_pylist()
            assert file.column_names == [*mart.keys, *mart.measures]
            assert file[column].to_pylist()[: len(values)] == sorted(
                values, reverse=descending
            )


def test_mart_queries_return_sorted_rows(spark, city):
    buckets = [
        row.distance_bucket
        for row in sort_asc(spark, city).collect()
        if row.pickup_month == "2024-02"
    ]
    assert buckets == ["1-3 miles", "10+ miles", "3-6 miles", "6-10 miles", "<1 mile"]
    sort_keys = [
        (row.pickup_month or "", -row["count"])
        for row in sort_mixed(spark, city).collect()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "reissue, february",
    [([trip(payment_type=4)], [("2024-02", "Dispute", 1, 12.0)]), ([], [])],
)
def test_replace_month_drops_stale_groups_and_preserves_other_months(
    spark, bronze, zones, tmp_path, reissue, february
):
    def get_other_month_mtimes():
        return {
            name: mtime
            for name, mtime in get_parquet_mtimes(gold_path).items()
            if "2024-02" not in name
        }

    gold_path = f"{tmp_path}/gold"
    gold.publish_marts(to_silver(bronze, zones), gold_path)
    mtimes_before = get_other_month_mtimes()
    gold.replace_month(
        to_silver(frame(spark, [*reissue, trip(JANUARY), trip(None)]), zones),
        gold_path,
        "2024-02",
    )

    assert get_other_month_mtimes() == mtimes_before
    expected = [("2024-01", "Credit card", 1, 12.0), *february, (None, None, 1, 12.0)]
    assert_same_rows(gold.PAYMENT_TYPE.read(spark, gold_path), expected)


@pytest.mark.parametrize("month", ["2024-2", "2024-13", "..", ""])
def test_replace_month_rejects_malformed_month(bronze, zones, tmp_path, month):
    with pytest.raises(ValueError):
        gold.replace_month(to_silver(bronze, zones), f"{tmp_path}/gold", month)


def test_compaction_preserves_rows_and_limits_file_size_and_count(
    spark, awkward, silver, tmp_path
):
    build_silver_view(spark, awkward).write.parquet(silver, partitionBy="delivery_id")
    mtimes_before = get_parquet_mtimes(silver)
    monthly_stats = compact_silver(
        spark, silver, f"{tmp_path}/compact", max_rows_per_file=200
    ).collect()
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "compact").rglob("*.parquet")
    ]

    assert_same_rows(
        read_stored_silver(spark, f"{tmp_path}/compact"),
        read_stored_silver(spark, silver),
    )
    assert max(row_counts) <= 200 and len(row_counts) == sum(
        row.file_count for row in monthly_stats
    )
    assert all(row.file_count <= 2 * -(-row.trip_count // 200) for row in monthly_stats)
    assert sum(row.trip_count for row in monthly_stats) == sum(row_counts) and None in [
        row.pickup_month for row in monthly_stats
    ]
    assert get_parquet_mtimes(silver) == mtimes_before


def test_compaction_of_duplicate_rows_uses_one_task_per_file(
    spark, zones, silver, tmp_path
):
    write_silver(frame(spark, [trip()] * 9000), zones, silver)
    compact_silver(spark, silver, f"{tmp_path}/compact", max_rows_per_file=1000)
    task_ids = [
        file.name.split("-")[1] for file in (tmp_path / "compact").rglob("*.parquet")
    ]
    assert len(task_ids) == len(set(task_ids)) == 10


@pytest.mark.parametrize(
    "target", ["{0}/silver/", "{0}/silver/compact", "{0}", "file://{0}/other/../silver"]
)
def test_compaction_rejects_target_overlapping_source(spark, silver, tmp_path, target):
    with pytest.raises(ValueError, match="apart"):
        compact_silver(spark, silver, target.format(tmp_path))


@pytest.mark.parametrize("by_month", [False, True])
def test_orphan_recovery_matches_full_rebuild_and_is_idempotent(
    spark, bronze, zones, silver, caplog, by_month
):
    write_silver(bronze, zones, silver, by_month=by_month)
    extended_zones = frame(spark, [*ZONES, zone(7, "New")], ZONE_SCHEMA)
    assert recover_orphans(bronze, extended_zones, silver).count() == 3
    assert "['2024-02', None]" in caplog.text
    assert_same_rows(
        read_stored_silver(spark, silver), recompute_silver(bronze, extended_zones)
    )

    mtimes_before = get_parquet_mtimes(silver)
    assert recover_orphans(bronze, extended_zones, silver).isEmpty()
    assert get_parquet_mtimes(silver) == mtimes_before


def test_orphan_recovery_completes_partial_append_of_duplicate_rows(
    spark, bronze, zones, silver
):
    write_silver(bronze, zones, silver)
    extended_zones = frame(spark, [*ZONES, zone(7, "New")], ZONE_SCHEMA)
    recompute_silver(
        frame(spark, [trip(dolocationid=7)]), extended_zones
    ).write.parquet(silver, mode="append")
    recover_orphans(bronze, extended_zones, silver)
    assert_same_rows(
        read_stored_silver(spark, silver), recompute_silver(bronze, extended_zones)
    )


def test_orphan_recovery_does_not_duplicate_trips_after_zone_rename(
    spark, zones, silver
):
    trips = [trip(vendorid=vendor) for vendor in range(4)]
    write_silver(frame(spark, trips[:3]), zones, silver)
    recover_orphans(
        frame(spark, trips), zones.withColumn("zone", lit("Renamed")), silver
    )
    expected = [(0, "Quay"), (1, "Quay"), (2, "Quay"), (3, "Renamed")]
    assert_same_rows(
        read_stored_silver(spark, silver).select("vendorid", "pu_zone"), expected
    )


@pytest.mark.parametrize("by_month", [False, True])
def test_restatement_matches_full_rebuild_and_is_idempotent(
    spark, bronze, zones, silver, by_month
):
    write_silver(bronze, zones, silver, by_month=by_month)
    january_mtimes = get_parquet_mtimes(f"{silver}/pickup_month=2024-01")
    renamed_zones = zones.withColumn("zone", nullif("zone", lit("quay ")))

    assert (
        sum(
            row.restated_count
            for row in restate_silver(renamed_zones, silver).collect()
        )
        == 4
    )
    assert_same_rows(
        read_stored_silver(spark, silver), recompute_silver(bronze, renamed_zones)
    )
    assert get_parquet_mtimes(f"{silver}/pickup_month=2024-01") == january_mtimes

    mtimes_before = get_parquet_mtimes(silver)
    assert (
        sum(
            row.restated_count
            for row in restate_silver(
                renamed_zones.filter("locationid <> 1"), silver
            ).collect()
        )
        == 0
    )
    assert get_parquet_mtimes(silver) == mtimes_before


def test_merge_rerun_restores_partition_missing_after_interruption(
    spark, tmp_path, stop_in
):
    def make_trips_df(*rows):
        return frame(spark, rows, TRIP_SCHEMA)

    table_path = f"{tmp_path}/trips"
    unchanged = [trip(JANUARY), trip(vendorid=2), trip(vendorid=2)]
    revised = [
        trip(dolocationid=4),
        trip(None, vendorid=None, tip_amount=5.0),
        trip(vendorid=3),
        trip(vendorid=3),
    ]
    replace_table(
        with_month(
            make_trips_df(*unchanged, trip(), trip(), trip(None, vendorid=None))
        ),
        table_path,
        MONTH,
    )
    january_mtimes = get_parquet_mtimes(f"{table_path}/pickup_month=2024-01")

    with stop_in("tripstrata.filesystem.move_folder", move_folder):
        merge_rides(make_trips_df(*revised), table_path)
    assert not Path(f"{table_path}/pickup_month=2024-02").exists()
    assert_same_rows(
        merge_rides(make_trips_df(*revised), table_path).drop("merge_action"),
        make_trips_df(*unchanged, *revised),
    )
    assert get_parquet_mtimes(f"{table_path}/pickup_month=2024-01") == january_mtimes


def test_merge_reports_actions_for_current_run_only(spark, tmp_path):
    table_path = f"{tmp_path}/trips"
    replace_table(
        with_month(
            frame(spark, [trip(JANUARY, vendorid=1), trip(vendorid=2)], TRIP_SCHEMA)
        ),
        table_path,
        MONTH,
    )
    merge_rides(frame(spark, [trip(JANUARY, vendorid=1)], TRIP_SCHEMA), table_path)
    merged = merge_rides(
        frame(spark, [trip(vendorid=2), trip(vendorid=3)], TRIP_SCHEMA), table_path
    )
    assert_same_rows(
        merged.select("vendorid", "merge_action"),
        [(1, "kept"), (2, "replaced"), (3, "inserted")],
    )


@pytest.mark.parametrize(
    "store",
    [
        lambda trips, zones, path: write_silver(trips, zones, path, by_month=True),
        lambda trips, zones, path: write_silver(
            trips, zones, f"{path}/batch_id=0", by_month=True
        ),
        lambda trips, zones, path: replace_table(trips, path),
        lambda trips, zones, path: replace_table(trips, path, "vendorid"),
        lambda trips, zones, path: replace_table(
            with_month(trips).drop("tip_amount"), path, MONTH
        ),
    ],
    ids=["silver", "silver by batch", "flat", "by vendor", "other columns"],
)
def test_merge_rejects_incompatible_tables_without_modifying_files(
    bronze, zones, silver, tmp_path, store
):
    store(bronze, zones, silver)
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(ValueError, match="partitioned by|plain trips"):
        merge_rides(bronze, silver)
    assert get_parquet_mtimes(tmp_path) == mtimes_before
