"""Test that the daily run updates only changed data and keeps silver and gold equal to a full rebuild."""

import logging
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    LEGACY_SCHEMA,
    get_parquet_mtimes,
    delivery,
    frame,
    trip,
    write_file,
)
from tripstrata.plans import gold
from tripstrata.plans.bronze import read_bronze
from tripstrata.plans.daily import Lake, Sources, run_daily
from tripstrata.plans.silver import to_silver, write_silver
from tripstrata.schema import (
    DELIVERY_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    TRIP_SCHEMA,
    ZONE_UPDATE_SCHEMA,
)
from tripstrata.sources.parquet import read_with_schema

JANUARY = datetime(2024, 1, 31, 23, 59, 59)
MARCH = datetime(2024, 3, 1)
RECORDS = [
    trip(),
    trip(dolocationid=3),
    trip(delivery_id=2),
    trip(delivery_id=3),
    trip(JANUARY, delivery_id=3),
]
# Points where a failure can leave a run partially complete, in execution order.
FAILURE_POINTS = (
    "plans.bronze.Journal.commit",
    "plans.daily.load_zones",
    "plans.daily.update_silver",
    "plans.refresh.monthly_totals",
    "plans.refresh.Journal.commit",
    "plans.daily.update_gold",
    "plans.refresh.write_marts",
)


class DailyRunEnvironment:
    """Test directory containing the source files and data lake for a daily run."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.lake = Lake.under(f"{base_dir}/lake")
        self.sources = Sources(
            f"{base_dir}/published files", lookup=f"{base_dir}/zones.csv"
        )
        self.list_zones(1, 2)

    def list_zones(self, *zone_ids: int) -> None:
        (self.folder / "zones.csv").write_text(
            "Zone,LocationID\n" + "".join(f"Zone {n},{n}\n" for n in zone_ids)
        )

    def publish(self, name: str, rows: list[dict], schema=TRIP_SCHEMA) -> None:
        write_file(self.folder / "published files" / name, rows, schema)

    def fetch(self, file_names: str, records: list[dict] = RECORDS, **options) -> None:
        """Switch the source to a delivery log with one delivery per character of `file_names`."""
        deliveries = [
            delivery(delivery_id, name)
            for delivery_id, name in enumerate(file_names, 1)
        ]
        deliveries_path = write_file(
            self.folder / "fetches.parquet", deliveries, DELIVERY_SCHEMA
        )
        records = write_file(self.folder / "records.parquet", records)
        self.sources = replace(
            self.sources, records=records, deliveries=deliveries_path, **options
        )

    def reissue_february(self, rows: list[dict]) -> None:
        reissue_path = write_file(self.folder / "reissue.parquet", rows, TRIP_SCHEMA)
        self.sources = replace(self.sources, reissues={"2024-02": reissue_path})

    def run(self) -> None:
        run_daily(self.spark, self.sources, self.lake)

    def run_and_expect(self, active_trips: list[dict]) -> None:
        self.run()
        expected = to_silver(
            frame(self.spark, active_trips), self.lake.zones.read(self.spark)
        ).select(*SILVER_COLUMNS)
        assert_same_rows(
            read_with_schema(self.spark, self.lake.silver, SILVER_SCHEMA), expected
        )
        gold.publish_marts(expected, f"{self.folder}/fresh")
        assert_same_rows(
            *(
                gold.read_marts(self.spark, path)
                for path in (self.lake.gold, f"{self.folder}/fresh")
            )
        )

    def files(self, path_substring: str = "") -> set[tuple[str, int]]:
        return {
            file
            for file in get_parquet_mtimes(self.folder / "lake").items()
            if path_substring in file[0]
        }


@pytest.fixture
def site(spark, tmp_path) -> DailyRunEnvironment:
    return DailyRunEnvironment(spark, tmp_path)


def test_failed_stage_blocks_downstream_stages_and_rerun_resumes(site, stop_in):
    site.fetch("aa")
    for stage in FAILURE_POINTS:
        with stop_in(f"tripstrata.{stage}"):
            site.run()
        assert not Path(site.lake.gold).exists()
    silver_files = site.files("silver")
    site.run_and_expect(RECORDS[:2])
    assert site.files("silver") == silver_files
    assert gold.PAYMENT_TYPE.read(site.spark, site.lake.gold).collect() == [
        ("2024-02", "Credit card", 1, 12.0)
    ]
    assert {path.name for path in Path(site.lake.gold).iterdir()} == {
        mart.name for mart in gold.MARTS
    }

    site.list_zones(3)
    site.run_and_expect(RECORDS[:2])


def test_incremental_run_reads_only_new_file_after_lake_is_copied(
    site, tmp_path, caplog
):
    site.fetch("aa")
    site.run()
    shutil.copytree(tmp_path / "lake", tmp_path / "copy")
    site.lake = Lake.under(f"{tmp_path}/copy")
    mtimes_before = get_parquet_mtimes(site.lake.silver)
    caplog.set_level(logging.INFO, "tripstrata")
    site.fetch("aab")
    site.run_and_expect([*RECORDS[:2], *RECORDS[3:]])
    assert "batch_id=1: 2 rows read" in caplog.text
    assert mtimes_before.items() < get_parquet_mtimes(site.lake.silver).items()


def test_ingests_files_once_across_schema_versions_and_fails_on_corrupt_file(site):
    site.publish("2024-02 [é].parquet", [trip(), trip()])
    site.run_and_expect([trip(), trip()])
    files_before = site.files()
    site.publish("2024-02 [é].parquet", [trip(vendorid=9)])
    site.run()
    assert site.files() == files_before

    site.publish(
        "old/2024-01.parquet",
        [trip(JANUARY), trip(JANUARY, passenger_count=1.5)],
        LEGACY_SCHEMA,
    )
    # Simulate an HTML error page saved under a Parquet file name.
    (site.folder / "published files" / "2024-03.parquet").write_text(
        "<html>Try again later</html>"
    )
    with pytest.raises(Exception, match="2024-03.parquet"):
        site.run()
    site.publish("2024-03.parquet", [trip(MARCH)])
    site.run_and_expect([trip(), trip(), trip(JANUARY, airport_fee=None), trip(MARCH)])
    assert files_before < site.files()


def test_new_zone_backfills_only_trips_that_reference_it(site, caplog):
    caplog.set_level(logging.INFO, "tripstrata")
    rows = [
        trip(JANUARY),
        trip(),
        trip(dolocationid=3),
        trip(None, pulocationid=3, dolocationid=4),
    ]
    site.publish(
        "a.parquet",
        [*rows, trip(dolocationid=3, passenger_count=None), trip(pulocationid=None)],
    )
    site.run()
    for batch_id, (new_zone, rows_read) in enumerate([(3, 2), (4, 1)], 1):
        unchanged_files = site.files("silver") | site.files("=2024-01")
        site.list_zones(new_zone)
        site.run_and_expect(rows)
        assert (
            f"batch_id={batch_id}: {rows_read} rows read, {rows_read} with a passenger count, 1 kept"
            in caplog.text
        )
        assert unchanged_files < site.files()


def test_reissue_persists_across_runs_and_zone_backfill_skips_superseded_rows(site):
    site.publish("a.parquet", [trip(JANUARY), trip(), trip(dolocationid=3)])
    site.run()
    january_files = site.files("=2024-01")
    corrected = [trip(vendorid=2), trip(vendorid=2, dolocationid=3)]
    site.reissue_february([*corrected, trip(MARCH), trip(None)])
    site.run_and_expect([trip(JANUARY), *corrected])
    files_before = site.files()
    site.run()
    assert site.files() == files_before

    site.sources = replace(site.sources, reissues=None)
    site.publish("stragglers.parquet", [trip(vendorid=3)])
    site.list_zones(3)
    site.run_and_expect([trip(JANUARY), *corrected, trip(vendorid=3)])
    site.reissue_february([])
    site.run_and_expect([trip(JANUARY)])
    assert site.files("=2024-01") == january_files


def test_refetch_replaces_file_in_all_layers_despite_repeated_failures(
    spark, site, stop_in
):
    old = [trip(), trip(JANUARY), trip(None), trip(dolocationid=3), trip(delivery_id=3)]
    unchanged = [trip(delivery_id=2), trip(MARCH, delivery_id=2)]
    new = [trip(delivery_id=4, payment_type=2)]
    site.fetch("abcac", old + unchanged + new)
    site.run_and_expect(old + unchanged)
    unchanged_files = site.files("=2024-03") | site.files("-b-")

    site.fetch("abcac", old + unchanged + new, take_refetches=True)
    for stage in (
        FAILURE_POINTS[0],
        "filesystem.move_folder",
        *FAILURE_POINTS[1:],
        "filesystem.touch",
    ):
        with stop_in(f"tripstrata.{stage}"):
            site.run()
    site.list_zones(3)
    site.run_and_expect(unchanged + new)
    assert_same_rows(
        read_bronze(spark, site.lake.bronze), frame(spark, unchanged + new)
    )
    assert unchanged_files < (final_files := site.files())
    site.run()
    assert site.files() == final_files


@pytest.fixture
def spread(site, setting) -> list[dict]:
    """Return records for six deliveries of one month, with the first four ingested, two per silver file."""
    setting("spark.sql.files.openCostInBytes", "20m")
    setting("spark.sql.files.minPartitionNum", "1")
    records = [
        trip(delivery_id=delivery_id, tip_amount=2.0**delivery_id)
        for delivery_id in range(1, 7)
    ]
    site.fetch("abcd", records)
    site.run()
    assert len(site.files("silver/batch_id=0")) == 2
    return records


def test_refetch_rewrites_only_silver_files_with_superseded_delivery(
    site, spread, stop_in, caplog
):
    caplog.set_level(logging.INFO, "tripstrata")
    files_before = site.files("silver/batch_id=0")
    site.fetch("abcda", spread, take_refetches=True)
    with stop_in("tripstrata.plans.daily.update_gold"):
        site.run()
    site.run_and_expect(spread[1:5])
    assert "batch_id=1: 2 rows read" in caplog.text
    assert len(files_before & site.files()) == 1

    site.fetch("abcdab", spread)
    site.run_and_expect(spread[2:])
    site.reissue_february([])
    site.run_and_expect([])


def test_refetch_replaces_whole_partition_when_totals_lack_file_names(site, spread):
    for file in Path(site.lake.silver, "_totals").rglob("*.parquet"):
        pq.write_table(pq.ParquetFile(file).read().drop_columns("silver_file"), file)
        file.with_name(f".{file.name}.crc").unlink()
    site.fetch("abcda", spread, take_refetches=True)
    site.run_and_expect(spread[1:5])
    assert not site.files("silver/batch_id=0")


def test_refetch_of_earlier_file_does_not_revert_reissue(site):
    records = [trip(), trip(JANUARY), trip(delivery_id=2), trip(MARCH, delivery_id=2)]
    site.fetch("aa", records)
    site.reissue_february([trip(vendorid=2)])
    site.run_and_expect([trip(JANUARY), trip(vendorid=2)])
    site.fetch("aa", records, take_refetches=True)
    site.run_and_expect([trip(MARCH), trip(vendorid=2)])


def test_refuses_to_modify_silver_table_from_another_writer(spark, site, zones):
    write_silver(frame(spark, [trip()]), zones, site.lake.silver)
    files_before = site.files("silver")
    site.publish("a.parquet", [trip(JANUARY)])
    with pytest.raises(RuntimeError, match="another writer"):
        site.run()
    assert site.files("silver") == files_before


def test_supports_sources_and_lake_on_hadoop_filesystem(spark, site, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./site", tmp_path.as_uri()
    )
    remote_uri = "viewfs://store/site"
    site.publish("a.parquet", [trip(JANUARY, dolocationid=3), trip()])
    site.reissue_february([trip(vendorid=2)])
    site.lake = Lake.under(f"{remote_uri}/lake")
    site.sources = Sources(
        f"{remote_uri}/published files", lookup=f"{remote_uri}/zones.csv"
    )
    site.run()
    site.list_zones(3)
    site.sources = replace(
        site.sources, reissues={"2024-02": f"{remote_uri}/reissue.parquet"}
    )
    site.run_and_expect([trip(JANUARY, dolocationid=3), trip(vendorid=2)])
