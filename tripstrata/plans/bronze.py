"""Bronze ingestion: load each trip file exactly once, from a fetch log or a plain directory.

Each batch writes a new `batch_id=N` partition, with a `source_file=...` subpartition per file, and then
commits to the ledger. If a run fails before the commit, its files stay pending and the next run overwrites
the same batch, so no records are duplicated.
"""

import hashlib
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, when
from pyspark.sql.types import StructField, StructType

from tripstrata import filesystem
from tripstrata.functions.money import rounded_sum
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import (
    aggregate_by_month,
    collect_partitions,
    first_per_key,
    null_safe_isin,
    last_per_key,
    row_count,
)
from tripstrata.plans.silver import filter_by_pickup_month, with_month
from tripstrata.schema import (
    DELIVERED_TRIP_SCHEMA,
    LONG,
    MONTH,
    PICKUP_TIME,
    TEXT,
    TRIP_SCHEMA,
    schema_of,
)
from tripstrata.session import bounded_splits
from tripstrata.sinks.journal import Journal
from tripstrata.sinks.parquet import replace_table, archive_folders
from tripstrata.sources.layouts import list_files, read_files
from tripstrata.sources.parquet import (
    create_local_dataframe,
    create_empty_dataframe,
    read_if_present,
    read_partitions,
    validate_partitioning,
)

log = logging.getLogger(__name__)

# Identifies one ingested version of a file. Prefixed with the file's first batch ID, so it sorts by first ingestion.
SOURCE_FILE = "source_file"
LEDGER_SCHEMA = schema_of(file_name=TEXT, delivery_id=LONG, source_file=TEXT)
SOURCED_TRIP_SCHEMA = StructType([*TRIP_SCHEMA, StructField(SOURCE_FILE, TEXT)])


@dataclass(frozen=True)
class LedgerEntry:
    """One ingestion batch: its `files` (see `LEDGER_SCHEMA`) and the partitions or month that they replace."""

    batch_id: int
    files: list[dict]
    replaced: list[str] = field(default_factory=list)
    reissued_month: str | None = None

    @property
    def folder(self) -> str:
        return f"batch_id={self.batch_id}"

    def table(self, bronze_path: str) -> str:
        """Return the table path. Reissues use a hidden table so direct readers of bronze never see a month twice."""
        return f"{bronze_path}/_reissues" if self.reissued_month else bronze_path


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the ingested records, excluding reissues."""
    return read_if_present(spark, bronze_path, DELIVERED_TRIP_SCHEMA)


def read_ledger_entries(spark: SparkSession, bronze_path: str) -> list[LedgerEntry]:
    return Journal(bronze_path, LedgerEntry).read(spark)


def read_ledger(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return the files currently in bronze, each with its delivery ID, if any."""
    return _get_current_files(spark, read_ledger_entries(spark, bronze_path))


def read_current_trips(
    spark: SparkSession, bronze_path: str, ledger: Sequence[LedgerEntry], since: int = 0
) -> DataFrame:
    """Read non-superseded trips with their source file and month. Batches before `since` are not scanned."""
    trips = create_empty_dataframe(spark, SOURCED_TRIP_SCHEMA)
    for table_path in {entry.table(bronze_path) for entry in ledger[since:]}:
        partitions = [
            entry.folder
            for entry in ledger[since:]
            if entry.table(bronze_path) == table_path
        ]
        trips = trips.union(
            read_partitions(spark, table_path, partitions, SOURCED_TRIP_SCHEMA)
        )
    return with_month(trips).filter(~is_superseded(ledger))


def is_superseded(ledger: Sequence[LedgerEntry]) -> Column:
    """Return a predicate on `source_file` and `pickup_month` that matches rows replaced by a refetch or reissue."""
    superseded = null_safe_isin(
        SOURCE_FILE,
        [
            partition.rpartition("=")[2]
            for entry in ledger
            for partition in entry.replaced
        ],
    )
    reissues = {
        entry.reissued_month: _format_batch_id(entry.batch_id)
        for entry in ledger
        if entry.reissued_month
    }
    if reissues:
        reissue_batch_id = map_from_arrays(
            lit(list(reissues)), lit(list(reissues.values()))
        )[col(MONTH)]
        superseded |= col(SOURCE_FILE) < coalesce(reissue_batch_id, lit(""))
    return superseded


def ingest_deliveries(
    deliveries: DataFrame,
    records: DataFrame,
    bronze_path: str,
    take_refetches: bool = False,
) -> int:
    """Ingest the earliest successful fetch of each file not yet in bronze, and return the number of files ingested.

    With `take_refetches`, the latest successful fetch is used and replaces the version in bronze. Replaced records
    are archived under `BRONZE.previous`. All pending files are ingested in one scan of `records`. Failed and
    truncated fetches are skipped, and their files stay pending until a later fetch succeeds.
    """
    spark = deliveries.sparkSession
    ledger = _recover_ledger(spark, bronze_path)
    selected_fetches = _select_complete_fetches(
        deliveries, last_per_key if take_refetches else first_per_key
    )
    join_keys = ["file_name", "delivery_id"] if take_refetches else ["file_name"]
    new_fetches = selected_fetches.join(
        _get_current_files(spark, ledger), join_keys, "left_anti"
    )
    pending = dict(
        sorted(collect_partitions(new_fetches.select("file_name", "delivery_id")))
    )
    if pending:
        first_batch_ids, partitions = {}, {}
        for entry, file in _list_file_versions(ledger):
            first_batch_ids.setdefault(file["file_name"], entry.batch_id)
            partitions[file["file_name"]] = (
                f"{entry.folder}/{SOURCE_FILE}={file[SOURCE_FILE]}"
            )
        files = [
            _build_file_entry(name, first_batch_ids.get(name, len(ledger)), delivery_id)
            for name, delivery_id in pending.items()
        ]
        replaced = [partitions[name] for name in pending if name in partitions]
        # Unlike the join, this filter is pushed down to the scan, which then skips records from earlier days.
        records = records.filter(
            col("delivery_id").between(min(pending.values()), max(pending.values()))
        )
        source_files_df = broadcast_if_small(
            create_local_dataframe(spark, files, LEDGER_SCHEMA).drop("file_name")
        )
        _commit(
            records.join(source_files_df, "delivery_id"),
            bronze_path,
            LedgerEntry(len(ledger), files, replaced),
        )
    log.info("bronze: %d files landed", len(pending))
    return len(pending)


def ingest_published_files(spark: SparkSession, source: str, bronze_path: str) -> int:
    """Ingest Parquet files from a directory or glob whose names are not yet in bronze, and return their count.

    No fetch log is required, and all historical schemas are supported. An unreadable file fails the batch.
    """
    ledger = _recover_ledger(spark, bronze_path)
    ingested_names = {file["file_name"] for _, file in _list_file_versions(ledger)}
    pending = {
        path: _build_file_entry(name, len(ledger))
        for name, path in list_files(spark, source).items()
        if name not in ingested_names
    }
    if pending:
        _commit(
            _read_published(spark, pending),
            bronze_path,
            LedgerEntry(len(ledger), list(pending.values())),
        )
    log.info("bronze: %d files landed", len(pending))
    return len(pending)


def ingest_reissue(
    spark: SparkSession, source: str, month: str, bronze_path: str
) -> None:
    """Ingest corrected files for a month (yyyy-MM), unless the same files were already ingested as its reissue.

    Their trips for that month supersede those of all previously ingested files. Rows outside the month are ignored.
    """
    ledger = _recover_ledger(spark, bronze_path)
    versioned_names = {
        path: f"{name}@{filesystem.get_file_signature(spark, path)}"
        for name, path in list_files(spark, source).items()
    }
    if not versioned_names:
        raise FileNotFoundError(f"the reissue {source} has no files")
    previous_reissues = (
        [file["file_name"] for file in entry.files]
        for entry in ledger
        if entry.reissued_month == month
    )
    if list(versioned_names.values()) not in previous_reissues:
        pending = {
            path: _build_file_entry(name, len(ledger))
            for path, name in versioned_names.items()
        }
        entry = LedgerEntry(len(ledger), list(pending.values()), reissued_month=month)
        _commit(
            filter_by_pickup_month(_read_published(spark, pending), month),
            bronze_path,
            entry,
        )
        log.info("bronze: a reissue of %s landed", month)


def build_ingestion_report(
    deliveries: DataFrame, records: DataFrame, bronze_path: str
) -> DataFrame:
    """Report each fetch's outcome (landed, skipped or failed) with its source and bronze row counts."""
    spark = deliveries.sparkSession
    ingested_df = read_ledger(spark, bronze_path).select(
        "delivery_id", lit("landed").alias("action")
    )
    source_counts = records.groupBy("delivery_id").agg(
        row_count().alias("rows_offered")
    )
    bronze_counts = (
        read_bronze(spark, bronze_path)
        .groupBy("delivery_id")
        .agg(row_count().alias("rows_landed"))
    )
    action = coalesce("action", when(fetch_succeeded(), "skipped"), lit("failed"))
    return (
        deliveries.join(ingested_df, "delivery_id", "left")
        .join(source_counts, "delivery_id", "left")
        .join(bronze_counts, "delivery_id", "left")
        .select(
            "delivery_id",
            "file_name",
            action.alias("action"),
            "rows_offered",
            "rows_landed",
        )
        .fillna(0, ["rows_offered", "rows_landed"])
    )


def summarize_delivery_months(records: DataFrame) -> DataFrame:
    """Return the row count, pickup time range and revenue of bronze records by delivery and month."""
    summary_df = aggregate_by_month(
        records,
        ["delivery_id"],
        row_count().alias("row_count"),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        rounded_sum("total_amount").alias("total_amount"),
    )
    return summary_df.select(
        "delivery_id", MONTH, "row_count", "first_pickup", "last_pickup", "total_amount"
    )


def first_complete_fetches(deliveries: DataFrame) -> DataFrame:
    """Return the `file_name`, `fetched_at` and `delivery_id` of each file's earliest successful fetch."""
    return _select_complete_fetches(deliveries, first_per_key)


def fetch_succeeded() -> Column:
    return col("status").eqNullSafe("ok")


def _select_complete_fetches(deliveries: DataFrame, deduplicate) -> DataFrame:
    successful_df = deliveries.filter(fetch_succeeded()).select(
        "file_name", "fetched_at", "delivery_id"
    )
    return deduplicate(successful_df, ["file_name"], ["fetched_at", "delivery_id"])


def _recover_ledger(spark: SparkSession, bronze_path: str) -> list[LedgerEntry]:
    """Finish archiving any partitions replaced by an interrupted run, and return the ledger."""
    ledger = read_ledger_entries(spark, bronze_path)
    validate_partitioning(spark, bronze_path, "batch_id")
    for entry in ledger[-1:]:
        archive_folders(spark, bronze_path, entry.replaced)
    return ledger


def _commit(records: DataFrame, bronze_path: str, entry: LedgerEntry) -> None:
    with bounded_splits(records.sparkSession):
        replace_table(
            records, f"{entry.table(bronze_path)}/{entry.folder}", SOURCE_FILE
        )
    Journal(bronze_path, LedgerEntry).commit(records.sparkSession, entry)
    archive_folders(records.sparkSession, bronze_path, entry.replaced)


def _list_file_versions(
    ledger: Sequence[LedgerEntry],
) -> list[tuple[LedgerEntry, dict]]:
    """List all ingested file versions, oldest first, excluding reissues."""
    return [
        (entry, file)
        for entry in ledger
        if not entry.reissued_month
        for file in entry.files
    ]


def _get_current_files(spark: SparkSession, ledger: Sequence[LedgerEntry]) -> DataFrame:
    latest = {file["file_name"]: file for _, file in _list_file_versions(ledger)}
    return create_local_dataframe(spark, list(latest.values()), LEDGER_SCHEMA)


def _read_published(spark: SparkSession, files: dict[str, dict]) -> DataFrame:
    source_file_ids = {path: file[SOURCE_FILE] for path, file in files.items()}
    return read_files(spark, source_file_ids, SOURCE_FILE).select(
        lit(None).cast(LONG).alias("delivery_id"), "*"
    )


def _build_file_entry(
    file_name: str, first_batch_id: int, delivery_id: int | None = None
) -> dict:
    """Build a file's ledger record. The partition value is safe on any file system, and a hash prevents collisions."""
    safe_name = re.sub("[^A-Za-z0-9._-]", "_", file_name)[-80:]
    version_hash = hashlib.sha256(f"{delivery_id} {file_name}".encode()).hexdigest()[
        :24
    ]
    return dict(
        zip(
            LEDGER_SCHEMA.names,
            (
                file_name,
                delivery_id,
                f"{_format_batch_id(first_batch_id)}-{safe_name}-{version_hash}",
            ),
        )
    )


def _format_batch_id(batch_id: int) -> str:
    return f"{batch_id:08d}"
