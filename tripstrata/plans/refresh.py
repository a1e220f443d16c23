"""Incrementally propagate changes in bronze and the zone dimension to silver and gold.

Each run appends one batch to silver, partitioned as `batch_id=N/pickup_month=M`. Every row records its `source_file`.
Hidden side tables hold each batch's per-file totals, orphans (trips with an unknown zone) and zone snapshot.

Data files are immutable. A file containing a superseded trip, or a partition referencing a zone whose attributes have
changed, is retired: its valid rows are rewritten into the new batch, and it is archived to `SILVER.previous`.
"""

import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tripstrata import filesystem
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import (
    compare_key_counts,
    collect_partition_values,
    collect_partitions,
    null_safe_isin,
)
from tripstrata.plans.bronze import (
    SOURCE_FILE,
    LedgerEntry,
    is_superseded,
    read_ledger_entries,
    read_current_trips,
)
from tripstrata.plans.gold import MARTS, TOTALS_SCHEMA, monthly_totals, write_marts
from tripstrata.plans.silver import store_judged, with_month
from tripstrata.schema import (
    LONG,
    MONTH,
    MONTHLY_SILVER_SCHEMA,
    ROUTE_KEY,
    TEXT,
    ZONE_KEY,
    ZONE_SCHEMA,
    schema_of,
)
from tripstrata.session import bounded_splits
from tripstrata.sinks.batches import claim_table
from tripstrata.sinks.journal import Journal
from tripstrata.sinks.parquet import replace_partitions, replace_table, archive_folders
from tripstrata.sources.parquet import (
    create_empty_dataframe,
    read_with_schema,
    read_partitions,
)
from tripstrata.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_TOTALS = "_totals/monthly"
_ORPHANS = "_orphans/trips"
_ZONES = "_zones/used"
_ROW_SCHEMA = StructType([*MONTHLY_SILVER_SCHEMA, *schema_of(source_file=TEXT)])
_SILVER_FILE = "silver_file"
_TOTALS_SCHEMA = StructType(
    [*TOTALS_SCHEMA, *schema_of(source_file=TEXT, silver_file=TEXT)]
)
# Spark's directory name for a null partition value.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class SilverBatch:
    """An entry in the silver journal.

    As of this batch, silver reflects the first `landings` entries of the bronze ledger and the zone snapshot stored
    with batch `zones_since`. All unresolved orphans are in that batch or a later one. `written` lists the partitions
    this batch added, and `retired` lists the partitions and individual files it removed.
    """

    batch_id: int
    version: str
    landings: int
    zones_since: int
    written: list[str]
    retired: list[str]


def update_silver(
    spark: SparkSession, bronze_path: str, zones: DataFrame, silver_path: str
) -> None:
    """Incrementally update silver to match a full rebuild from the current trips and zones, and log the row counts."""
    ledger = read_ledger_entries(spark, bronze_path)
    journal = Journal(silver_path, SilverBatch)
    batches = journal.read(spark)
    zones = zones.select(*ZONE_SCHEMA.names).to(ZONE_SCHEMA)
    claim_table(spark, silver_path, "daily-run")
    batch_id = len(batches)
    last_batch = batches[-1] if batches else None
    trips = read_current_trips(
        spark, bronze_path, ledger, since=last_batch.landings if last_batch else 0
    )
    zones_since, retired = batch_id, []
    if last_batch:
        if len(ledger) < last_batch.landings:
            raise RuntimeError(
                f"{silver_path} was built from another bronze table than {bronze_path}"
            )
        archive_folders(spark, silver_path, last_batch.retired)
        zone_diff = _diff_zones(
            zones, f"{silver_path}/{_ZONES}/batch_id={last_batch.zones_since}"
        )
        if zone_diff is None and len(ledger) == last_batch.landings:
            log.info("%s: no new files or zones", silver_path)
            return
        zones_since = last_batch.zones_since if zone_diff is None else batch_id
        retired, to_reprocess = _find_rows_to_reprocess(
            spark, silver_path, batches, ledger, zone_diff
        )
        trips = trips.unionByName(to_reprocess.select(*trips.columns))

    written = _write_batch(
        trips, zones, silver_path, batch_id, with_zones=zones_since == batch_id
    )
    journal.commit(
        spark,
        SilverBatch(
            batch_id, uuid.uuid4().hex, len(ledger), zones_since, written, retired
        ),
    )
    archive_folders(spark, silver_path, retired)


def update_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Refresh all marts from silver's stored totals, rewriting only the months changed since the last publish.

    Marts not published from this silver table are fully replaced. Emptied months are archived to `GOLD.previous`.
    """

    def get_markers(batch: SilverBatch) -> list[str]:
        return [f"{mart.path(gold_path)}/_published/{batch.version}" for mart in MARTS]

    batches = Journal(silver_path, SilverBatch).read(spark)
    pending = list(
        takewhile(
            lambda batch: not all(
                map(partial(filesystem.exists, spark), get_markers(batch))
            ),
            batches[::-1],
        )
    )
    if not pending:
        return
    active_partitions = _get_active_partitions(batches)
    if len(pending) == len(batches):
        write_marts(
            _read_totals(spark, silver_path, batches, active_partitions), gold_path
        )
    else:
        stale_months = {
            _month_folder(path)
            for batch in pending
            for path in (*batch.written, *batch.retired)
        }
        partitions = [
            partition
            for partition in active_partitions
            if _month_folder(partition) in stale_months
        ]
        write_marts(
            _read_totals(spark, silver_path, batches, partitions),
            gold_path,
            write=replace_partitions,
        )
        to_archive = [
            f"{mart.name}/{month}"
            for mart in MARTS
            for month in stale_months - set(map(_month_folder, partitions))
        ]
        archive_folders(spark, gold_path, to_archive, batches[-1].version)
    for marker in get_markers(batches[-1]):
        filesystem.touch(spark, marker)


def _diff_zones(zones: DataFrame, snapshot_path: str) -> DataFrame | None:
    """Return the rows that differ between the stored snapshot and the current zones, or None if they are equal."""
    counts = compare_key_counts(
        read_with_schema(zones.sparkSession, snapshot_path, ZONE_SCHEMA),
        zones,
        ZONE_SCHEMA.names,
    )
    zone_diff = counts.filter("old_copies <> new_copies")
    return None if zone_diff.isEmpty() else materialize(zone_diff, "zone-changes")


def _find_rows_to_reprocess(
    spark: SparkSession,
    silver_path: str,
    batches: list[SilverBatch],
    ledger: list[LedgerEntry],
    zone_diff: DataFrame | None,
) -> tuple[list[str], DataFrame]:
    """Return the partitions and files to retire and their still-current trips, plus the orphans if zones changed."""
    active_partitions = _get_active_partitions(batches)
    superseded = is_superseded(ledger)
    schema = _with_batch_id_field(_ROW_SCHEMA)
    # Maps each stale partition or file to whether it is fully superseded, in which case it need not be read.
    stale_paths = {}
    if (
        zone_diff is not None
        and not (changed_zones := zone_diff.filter("old_copies > 0")).isEmpty()
    ):
        trip_zones = read_partitions(
            spark, silver_path, active_partitions, schema
        ).withColumn(ZONE_KEY, explode(array(*ROUTE_KEY)))
        affected = trip_zones.join(
            broadcast_if_small(changed_zones), ZONE_KEY, "left_semi"
        )
        stale_paths |= dict.fromkeys(
            collect_partition_values(affected, _partition_path()), False
        )
    if any(
        entry.replaced or entry.reissued_month
        for entry in ledger[batches[-1].landings :]
    ):
        stale_paths |= _find_superseded_paths(
            _read_totals(spark, silver_path, batches, active_partitions),
            superseded,
            undivided=stale_paths,
        )

    rows = read_partitions(
        spark,
        silver_path,
        [
            path
            for path, fully_superseded in stale_paths.items()
            if not fully_superseded
        ],
        schema,
    )
    if zone_diff is not None:
        orphan_dirs = [
            f"batch_id={batch.batch_id}" for batch in batches[batches[-1].zones_since :]
        ]
        rows = rows.union(
            with_month(
                read_partitions(spark, f"{silver_path}/{_ORPHANS}", orphan_dirs, schema)
            )
        )
    return sorted(stale_paths), rows.filter(~superseded)


def _find_superseded_paths(
    totals: DataFrame, superseded: Column, undivided: Collection[str]
) -> dict[str, bool]:
    """Map each file containing superseded trips to whether all of its trips are superseded.

    A partition is returned in place of its files if all of them are affected or if it is listed in `undivided`.
    """
    file_status = totals.groupBy(
        _partition_path().alias("folder"), _file_path().alias("file")
    ).agg(bool_and(superseded).alias("wholly"), bool_or(superseded).alias("some"))
    retire_partition = bool_and("some").over(
        Window.partitionBy("folder")
    ) | null_safe_isin("folder", undivided)
    paths = file_status.withColumn(
        "part", when(retire_partition, col("folder")).otherwise(col("file"))
    )
    path_status = paths.groupBy("part").agg(
        bool_and("wholly"), bool_or("some").alias("some")
    )
    return dict(collect_partitions(path_status.filter("some").drop("some")))


def _write_batch(
    trips: DataFrame,
    zones: DataFrame,
    silver_path: str,
    batch_id: int,
    with_zones: bool,
) -> list[str]:
    """Write a batch with its totals and orphans in a single scan of `trips`, and return its partitions."""
    spark = trips.sparkSession
    batch_dir = f"batch_id={batch_id}"

    def write_rows(validated: DataFrame) -> None:
        # Write the few orphans as an extra partition, which is then moved to the hidden orphans table.
        partition_value = when(isnull("reason"), col(MONTH)).otherwise("orphans")
        rows = validated.dropna(subset=["passenger_count", *ROUTE_KEY]).withColumn(
            MONTH, partition_value
        )
        with bounded_splits(spark):
            replace_table(
                rows.select(*_ROW_SCHEMA.names), f"{silver_path}/{batch_dir}", MONTH
            )

    # This also clears any orphans left by an interrupted attempt at this batch.
    side_tables = {_ORPHANS: create_empty_dataframe(spark, _ROW_SCHEMA).drop(MONTH)} | (
        {_ZONES: zones} if with_zones else {}
    )
    writes = [
        partial(replace_table, df, f"{silver_path}/{name}/{batch_dir}")
        for name, df in side_tables.items()
    ]
    run_concurrently(
        spark,
        [
            partial(
                store_judged, trips, zones, write_rows, f"{silver_path}/{batch_dir}"
            ),
            *writes,
        ],
    )
    filesystem.move_folder(
        spark,
        f"{silver_path}/{batch_dir}/{MONTH}=orphans",
        f"{silver_path}/{_ORPHANS}/{batch_dir}",
    )

    batch_rows = read_with_schema(spark, f"{silver_path}/{batch_dir}", _ROW_SCHEMA)
    batch_rows = batch_rows.withColumn(_SILVER_FILE, col("_metadata.file_name"))
    totals = monthly_totals(batch_rows, also_by=[SOURCE_FILE, _SILVER_FILE])
    replace_table(
        totals.select(*_TOTALS_SCHEMA.names), f"{silver_path}/{_TOTALS}/{batch_dir}"
    )
    partition_dirs = filesystem.glob_paths(
        spark, f"{silver_path}/{batch_dir}/{MONTH}=*"
    )
    return [f"{batch_dir}/{path.rpartition('/')[2]}" for path in partition_dirs]


def _read_totals(
    spark: SparkSession,
    silver_path: str,
    batches: Sequence[SilverBatch],
    partitions: Collection[str],
) -> DataFrame:
    """Read the stored totals for the given silver partitions, excluding files retired by `batches`."""
    batch_dirs = {partition.partition("/")[0] for partition in partitions}
    totals = read_partitions(
        spark,
        f"{silver_path}/{_TOTALS}",
        batch_dirs,
        _with_batch_id_field(_TOTALS_SCHEMA),
    )
    retired_files = [
        path
        for batch in batches
        for path in batch.retired
        if path.rpartition("/")[0] in partitions
    ]
    return totals.filter(
        null_safe_isin(_partition_path(), partitions)
        & ~null_safe_isin(_file_path(), retired_files)
    )


def _with_batch_id_field(schema: StructType) -> StructType:
    return StructType([*schema, *schema_of(batch_id=LONG)])


def _get_active_partitions(batches: Sequence[SilverBatch]) -> set[str]:
    written = {partition for batch in batches for partition in batch.written}
    return written.difference(*(batch.retired for batch in batches))


def _partition_path() -> Column:
    """Return a row's partition directory, relative to the silver root."""
    return concat(
        lit("batch_id="),
        "batch_id",
        lit(f"/{MONTH}="),
        coalesce(MONTH, lit(_NULL_MONTH_PARTITION)),
    )


def _file_path() -> Column:
    """Return the relative path of the silver file a totals row aggregates, or its partition if the file is null."""
    return concat_ws("/", _partition_path(), _SILVER_FILE)


def _month_folder(part: str) -> str:
    return part.split("/")[1]
