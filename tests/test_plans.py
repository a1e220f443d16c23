"""Tests for the query plan properties that let jobs scale to very large tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank

from tests.compare import assert_same_rows
from tests.plans import assert_plan_scales, get_explain_output
from tests.rows import trip, write_file
from tripstrata.audits.charges import net_of_reversals
from tripstrata.operators import broadcasts
from tripstrata.plans.gold import PAYMENT_TYPE, monthly_totals
from tripstrata.plans.revisions import deduplicate_records
from tripstrata.plans.silver import (
    filter_by_pickup_month,
    build_silver_view,
    to_silver,
    write_silver,
)
from tripstrata.reports.fleet import fewest_shifts, shareable_rides
from tripstrata.schema import MONTHLY_SILVER_SCHEMA
from tripstrata.sources.parquet import read_with_schema
from tripstrata.sources.tables import read_table


@pytest.fixture(autouse=True)
def unabridged_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")


def trip_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "trips.parquet" in line
    ]


def shuffles(plan: str) -> list[str]:
    return re.findall(r" Exchange (\w+)", plan)


def test_silver_pushes_down_filters_and_avoids_shuffles_with_auto_broadcast_disabled(
    spark, city, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_explain_output(build_silver_view(spark, city))
    [scan] = trip_scans(plan)
    assert "IsNotNull(passenger_count)" in scan
    assert plan.count("BroadcastHashJoin") == 2 and not shuffles(plan)


def test_large_dimension_uses_skew_join_instead_of_broadcast(
    spark, awkward, setting, monkeypatch, tmp_path
):
    expected = build_silver_view(spark, awkward).collect()
    read_table(spark, awkward, "trips").repartition(8).write.parquet(
        f"{tmp_path}/trips"
    )
    monkeypatch.setattr(broadcasts, "BROADCAST_LIMIT_BYTES", 1)
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1000")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")

    silver = to_silver(
        spark.read.parquet(f"{tmp_path}/trips"), read_table(spark, awkward, "zones")
    )
    assert_same_rows(silver.collect(), expected)
    assert "Broadcast" not in get_explain_output(
        silver
    ) and "skew=true" in get_explain_output(silver)


def test_dataframe_of_unknown_size_is_not_broadcastable(spark):
    assert not broadcasts.is_broadcastable(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    )


def test_reversal_netting_uses_single_scan_and_partial_aggregation(
    spark, city, written
):
    plan = get_explain_output(net_of_reversals(build_silver_view(spark, city)))
    assert len(trip_scans(plan)) == 1 and not written
    assert "partial_count" in plan.rpartition(" Exchange ")[2]


def test_all_marts_share_single_scan_with_partial_aggregation(spark, city):
    plan = get_explain_output(monthly_totals(build_silver_view(spark, city)))
    assert len(trip_scans(plan)) == 1 and shuffles(plan) == ["hashpartitioning"]
    assert "partial_sum" in plan.partition(" Exchange ")[2]


def test_single_mart_prunes_columns_and_avoids_global_sort(spark, city):
    plan = get_explain_output(
        PAYMENT_TYPE.for_storage(
            monthly_totals(build_silver_view(spark, city), [PAYMENT_TYPE])
        )
    )
    [scan] = trip_scans(plan)
    columns = "tpep_pickup_datetime passenger_count pulocationid dolocationid payment_type total_amount"
    assert re.findall(r"(\w+):", scan.partition("ReadSchema:")[2]) == columns.split()
    assert shuffles(plan) == ["hashpartitioning"] * 2


def test_month_filter_uses_predicate_pushdown_and_partition_pruning(
    spark, awkward, zones, tmp_path
):
    trips = read_table(spark, awkward, "trips")
    assert (
        "GreaterThanOrEqual(tpep_pickup_datetime,2024-02-01T00:00)"
        in get_explain_output(filter_by_pickup_month(trips, "2024-02"))
    )

    write_silver(trips, zones, f"{tmp_path}/silver", by_month=True)
    silver = read_with_schema(spark, f"{tmp_path}/silver", MONTHLY_SILVER_SCHEMA)
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2024-02",
        get_explain_output(filter_by_pickup_month(silver, "2024-02")),
    )


def test_deduplication_uses_single_shuffle(spark, city):
    assert shuffles(
        get_explain_output(deduplicate_records(read_table(spark, city, "trips")))
    ) == ["hashpartitioning"]


@pytest.mark.parametrize("report", [fewest_shifts, shareable_rides])
def test_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, setting, written, report
):
    setting("spark.sql.shuffle.partitions", "2")
    setting("spark.sql.files.minPartitionNum", "8")
    original_conf = spark.conf.getAll
    partition_counts = []
    for file_count in (1, 4):
        for vendor in range(file_count):
            write_file(tmp_path / f"{vendor}.parquet", [trip(vendorid=vendor)] * 2)
        daily_report = report(spark.read.parquet(str(tmp_path)))
        assert [row.ride_count for row in daily_report.collect()] == [file_count]
        plan = written.pop() if written else get_explain_output(daily_report)
        partition_counts.append(
            min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), ", plan)))
        )
    assert partition_counts[1] == 4 * partition_counts[0]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "build",
    [
        lambda df: df.crossJoin(df.toDF("other")),
        lambda df: df.select(rank().over(Window.orderBy("id"))),
        lambda df: df.selectExpr(
            *(f"ln(id + {n}) * ln(id - {n}) / ln(id * {n})" for n in range(2, 60))
        ),
    ],
)
def test_plan_check_rejects_cross_joins_global_windows_and_uncompiled_code(
    spark, build
):
    df = build(spark.range(4))
    df.collect()
    with pytest.raises(AssertionError):
        assert_plan_scales(df)
