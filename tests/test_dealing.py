"""Test that compressed repartitioning preserves rows and keeps shuffle size close to the source file size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from tests.rows import frame, trip
from tripstrata.operators.dealing import repartition_compressed
from tripstrata.plans.silver import write_silver
from tripstrata.plans.upkeep import compact_silver
from tripstrata.schema import CHARGE_COLUMNS
from tripstrata.sinks.parquet import stored_as


def shuffled_bytes(plan) -> int:
    """Return the number of bytes written by the plan's last shuffle."""
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    return plan.metrics().apply("shuffleBytesWritten").value()


@pytest.mark.parametrize(
    "buffer_bytes, large_types", [(1, "false"), (2**20, "false"), (2**20, "true")]
)
def test_rows_reach_target_partition_unchanged(
    spark, setting, buffer_bytes, large_types
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    setting("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    # The invalid UTF-8 bytes are synthetic test data.
    df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "array(double('NaN'), double('-0.0'), 0D, double('-inf'), NULL)[int(id % 5)] AS amount",
        "array('', 'Café ', string(X'FF00C3'), NULL)[int(id % 4)] AS name",
        "array(timestamp_ntz'0001-01-01', timestamp_ntz'2024-03-10 02:30:00.000001', NULL)[int(id % 3)] AS time",
        "id % 7 AS lot",
    )
    comparison_exprs = ["id", "string(amount)", "hex(name)", "string(time)"]
    repartitioned_df = repartition_compressed(df, 8, "lot", buffer_bytes)
    assert repartitioned_df.dtypes == df.drop("lot").dtypes
    actual = repartitioned_df.selectExpr(
        *comparison_exprs, "spark_partition_id()"
    ).collect()
    assert sorted(actual) == df.selectExpr(*comparison_exprs, "lot").collect()


def test_compaction_shuffle_size_is_close_to_source_size(
    spark, zones, setting, monkeypatch, tmp_path
):
    trips_df = frame(spark, [trip()]).withColumn(
        "vendorid", explode(sequence(lit(1), lit(100_000)))
    )
    charges = {
        name: pmod(F.hash("vendorid", lit(name)), 16) * 0.35 for name in CHARGE_COLUMNS
    }
    write_silver(trips_df.withColumns(charges), zones, f"{tmp_path}/silver")
    source_bytes = sum(
        file.stat().st_size for file in (tmp_path / "silver").glob("*.parquet")
    )

    def record_shuffle_size(df, *args, **kwargs):
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        shuffle_sizes.append(shuffled_bytes(plan))
        return stored_as(df, *args, **kwargs)

    shuffle_sizes = []
    setting("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr("tripstrata.plans.upkeep.stored_as", record_shuffle_size)
    summary_df = compact_silver(
        spark, f"{tmp_path}/silver", f"{tmp_path}/compact", max_rows_per_file=30_000
    )
    assert summary_df.select("trip_count", "file_count").collect() == [(100_000, 4)]
    assert 0.5 * source_bytes < sum(shuffle_sizes) < 1.5 * source_bytes
