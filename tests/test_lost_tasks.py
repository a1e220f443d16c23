"""Test that jobs produce the same tables and counts when tasks fail midway, as on executor loss."""

import pytest
from pyspark import TaskContext

from tests.compare import assert_matches_sql
from tripstrata.catalog import all_statements
from tripstrata.plans import gold
from tripstrata.plans.bronze import ingest_deliveries, build_ingestion_report
from tripstrata.plans.silver import to_silver, write_silver
from tripstrata.sources.tables import read_table

STATEMENTS = all_statements()


@pytest.fixture
def trips(spark, awkward):
    return read_table(spark, awkward, "trips")


@pytest.fixture
def shaky_trips(trips):
    """Return a trips DataFrame whose tasks fail on the first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    return trips.repartition(2, "delivery_id").mapInArrow(
        fail_first_attempt, trips.schema
    )


def test_ingestion_does_not_duplicate_rows_on_task_retry(
    spark, awkward, trips, shaky_trips, tmp_path
):
    deliveries = read_table(spark, awkward, "deliveries")
    bronze_path = f"{tmp_path}/bronze"
    ingest_deliveries(deliveries, shaky_trips, bronze_path)
    assert_matches_sql(
        build_ingestion_report(deliveries, trips, bronze_path),
        STATEMENTS["land_bronze_files"],
        awkward,
    )


def test_marts_count_each_trip_once_on_task_retry(
    spark, awkward, shaky_trips, zones, tmp_path
):
    gold.publish_marts(to_silver(shaky_trips, zones), f"{tmp_path}/gold")
    assert_matches_sql(
        gold.read_marts(spark, f"{tmp_path}/gold"),
        STATEMENTS["gold_all_marts"],
        awkward,
    )
