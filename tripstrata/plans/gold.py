"""Gold: five monthly marts, each stored as a table partitioned by month.

All marts are derived from one scan of silver, pre-aggregated into a small totals table of sums and counts.
The totals are additive, so batch runs, streaming refreshes and quarterly rollups share the same definitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tripstrata.filesystem import require_location
from tripstrata.functions.clock import month_of, month_start
from tripstrata.functions.labels import TRIP_LABELS
from tripstrata.operators.keyed import row_count
from tripstrata.plans.silver import filter_by_pickup_month
from tripstrata.schema import DOUBLE, LONG, MONTH, PICKUP_TIME, TEXT, schema_of
from tripstrata.sinks.parquet import replace_table
from tripstrata.sources.parquet import read_with_schema, read_with_inferred_schema
from tripstrata.workspace import materialize, run_concurrently

# Maps each measure to its data type and its SQL aggregate over the totals.
MEASURE_DEFINITIONS = {
    "count": (LONG, "sum(trips)"),
    "trip_count": (LONG, "sum(trips)"),
    "total_amount": (DOUBLE, "sum(total_sum)"),
    "avg_fare": (DOUBLE, "try_divide(sum(fare_sum), sum(fare_count))"),
    "avg_total": (DOUBLE, "try_divide(sum(total_sum), sum(total_count))"),
    "avg_tip": (DOUBLE, "try_divide(sum(tip_sum), sum(tip_count))"),
    "total_tip": (DOUBLE, "sum(tip_sum)"),
}
_AMOUNT_COLUMNS = {"fare": "fare_amount", "total": "total_amount", "tip": "tip_amount"}
_ZONE_NAME_COLUMNS = {"pickup": "pu_zone", "dropoff": "do_zone"}
# Storage schema of the totals shared by all five marts.
TOTALS_SCHEMA = schema_of(
    **dict.fromkeys((MONTH, *TRIP_LABELS, "type", "zone_name"), TEXT),
    trips=LONG,
    **{f"{name}_sum": DOUBLE for name in _AMOUNT_COLUMNS},
    **{f"{name}_count": LONG for name in _AMOUNT_COLUMNS},
)


@dataclass(frozen=True)
class Mart:
    """Mart definition: directory name, grouping keys besides the month, measures and sort order within a month."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    order_by: str
    descending: bool = True

    @property
    def by_zone(self) -> bool:
        """Whether the mart groups by zone, counting each trip once for pickup and once for dropoff."""
        return "zone_name" in self.keys

    @property
    def schema(self) -> StructType:
        measure_types = {name: MEASURE_DEFINITIONS[name][0] for name in self.measures}
        return schema_of(**dict.fromkeys((MONTH, *self.keys), TEXT), **measure_types)

    def from_totals(self, totals: DataFrame, *extra_keys: str) -> DataFrame:
        mart_totals = totals.filter(col("type").isNotNull() == self.by_zone)
        return mart_totals.groupBy(MONTH, *self.keys, *extra_keys).agg(
            *map(measure, self.measures)
        )

    def from_silver(self, silver_df: DataFrame) -> DataFrame:
        return self.from_totals(monthly_totals(silver_df, [self]))

    def order(self) -> list[Column]:
        """Return the sort order: month, `order_by`, then the keys as tiebreakers for deterministic output."""
        return [
            asc(MONTH),
            (desc if self.descending else asc)(self.order_by),
            *map(asc, self.keys),
        ]

    def for_storage(self, totals: DataFrame) -> DataFrame:
        """Prepare the mart for writing one sorted file per month. Aggregation and partitioning share one shuffle."""
        return self.from_totals(totals.repartition(MONTH)).sortWithinPartitions(
            *self.order()
        )

    def path(self, gold_path: str) -> str:
        return f"{require_location(gold_path)}/{self.name}"

    def read(self, spark: SparkSession, gold_path: str) -> DataFrame:
        return read_with_schema(spark, self.path(gold_path), self.schema)


PAYMENT_TYPE = Mart(
    "payment_type", ("payment_name",), ("count", "total_amount"), order_by="count"
)
RATE_CODE_TYPE = Mart(
    "rate_code_type", ("rate_code_name",), ("count", "total_amount"), order_by="count"
)
LOCATION_FREQUENCY = Mart(
    "location_frequency", ("zone_name", "type"), ("count",), order_by="count"
)
FARE_BY_DISTANCE = Mart(
    "fare_by_distance",
    ("distance_bucket",),
    ("trip_count", "avg_fare", "avg_total"),
    order_by="distance_bucket",
    descending=False,
)
TIP_BY_PAYMENT = Mart(
    "tip_by_payment",
    ("payment_name",),
    ("trip_count", "avg_tip", "total_tip"),
    order_by="avg_tip",
)
MARTS = (
    PAYMENT_TYPE,
    RATE_CODE_TYPE,
    LOCATION_FREQUENCY,
    FARE_BY_DISTANCE,
    TIP_BY_PAYMENT,
)


def measure(name: str) -> Column:
    return expr(MEASURE_DEFINITIONS[name][1]).alias(name)


def monthly_totals(
    silver_df: DataFrame, marts: Sequence[Mart] = MARTS, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sums and counts at the coarsest grain that supports `marts`, additionally grouped by `also_by`.

    Rows with a null `type` count each trip once, grouped by its labels. The other rows group trips by
    pickup or dropoff `zone_name`. Each month has at most a few hundred label rows
    and two rows per zone, regardless of the number of trips.
    """
    labels = {
        name: label()
        for name, label in TRIP_LABELS.items()
        if any(name in mart.keys for mart in marts)
    }
    zone_cols = _ZONE_NAME_COLUMNS if any(mart.by_zone for mart in marts) else {}
    grouping_sets = [[MONTH, *also_by, zone_col] for zone_col in zone_cols.values()]
    if not all(mart.by_zone for mart in marts):
        grouping_sets.append([MONTH, *also_by, *labels])

    null_string = lit(None).cast(TEXT)
    zone_type = coalesce(
        *(when(grouping(zone_col) == 0, name) for name, zone_col in zone_cols.items()),
        null_string,
    )
    sums = [
        F.sum(amount).alias(f"{name}_sum") for name, amount in _AMOUNT_COLUMNS.items()
    ]
    counts = [
        count(amount).alias(f"{name}_count") for name, amount in _AMOUNT_COLUMNS.items()
    ]
    return (
        silver_df.withColumns({MONTH: month_start(PICKUP_TIME), **labels})
        .groupingSets(grouping_sets, MONTH, *also_by, *labels, *zone_cols.values())
        .agg(zone_type.alias("type"), row_count().alias("trips"), *sums, *counts)
        .withColumns(
            {
                MONTH: month_of(MONTH),
                "zone_name": coalesce(*zone_cols.values(), null_string),
            }
        )
        .drop(*zone_cols.values())
    )


def write_marts(
    totals: DataFrame,
    gold_path: str,
    marts: Sequence[Mart] = MARTS,
    write: Callable[[DataFrame, str, str], object] = replace_table,
) -> None:
    """Derive the marts from `totals` and write them concurrently with `write(df, path, partition_col)`."""
    write_tasks = [
        partial(write, mart.for_storage(totals), mart.path(gold_path), MONTH)
        for mart in marts
    ]
    run_concurrently(totals.sparkSession, write_tasks)


def publish_marts(
    silver_df: DataFrame, gold_path: str, marts: Sequence[Mart] = MARTS
) -> None:
    """Fully overwrite each mart in `marts`."""
    write_marts(_compute_shared_totals(silver_df, marts), gold_path, marts)


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Rebuild all five marts from the silver files at a path or glob."""
    publish_marts(read_with_inferred_schema(spark, silver_path), gold_path)


def replace_month(
    silver_df: DataFrame, gold_path: str, month: str, marts: Sequence[Mart] = MARTS
) -> None:
    """Rebuild one month (yyyy-MM) of the stored marts from that month's trips in `silver_df`.

    The partition directory is overwritten directly, because dynamic partition overwrite would leave
    stale rows if `silver_df` had no trips in that month.
    """

    def write_month(df: DataFrame, path: str, partition_col: str) -> None:
        replace_table(df.drop(partition_col), f"{path}/{partition_col}={month}")

    write_marts(
        _compute_shared_totals(filter_by_pickup_month(silver_df, month), marts),
        gold_path,
        marts,
        write_month,
    )


def read_marts(spark: SparkSession, gold_path: str) -> DataFrame:
    """Union all stored marts into one DataFrame. Columns missing from a mart are null."""
    mart_dfs = [
        mart.read(spark, gold_path)
        .withColumnsRenamed({mart.keys[0]: "label", "count": "trip_count"})
        .withColumn("mart", lit(mart.name))
        for mart in MARTS
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), mart_dfs
    )
    return union_df.select(
        "mart",
        MONTH,
        "label",
        "type",
        *(name for name in MEASURE_DEFINITIONS if name != "count"),
    )


def rollup_by_quarter(totals: DataFrame, mart: Mart) -> DataFrame:
    """Roll up a mart by calendar quarter. Averages are computed from sums and counts to weight each trip equally."""
    quarter = expr(
        f"concat(left({MONTH}, length({MONTH}) - 2), 'Q', (int(right({MONTH}, 2)) + 2) div 3)"
    )
    return (
        totals.filter(col("type").isNotNull() == mart.by_zone)
        .groupBy(quarter.alias("pickup_quarter"), *mart.keys)
        .agg(count_distinct(MONTH).alias("month_count"), *map(measure, mart.measures))
    )


def _compute_shared_totals(silver_df: DataFrame, marts: Sequence[Mart]) -> DataFrame:
    totals = monthly_totals(silver_df, marts)
    return materialize(totals, "totals") if len(marts) > 1 else totals
