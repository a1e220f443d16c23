"""Exact profiling statistics for every column of a table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    isnan,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructField

from tripstrata.functions.clock import MICROS_PER_SECOND, epoch_micros
from tripstrata.operators.keyed import row_count
from tripstrata.schema import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, NaN and distinct counts and numeric range (timestamps in epoch seconds).

    Each column is scanned once, together with the others of its type, and aggregated by value. Low-cardinality
    columns are therefore reduced before the shuffle, while high-cardinality ones are spread across all tasks.
    """
    normalized = df.select(
        *(_to_comparable_column(field).alias(field.name) for field in df.schema)
    )
    data_types = dict.fromkeys(field.dataType for field in normalized.schema)
    value_counts = reduce(
        DataFrame.union,
        (_value_counts(normalized, data_type) for data_type in data_types),
    )
    # Placeholder rows ensure that every column is profiled even if the table is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "id AS column", "0 AS rows"
    )

    column_index = col("column")
    is_null = col("is_null")
    is_nan = isnan("number")
    number = col("number")
    is_timestamp = column_index.isin(
        [i for i, field in enumerate(df.schema) if field.dataType == TIMESTAMP_NTZ]
    )
    range_value = when(is_timestamp, number / MICROS_PER_SECOND).when(~is_nan, number)
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(column_index)
        .agg(
            get(lit([name.lower() for name in df.columns]), column_index).alias(
                "column_name"
            ),
            F.sum("rows").alias("row_count"),
            F.sum(when(is_null, col("rows")).otherwise(0)).alias("null_count"),
            F.sum(when(is_nan, col("rows")).otherwise(0)).alias("nan_count"),
            count_if(~is_null & ~is_nan).alias("distinct_count"),
            F.min(range_value).alias("min_value"),
            F.max(range_value).alias("max_value"),
        )
        .drop("column")
    )


def _to_comparable_column(field: StructField) -> Column:
    """Convert a column to long, double or string. Integers become longs, as doubles lose precision on large values."""
    if field.dataType == TIMESTAMP_NTZ:
        return epoch_micros(field.name)
    if isinstance(field.dataType, IntegralType):
        return col(field.name).cast(LONG)
    return col(field.name).cast(
        DOUBLE if isinstance(field.dataType, FractionalType) else TEXT
    )


def _value_counts(df: DataFrame, data_type: DataType) -> DataFrame:
    """Count the `rows` per distinct value in each column of `data_type`, returning numeric values as `number`."""
    column_indexes = {
        field.name: i
        for i, field in enumerate(df.schema)
        if field.dataType == data_type
    }
    return (
        df.select(posexplode(array(*column_indexes)).alias("position", "value"))
        .groupBy("position", "value")
        .agg(row_count().alias("rows"))
        .select(
            get(lit(list(column_indexes.values())), col("position")).alias("column"),
            "rows",
            isnull("value").alias("is_null"),
            (lit(None) if data_type == TEXT else col("value"))
            .cast(DOUBLE)
            .alias("number"),
        )
    )
