"""Read files whose columns and physical types have drifted over time into a single schema.

Reading with an explicit schema is not enough: the Parquet reader cannot read a double column as an
integer. Each layout is therefore read with its own schema and cast afterwards, without a shuffle.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampType,
)

from tripstrata import filesystem
from tripstrata.functions.clock import from_epoch_micros
from tripstrata.functions.text import null_if_token
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.schema import TEXT, TRIP_SCHEMA, TIMESTAMP_NTZ, schema_of
from tripstrata.sources.parquet import STRICT_READ_OPTIONS, create_local_dataframe

log = logging.getLogger(__name__)

_GLOB_METACHARACTERS = r"[*?\[\]{}\\]"
_TAG_SCHEMA = schema_of(file_uri=TEXT, tag=TEXT)


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between a source schema and the target schema. `retyped` maps a column to its source type."""

    missing: list[str]
    undeclared: list[str]
    retyped: dict[str, DataType]


def detect_schema_drift(
    source_schema: StructType, target_schema: StructType
) -> SchemaDrift:
    """Compare two schemas by column name, ignoring column order and case."""
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    target_types = {field.name.lower(): field.dataType for field in target_schema}
    return SchemaDrift(
        missing=[name for name in target_types if name not in source_types],
        undeclared=[name for name in source_types if name not in target_types],
        retyped={
            name: dtype
            for name, dtype in source_types.items()
            if target_types.get(name, dtype) != dtype
        },
    )


def normalize_null_tokens(df: DataFrame) -> DataFrame:
    """Replace null tokens such as N/A with null in string columns, and lowercase all column names."""
    string_cols = [field.name for field in df.schema if field.dataType == TEXT]
    return df.withColumns(
        {name: null_if_token(f"`{name}`") for name in string_cols}
    ).toDF(*map(str.lower, df.columns))


def conform(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform `df` to the target schema and add a `lost_values` column.

    Values that the target type cannot represent exactly become null instead of being truncated.
    `lost_values` counts them per row.
    """
    drift = detect_schema_drift(df.schema, target_schema)
    df = df.toDF(*(name.lower() for name in df.columns))
    columns, failed_cast_count = [], lit(0)
    for field in target_schema:
        name = field.name.lower()
        value = lit(None).cast(field.dataType) if name in drift.missing else col(name)
        if name in drift.retyped:
            value = _cast_to_declared_type(value, drift.retyped[name], field.dataType)
            failed_cast_count += (col(name).isNotNull() & value.isNull()).cast("int")
        columns.append(value.alias(field.name))
    return df.select(*columns, failed_cast_count.alias("lost_values"))


def _cast_to_declared_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, TimestampType) and target_type == TIMESTAMP_NTZ:
        # Some writers flag wall-clock times as UTC. A cast would shift them by the session time zone's offset.
        return from_epoch_micros(unix_micros(value))
    converted = value.try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        # 2^63 casts to the maximum long (2^63 - 1) and back to itself, so the round-trip check alone misses it.
        return when(
            (converted.cast(source_type) == value) & (value < 2.0**63), converted
        )
    return converted


def read_layouts(
    spark: SparkSession,
    layout_paths: Mapping[str, str],
    target_schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Conform and union the sources in a name-to-path mapping, recording each name in `source_layout`.

    Schemas may also differ between files under the same path.
    """
    conformed_dfs = []
    for name, path in layout_paths.items():
        for df in _build_scans_by_schema(spark, [path], target_schema):
            log.info(
                "layout %s: %s", name, detect_schema_drift(df.schema, target_schema)
            )
            conformed_dfs.append(
                conform(df, target_schema).select(lit(name).alias("source_layout"), "*")
            )
    return reduce(DataFrame.unionByName, conformed_dfs)


def list_files(spark: SparkSession, source: str) -> dict[str, str]:
    """Return the data file paths for a directory or glob pattern, keyed by path relative to the base directory."""
    files = _list_input_files(spark, [source], TRIP_SCHEMA)
    base_dir = re.split(
        _GLOB_METACHARACTERS, f"{filesystem.qualify_path(spark, source)}/"
    )[0].rpartition("/")[0]
    return {
        path[len(base_dir) + 1 :] or path.rpartition("/")[2]: path for path in files
    }


def read_files(
    spark: SparkSession,
    tags_by_path: Mapping[str, str],
    tag_column: str,
    target_schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Read files from `list_files`, conform them to the target schema and add each file's tag as `tag_column`."""
    schema_with_uri = StructType([*target_schema, *schema_of(file_uri=TEXT)])
    conformed_dfs = []
    for df in _build_scans_by_schema(
        spark, list(map(_escape_glob, tags_by_path)), target_schema
    ):
        log.info("layout: %s", detect_schema_drift(df.schema, target_schema))
        conformed_dfs.append(
            conform(
                df.withColumn("file_uri", col("_metadata.file_path")), schema_with_uri
            )
        )
    tags_by_uri = {
        filesystem.resolve(spark, path)[1].toUri().toString(): tag
        for path, tag in tags_by_path.items()
    }
    tags_df = create_local_dataframe(
        spark,
        [dict(file_uri=uri, tag=tag) for uri, tag in tags_by_uri.items()],
        _TAG_SCHEMA,
    )
    tagged_df = reduce(DataFrame.unionByName, conformed_dfs).join(
        broadcast_if_small(tags_df), "file_uri", "left"
    )
    tag = coalesce(
        "tag",
        raise_error(concat(lit("read a file that was not asked for: "), "file_uri")),
    )
    return tagged_df.select(*target_schema.names, tag.alias(tag_column))


def _build_scans_by_schema(
    spark: SparkSession, paths: Sequence[str], target_schema: StructType
) -> list[DataFrame]:
    """Split the files under `paths` into groups with compatible schemas and return one scan per group.

    Spark compares the Parquet footers in parallel. If schema merging fails, the sorted file list is bisected
    recursively. Few splits are needed, since each layout covers a range of consecutive months.
    """
    try:
        return [
            spark.read.options(**STRICT_READ_OPTIONS, mergeSchema="true").parquet(
                *paths
            )
        ]
    except Py4JJavaError as error:
        files = list(map(_escape_glob, _list_input_files(spark, paths, target_schema)))
        if "CANNOT_MERGE" not in str(error) or len(files) < 2:
            raise
    halves = files[: len(files) // 2], files[len(files) // 2 :]
    return [
        scan
        for half in halves
        for scan in _build_scans_by_schema(spark, half, target_schema)
    ]


def _list_input_files(
    spark: SparkSession, paths: Sequence[str], target_schema: StructType
) -> list[str]:
    uris = (
        spark.read.schema(target_schema)
        .parquet(*paths, recursiveFileLookup=True)
        .inputFiles()
    )
    return sorted(unquote(uri).replace(":///", ":/", 1) for uri in uris)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(_GLOB_METACHARACTERS, r"\\\g<0>", path)
