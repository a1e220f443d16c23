"""Load zone lookup CSV files into the zone dimension, and report why lines are rejected.

Input lines are expected in the format produced by `tripstrata.sources.lines`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    forall,
    get,
    length,
    lit,
    lower,
    transform,
    when,
)

from tripstrata.functions.text import parse_csv_fields, null_if_token
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import collect_partition_values
from tripstrata.plans.zones import insert_if_absent
from tripstrata.schema import (
    INT,
    LOOKUP_LINE_SCHEMA,
    TEXT,
    ZONE_ATTRIBUTES,
    ZONE_KEY,
    schema_of,
)
from tripstrata.sinks.parquet import replace_table
from tripstrata.sources.lines import read_csv_records, read_text_lines
from tripstrata.sources.parquet import read_with_schema
from tripstrata.sources.stores import DimensionStore
from tripstrata.workspace import materialize

log = logging.getLogger(__name__)

REJECTED_OUTCOMES = ("refused_file", "malformed", "bad_id")
# Up to nine digits cannot overflow the integer key.
_ZONE_ID_PATTERN = r"\A[0-9]{1,9}\z"
# Cannot collide with a CSV column, since header names may not contain control characters.
_ARRIVAL_COLUMN = "\tarrival"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed `fields`, its row-level validation `outcome`, and `locationid` if it is 'valid'.

    The input column `names` holds the line's field names. It is null for lines of a rejected file.
    """
    zone_id = _get_field(ZONE_KEY)
    outcome = (
        when(col("names").isNull(), "refused_file")
        .when(col("line_no") == 1, "header")
        .when(coalesce(length("line_text"), lit(0)) == 0, "blank")
        .when(
            col("fields").isNull() | (array_size("fields") > array_size("names")),
            "malformed",
        )
        .when(zone_id.rlike(_ZONE_ID_PATTERN), "valid")
        .otherwise("bad_id")
    )
    return (
        lines.withColumn("fields", parse_csv_fields("line_text"))
        .withColumn("outcome", outcome)
        .withColumn(ZONE_KEY, when(col("outcome") == "valid", zone_id.try_cast("int")))
    )


def quarantine_lines(classified_df: DataFrame, quarantine_path: str) -> None:
    """Overwrite the quarantine table with the rejected lines and their raw text."""
    rejected_df = classified_df.filter(col("outcome").isin(*REJECTED_OUTCOMES))
    replace_table(
        rejected_df.select("line_id", "edition", "line_no", "outcome", "line_text"),
        quarantine_path,
    )


def audit_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each line's outcome for a load into an empty dimension, assuming the standard column order.

    Rejected lines are written to `quarantine_path`.
    """
    classified_df = classify_lines(
        lines.withColumn("names", lit([ZONE_KEY, *ZONE_ATTRIBUTES]))
    )
    quarantine_lines(classified_df, quarantine_path)
    first_valid_df = (
        classified_df.filter(col("outcome") == "valid")
        .groupBy(ZONE_KEY)
        .agg(F.min("line_id").alias("line_id"))
    )
    outcome = (
        when(col("won"), "loaded")
        .when(col("outcome") == "valid", "repeated_id")
        .otherwise(col("outcome"))
    )
    return classified_df.join(
        first_valid_df.select("line_id", lit(True).alias("won")), "line_id", "left"
    ).select("line_id", "edition", "line_no", outcome.alias("outcome"), ZONE_KEY)


def load_lookup(
    spark: SparkSession,
    source: str,
    target: DimensionStore,
    attributes: Sequence[str] | None = None,
    quarantine_path: str | None = None,
    line_separator: str | None = None,
) -> DataFrame:
    """Insert new zones from the lookup files into `target`, and return the stored dimension.

    Files are processed in path order. Columns are matched by each file's header, ignoring order and case.
    A missing table is created with the integer key, the string columns `attributes`, and any other columns of the first
    valid header. A file is rejected and logged if its header lacks the key or has unknown or duplicate columns.
    Records are deduplicated by ID, keeping the first. Null tokens and missing fields become null.

    Records end at unquoted line breaks or, if set, at every `line_separator`, which makes large files splittable.
    A `source` ending in `.parquet` is read as a table of numbered lines, whose fields are the key followed by
    `attributes` (default: `ZONE_ATTRIBUTES`).
    """
    if source.rstrip("/").endswith(".parquet"):
        columns = _get_or_create_text_columns(
            spark, target, attributes or ZONE_ATTRIBUTES
        )
        lines = read_with_schema(spark, source, LOOKUP_LINE_SCHEMA)
        lines = lines.withColumn(
            "names", lit([ZONE_KEY, *(attributes or ZONE_ATTRIBUTES)])
        )
    else:
        lines = (
            read_csv_records(spark, source)
            if line_separator is None
            else read_text_lines(spark, source, line_separator)
        )
        lines, columns = _with_header_names(
            materialize(lines, "lookup-lines"), target, attributes or ()
        )

    classified_df = classify_lines(lines)
    for outcome, count in classified_df.groupBy("outcome").count().collect():
        if outcome in REJECTED_OUTCOMES:
            log.warning("zone lookup: %d lines rejected as %s", count, outcome)
    if quarantine_path is not None:
        quarantine_lines(classified_df, quarantine_path)
    attribute_exprs = [
        null_if_token(_get_field(name.lower())).alias(name) for name in columns
    ]
    valid_df = classified_df.filter(col("outcome") == "valid").select(
        ZONE_KEY, *attribute_exprs, col("line_id").alias(_ARRIVAL_COLUMN)
    )
    return insert_if_absent(valid_df, target, _ARRIVAL_COLUMN)


def _with_header_names(
    lines: DataFrame, target: DimensionStore, attributes: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return `lines` with each file's header `names` (null for rejected files), and the table's string columns."""
    names = col("names")
    headers = lines.filter("line_no = 1").withColumn(
        "names", transform(parse_csv_fields("line_text"), lower)
    )
    has_valid_names = forall(names, lambda name: name.rlike(r"\A[^\p{Cntrl}`]+\z"))
    headers = headers.filter(
        array_contains(names, ZONE_KEY)
        & (names == array_distinct(names))
        & has_valid_names
    )
    first_header = headers.orderBy("line_id").first()
    if first_header is None:
        raise ValueError(
            "no file of the zone lookup starts with a header that names LocationID"
        )
    columns = _get_or_create_text_columns(
        lines.sparkSession, target, [*attributes, *first_header.names]
    )

    allowed_names = lit([ZONE_KEY, *map(str.lower, columns)])
    valid_headers = headers.filter(
        array_size(array_except(names, allowed_names)) == 0
    ).select("edition", names)
    lines = lines.join(broadcast_if_small(valid_headers), "edition", "left")
    for file in sorted(
        collect_partition_values(lines.filter(names.isNull()), "edition")
    ):
        log.warning(
            "zone lookup: %s is refused: its header must name %s, and else only %s",
            file,
            ZONE_KEY,
            columns,
        )
    return lines, columns


def _get_or_create_text_columns(
    spark: SparkSession, target: DimensionStore, default_columns: Sequence[str]
) -> list[str]:
    """Return the table's string columns, first creating it with `default_columns` if it does not exist."""
    column_types = {name: TEXT for name in default_columns if name != ZONE_KEY}
    target.create_if_absent(
        spark, schema_of(**{ZONE_KEY: INT}, **column_types), ZONE_KEY
    )
    return [field.name for field in target.read(spark).schema if field.dataType == TEXT]


def _get_field(name: str) -> Column:
    """Return a line's field by name, or null if the file has no such column or the line has too few fields."""
    return get("fields", (array_position("names", name) - 1).cast("int"))
