"""Strict CSV record parsing and null token handling.

Spark's CSV reader silently repairs malformed quoting and supports only one null token. Dimension
loads need to identify malformed lines, so lines are validated against RFC 4180 instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from tripstrata.functions import ColumnOrName, as_column

# Missing-value markers written by spreadsheets and DataFrame libraries (the pandas defaults).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_csv_records(content: ColumnOrName) -> Column:
    """Split file content into an array of CSV records. A malformed record extends to the end of its line."""
    pattern = rf"(?:\A\x{{FEFF}})?+(?!\z)({_RECORD_PATTERN}|[^\r\n]*+)(?:\r\n?|\n|\z)"
    return regexp_extract_all(as_column(content), lit(pattern), 1)


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Parse a line into an array of unquoted, untrimmed fields. Return null unless it is a single RFC 4180 record."""
    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(line.rlike(rf"\A{_RECORD_PATTERN}\z"), transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_token(text: ColumnOrName) -> Column:
    """Replace text that exactly matches one of `NULL_TOKENS` with null."""
    text = as_column(text)
    return when(~text.isin(*NULL_TOKENS), text)
