"""Compare Spark results with DuckDB queries over the same files."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.catalog import prepend_shared_views
from tripstrata.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (*TABLE_SCHEMAS, "trips_legacy"):
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            # Use tables rather than views: Parquet statistics omit NaN, so filter pushdown can give wrong results.
            connection.sql(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a SQL statement and return its rows. The statement may reference shared views such as `silver`."""
    return as_tuples(run_sql(prepend_shared_views(statement), data_dir))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the SQL result, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    assert len(actual) == len(expected)
    assert_same_rows(
        _multiset_difference(actual, expected), _multiset_difference(expected, actual)
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual, expected = (_sorted_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _multiset_difference(left: pa.Table, right: pa.Table) -> list[tuple]:
    """Return `left` EXCEPT ALL `right`, so that exact matches need not be compared in Python."""
    with duckdb.connect() as connection:
        connection.register("one", left)
        connection.register("other", right)
        return as_tuples(pa.table(connection.sql("FROM one EXCEPT ALL FROM other")))


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").removesuffix("_view"))
        for field in table.schema
    ]


def _sorted_rows(rows: DataFrame | list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [repr(None if isinstance(value, float) else value) for value in row]
        rounded = [
            f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
        ]
        return exact, rounded

    return sorted(
        as_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
