"""Registry of the built-in queries and their reference SQL.

A query is a public function in one of `QUERY_MODULES` that takes (spark, data directory). If its result
can be specified exactly, `sql/NAME.sql` next to that module provides a DuckDB reference implementation,
written for clarity rather than scale. The tests compare each query with its reference SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "tripstrata.plans.queries",
    "tripstrata.plans.steps",
    "tripstrata.audits.queries",
    "tripstrata.reports.queries",
    "tripstrata.network.queries",
    "tripstrata.models.queries",
    "tripstrata.streaming.queries",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
    }


def all_statements() -> dict[str, str]:
    """Return the available reference SQL by query name, ready to run on views named after the source tables."""
    sql_files = {
        name: resources.files(function.__module__.rpartition(".")[0])
        / "sql"
        / f"{name}.sql"
        for name, function in all_queries().items()
    }
    return {
        name: prepend_shared_views(file.read_text(encoding="utf-8"))
        for name, file in sql_files.items()
        if file.is_file()
    }


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared view definitions, such as `silver`, to a SQL statement."""
    shared_sql = (
        resources.files("tripstrata.plans") / "sql" / "shared_views.sql"
    ).read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement}\n)"
