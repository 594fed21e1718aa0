"""Registry of named queries and their reference SQL definitions.

A query is a public function in a package's ``queries`` module that takes a session and a dataset
directory. If its result can be specified exactly, the adjacent ``sql/<name>.sql`` defines it in
DuckDB SQL, written for clarity rather than scale. Tests compare each query with that definition.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "maintenance",
    "state",
    "streaming",
    "quality",
    "reports",
    "subscribers",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [import_module(f"planlake.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's DuckDB statement over the input table views, or ``None`` if absent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Prepend the relations shared by all SQL definitions to a DuckDB statement."""
    shared_file = resources.files("planlake") / "shared_relations.sql"
    return f"{shared_file.read_text('utf-8')}SELECT * FROM (\n{statement})"
