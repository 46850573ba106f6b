"""Registry of built-in queries, each a function that takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "logins",
    "transactions",
    "lines",
    "feeds",
    "catalog",
    "accounts",
    "tracking",
    "archive",
    "activity",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [import_module(f"spoorwatch.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if its package does not provide it."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
