"""Registry of snapshot queries and their reference SQL statements."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "quality",
    "reports",
    "streaming",
    "learning",
)


def snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module. Each takes a session and a snapshot path."""
    modules = [import_module(f"starmart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements(packages: Iterable[str] = PACKAGES) -> dict[str, str]:
    """Return the reference DuckDB statement, over the snapshot tables, for each query that can be expressed in SQL.

    Statements live in the ``sql`` folder next to their query. They are written without regard to scalability, which
    makes them an independent correctness check.
    """
    sql_dirs = (files(f"starmart.{package}") / "sql" for package in packages)
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for sql_file in sql_dir.iterdir()
    }
