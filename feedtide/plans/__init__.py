"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries connect the stored tables to the operators and jobs using default settings. Any writes go to
a scratch directory, so results stay readable for the lifetime of the application.

Where a query can be expressed in plain SQL, ``sql/<query>.sql`` holds a DuckDB reference implementation.
These prioritize obvious correctness over speed, and the tests compare query results against them.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "ingest",
    "trend_tables",
    "dashboard",
    "geography",
    "streams",
    "upkeep",
    "volume",
    "hashtags",
    "conversations",
    "models",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(query_name: str) -> bool:
    """Return whether a query has a reference SQL implementation."""
    return (resources.files(__name__) / "sql" / f"{query_name}.sql").is_file()


def sql_statement(query_name: str) -> str:
    """Load a query's reference SQL as one statement, prepending the CTEs it uses from ``sql/common``."""
    sql_dir = resources.files(__name__) / "sql"
    cte_files = {
        file.name.removesuffix(".sql"): file for file in (sql_dir / "common").iterdir()
    }
    ctes: dict[str, str] = {}

    def resolve_ctes(statement: str) -> str:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
            if name in cte_files and name not in ctes:
                ctes[name] = resolve_ctes(cte_files[name].read_text(encoding="utf-8"))
        return statement

    statement = resolve_ctes(
        (sql_dir / f"{query_name}.sql").read_text(encoding="utf-8")
    )
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
