"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables. Queries that write data also accept ``out``, a warehouse
directory. If it is omitted, they create a new warehouse under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a DuckDB equivalent of the same name in ``sql/``.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_duckdb_sql(name: str) -> str:
    """Load the SQL for a query or shared fragment, recursively expanding each ``$other`` from its own file."""
    sql_dir = resources.files(__name__) / "sql"
    sql_file = sql_dir / f"{name}.sql"
    if not sql_file.is_file():
        sql_file = sql_dir / "parts" / f"{name}.sql"
    return re.sub(
        r"\$(\w+)",
        lambda match: f"({load_duckdb_sql(match[1])})",
        sql_file.read_text("utf-8"),
    )
