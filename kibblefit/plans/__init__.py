"""Named queries. Each takes a SparkSession and ``tables``, the directory containing the Parquet tables.

Queries that can be expressed in SQL have a DuckDB ``<query>.sql`` file next to their module, written against
views named after the tables. The tests validate each query against this reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries by name: the public functions of this package, excluding the ``inputs`` helper modules."""
    queries = {}
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        if module.name.endswith(".inputs"):
            continue
        for name, function in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries


def equivalent_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or ``None`` if it has none."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
