"""Predefined queries that take a SparkSession and an input folder and run with the default settings.

If the underlying job writes output, the query writes it to a new scratch location and returns the stored
data. To keep the output or change a setting, call the underlying job or plan directly.

Where a query can be expressed in SQL, the ``<NAME>_SQL`` constant next to it holds a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Query:
    """A query function and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Discover the public functions in this package's public modules and return them as queries keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name.startswith("_"):
            continue
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
