"""Query entry points. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Queries that depend on the run date take ``as_of``. Queries that write tables or publish files take ``lake_dir``,
which defaults to a new directory under the session's ``spark.checkpoint.dir``; pass the same directory again to
resume a run or overwrite its outputs. Source tables are never modified.

Each module has a companion ``_sql`` module with simple DuckDB reference queries that the tests use to verify results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

DEFAULT_AS_OF = date(2024, 3, 20)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all query entry points, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith("_sql")
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
