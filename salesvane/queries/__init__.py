"""Ready-to-run queries: functions that take a SparkSession and the folder of source tables.

Each query fixes the parameters and output columns of an analysis. Where the result of ``name`` can
be expressed in SQL, the constant ``NAME_SQL`` in the same module holds a DuckDB reference
implementation, written for clarity rather than scale. The tests check that the two results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            param_names = list(inspect.signature(function).parameters)
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and param_names == ["spark", "folder"]:
                queries[name] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
