"""Discover the built-in queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from logwright import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module` whose parameters are exactly `(spark, data_dir)`."""
    queries_by_name = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and list(inspect.signature(function).parameters) == [
            "spark",
            "data_dir",
        ]:
            queries_by_name[name] = function
    return queries_by_name


def discover_all_queries() -> dict[str, Query]:
    """Return the queries from every module in this package, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        queries_by_name |= discover_queries(importlib.import_module(module_info.name))
    return queries_by_name
