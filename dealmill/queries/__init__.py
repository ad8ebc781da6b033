"""Predefined queries over a data directory containing the input tables as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job with sinks
write to a scratch directory and return the stored output. The ``sql`` directory contains
equivalent DuckDB queries, used to validate the results independently.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module.ispkg:
            for name, query in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if query.__module__ == module.name and not name.startswith("_"):
                    queries[name] = query
    return queries
