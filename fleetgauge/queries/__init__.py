"""Built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables defined in `sources.datasets`. Queries that run a full job
write to a new scratch directory and return the job's output.

Each `..._SQL` constant is a DuckDB reference implementation of the adjacent query, over views named
after the input tables. It shares no code with the query, and the tests compare their results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "hourly_runs",
    "ingestion",
    "detection",
    "tables",
    "publishing",
    "reports",
    "diagnostics",
    "streams",
    "estimates",
    "learning",
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries keyed by name, for use by the CLI."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
