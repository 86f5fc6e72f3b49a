"""Named queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be
expressed in SQL, a constant named after the function with the suffix ``_SQL`` holds the equivalent DuckDB
query, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's queries by name: all public functions that take ``spark`` and ``data_dir``."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_in_module = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_in_module and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                queries[name] = function
    return queries
