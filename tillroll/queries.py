"""Registry of the built-in queries. Each is a function that takes a session and a data folder."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import queries as catalog
from tillroll.learning import queries as learning
from tillroll.plans import queries as plans
from tillroll.sales import queries as sales
from tillroll.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (catalog, sales, plans, streaming, learning)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL that defines the expected results, keyed by query name."""
    folders = (resources.files(module.__package__) / "sql" for module in _MODULES)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }
