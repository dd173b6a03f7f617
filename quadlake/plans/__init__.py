"""Predefined queries. Each takes a SparkSession and an input folder and returns a DataFrame.

Queries also accept `Inputs` instead of a folder, such as a lake's history tables or fetched
responses. Those that write tables take an optional ``lake`` folder, defaulting to a scratch folder.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith("_sql")
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
