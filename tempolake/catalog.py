"""Catalog of built-in queries. Each takes a session and a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "silver",
    "gold",
    "plans",
    "quality",
    "maintenance",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"tempolake.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
