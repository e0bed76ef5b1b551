"""Discover built-in queries: the (spark, data_dir) functions in each package's queries module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "reports",
    "quality",
    "insights",
    "models",
    "operators",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    modules = (
        import_module(f"viewledger.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
