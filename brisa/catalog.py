"""Discover job entry points by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brisa import plans, streaming

EntryPoint = Callable[[SparkSession, str], DataFrame]


def discover_entry_points() -> dict[str, EntryPoint]:
    """Return all batch and streaming functions with the signature ``job(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
