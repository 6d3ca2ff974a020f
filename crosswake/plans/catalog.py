"""Discovery of built-in queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from crosswake import plans

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return the public functions of every topic's ``queries`` module, keyed by name."""
    topics = [
        entry.name for entry in pkgutil.iter_modules(plans.__path__) if entry.ispkg
    ]
    modules = [import_module(f"{plans.__name__}.{topic}.queries") for topic in topics]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
