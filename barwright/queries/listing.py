"""Discovery and lookup of built-in queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

import barwright.queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in this package that take ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(
        barwright.queries.__path__, f"{barwright.queries.__name__}."
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(import_module(module.name), _is_query)
        if function.__module__ == module.name and not name.startswith("_")
    }


def get_sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's equivalent SQL, or ``None`` if it has no SQL definition."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _is_query(member: object) -> bool:
    return inspect.isfunction(member) and inspect.getfullargspec(member).args[:2] == [
        "spark",
        "data_dir",
    ]
