"""Discover the built-in queries and index them by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import (
    archives,
    candles,
    indicators,
    integers,
    market,
    models,
    names,
    ticks,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return this package's queries, keyed by name."""
    return discover_queries(
        integers, archives, ticks, candles, market, indicators, models, words, names
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
