"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    evaluation,
    explanation,
    features,
    geography,
    loading,
    profiling,
    rules,
    sampling,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    profiling,
    geography,
    features,
    sampling,
    training,
    evaluation,
    rules,
    explanation,
    streams,
)


def get_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
