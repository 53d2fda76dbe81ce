"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainsieve.plans import (
    audit,
    collection,
    features,
    models,
    monitoring,
    preparation,
    privacy,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    collection,
    quality,
    features,
    preparation,
    privacy,
    models,
    monitoring,
    audit,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Find every public function defined in the query modules that is annotated to return a DataFrame."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
