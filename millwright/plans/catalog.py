"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.plans import (
    assistant,
    deployed,
    exploration,
    intake,
    modelling,
    store,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions with a DataFrame return annotation, keyed by name."""
    return {
        name: function
        for module in (
            intake,
            store,
            exploration,
            modelling,
            deployed,
            assistant,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
