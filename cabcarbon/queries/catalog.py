"""Query discovery and lookup of equivalent SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.queries import (
    breakdowns,
    estimates,
    exports,
    learning,
    maintenance,
    network,
    preparation,
    quality,
    reports,
    streams,
    timelines,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    preparation,
    exports,
    reports,
    timelines,
    breakdowns,
    quality,
    maintenance,
    streams,
    estimates,
    network,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
