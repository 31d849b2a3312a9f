"""Registry of the built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairloom.queries import (
    estimates,
    features,
    graphs,
    layouts,
    sets,
    stored,
    streams,
    vectors,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (layouts, features, sets, vectors, graphs, estimates, stored, streams)


def discover_queries() -> dict[str, Query]:
    """Return every public ``(spark, folder)`` function defined in a query module, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "folder"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
