"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodmill.queries import (
    estimates,
    models,
    people,
    posts,
    reports,
    streams,
    texts,
    trends,
    uploads,
    videos,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    texts,
    uploads,
    posts,
    videos,
    reports,
    trends,
    words,
    people,
    estimates,
    models,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
