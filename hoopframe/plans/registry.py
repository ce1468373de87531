"""Registry of built-in queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hoopframe.plans import (
    estimates,
    evaluation,
    league,
    loading,
    lookups,
    players,
    quality,
    similarity,
    steps,
    streams,
)

QUERY_MODULES = (
    estimates,
    evaluation,
    league,
    loading,
    lookups,
    players,
    quality,
    similarity,
    steps,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
