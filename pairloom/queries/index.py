"""Registry of built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pairloom.queries import (
    clinical,
    cohorts,
    counting_steps,
    curation,
    embeddings,
    estimates,
    graphs,
    learning,
    scoring_steps,
    streams,
    terms,
    updates,
)

_MODULES = (
    clinical,
    terms,
    cohorts,
    embeddings,
    updates,
    streams,
    graphs,
    estimates,
    learning,
    curation,
    counting_steps,
    scoring_steps,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name, with its SQL statement if any."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
