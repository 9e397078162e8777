"""Look up the predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from cardsieve.queries import (
    audits,
    estimates,
    intake,
    leads,
    learning,
    outputs,
    reporting,
    vendors,
    watch_list,
)

TOPICS = (
    intake,
    vendors,
    watch_list,
    outputs,
    reporting,
    audits,
    leads,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in TOPICS
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
