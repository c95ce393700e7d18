"""Query registry, used by the CLI and other callers to look up a query by name at run time."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerloom.plans import (
    correlations,
    indicators,
    ingestion,
    models,
    performance,
    quality,
    runs,
    streams,
    watchlists,
)

TOPICS = (
    runs,
    ingestion,
    quality,
    indicators,
    performance,
    watchlists,
    correlations,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
