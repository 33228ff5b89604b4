"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import (
    clubs,
    estimates,
    feeds,
    ingest,
    matches,
    players,
    pressure,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            feeds,
            pressure,
            matches,
            clubs,
            players,
            quality,
            estimates,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
