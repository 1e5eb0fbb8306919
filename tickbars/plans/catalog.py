"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickbars.plans import (
    archive,
    bars,
    ingest,
    market,
    quality,
    serving,
    streams,
    transport,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (ingest, streams, bars, quality, serving, archive, transport, market)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
