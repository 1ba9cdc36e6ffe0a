"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketspark.queries import (
    audits,
    bars,
    board,
    chains,
    daily,
    forecasts,
    indicators,
    loads,
    models,
    news,
    questions,
    streams,
    ticks,
)

type Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(ticks, bars, board, daily, loads, audits, news, streams),
    *(indicators, forecasts, models, chains, questions),
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for `query`, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
