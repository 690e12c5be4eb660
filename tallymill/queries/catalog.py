"""Registry of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill.queries import (
    accounts,
    estimates,
    ingest,
    loads,
    mart,
    merges,
    operations,
    serving,
    streams,
    tables,
    turnover,
)

_MODULES = (
    mart,
    turnover,
    accounts,
    operations,
    ingest,
    tables,
    merges,
    loads,
    serving,
    streams,
    estimates,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
