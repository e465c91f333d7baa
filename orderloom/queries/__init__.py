"""Predefined queries over a folder of exported tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
materialize tables write them to the session's temporary folder; to keep the output, call the
underlying job with your own target path.

Where a query can be expressed in SQL, the function is followed by a constant with the equivalent
DuckDB SQL, and the tests check that the results match.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "validation",
    "quarantine",
    "dedup",
    "audit",
    "sales",
    "customers",
    "timeliness",
    "ingestion",
    "dashboards",
    "health",
    "upkeep",
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
