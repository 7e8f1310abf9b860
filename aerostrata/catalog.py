"""Registry of named queries, discovered from the public functions of the ``queries`` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# A query takes a SparkSession and the directory containing the input tables.
Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("plans", "reports", "quality", "series", "spatial", "models", "streaming")


def get_queries(area: str) -> dict[str, Query]:
    """Return the queries of one package, keyed by name."""
    module = import_module(f"aerostrata.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all packages, keyed by name."""
    return {name: query for area in AREAS for name, query in get_queries(area).items()}
