"""Discover the built-in queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from serieslake.queries import (
    analysis,
    dashboard,
    ingestion,
    modelling,
    quality,
    refining,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    refining,
    storage,
    dashboard,
    quality,
    analysis,
    modelling,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public queries that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_query(function)
    }


def describe_queries() -> str:
    """Return one line per query, with its name and docstring summary."""
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
    width = max(map(len, summaries))
    return "\n".join(
        f"{name:{width}}  {summary}" for name, summary in summaries.items()
    )


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, arg in signature.parameters.items() if arg.default is arg.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
