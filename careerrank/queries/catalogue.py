"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from careerrank.queries import (
    audits,
    careers,
    descriptions,
    ingestion,
    links,
    rankings,
    scores,
    staging,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    ingestion,
    staging,
    scores,
    links,
    careers,
    rankings,
    descriptions,
    audits,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in AREAS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
