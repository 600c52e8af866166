"""Registry of built-in queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from subtally.forecasting import queries as forecasting
from subtally.metrics import queries as metrics
from subtally.models import queries as models
from subtally.plans import queries as plans
from subtally.quality import queries as quality
from subtally.sources import queries as sources
from subtally.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the packages' `queries` modules, keyed by name."""
    return {
        name: member
        for module in (plans, sources, models, quality, metrics, streaming, forecasting)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
