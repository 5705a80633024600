"""Registry of all queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lotbook.analysis import queries as analysis
from lotbook.plans import queries as plans
from lotbook.quality import queries as quality
from lotbook.streaming import queries as streaming
from lotbook.warehouse import queries as warehouse
from lotbook.wealth import queries as wealth


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the modules' public functions by name, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


REPORTS = discover_queries(plans, wealth, quality, warehouse, analysis, streaming)
