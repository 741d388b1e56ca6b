"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the input tables listed in :mod:`plyscope.sources.catalog`. Queries that run a full job write
its tables to a new directory under ``spark.checkpoint.dir`` and return rows read back from there. To choose the output
location, call the job in :mod:`plyscope.plans` or :mod:`plyscope.streaming` directly.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "archives",
    "games",
    "silver",
    "reports",
    "studies",
    "models",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public queries of all topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
