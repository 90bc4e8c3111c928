"""Ready-made queries over a data folder.

Each is a function of a session and a folder (see ``dataset``) that returns a DataFrame. A query
that has tables to write puts them in a new scratch folder, so it can be run at any time without
touching production tables. To keep those tables, call the job behind it with your own locations.

``sql`` holds an independent statement in DuckDB's SQL of what each query returns, where there is
one, and the tests hold the queries to it.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "stages",
    "lookups",
    "irrigation",
    "reports",
    "quality",
    "upkeep",
    "forecasts",
)


def catalog() -> dict[str, Query]:
    """All queries by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
