"""Named queries: functions of a session and a folder of the lake's tables, as the command line runs them."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from canlake.queries import faults, files, fleet, frames, jobs, models, signals

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """All queries by name."""
    return {
        name: function
        for module in (faults, files, frames, signals, fleet, jobs, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
