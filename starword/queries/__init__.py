"""Every analysis by name, as a function of a session and a folder of tables (see ``Dataset``).

A query that is built on a job runs that job in full, with scratch folders for its outputs. Where
SQL can state a query's result, the statement lies in ``sql/`` under the query's name.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starword.queries import deliveries, learned, ratings, reviews, steps, streams

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """All queries of this package, by function name."""
    return {
        name: function
        for module in (deliveries, ratings, reviews, streams, learned, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
