"""Every job and report, ready to run against a snapshot folder as `function(spark, data_dir)`.

Reports read the snapshot. Jobs run for real, but in scratch space, and return the table that they leave
behind, so a load can be rehearsed without touching production.

Beside each module is a `_sql` module that states the same results in DuckDB's SQL, for the tests.
"""

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.conform import amounts_as_doubles

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_REGISTRY: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Mark a ready-made query. Its amounts are worked out in decimals and handed over as doubles."""

    @wraps(function)
    def with_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
        return amounts_as_doubles(function(spark, data_dir))

    _QUERY_REGISTRY[function.__name__] = with_doubles
    return with_doubles


def all_queries() -> dict[str, Query]:
    """The queries of all modules of this package, by name."""
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(_QUERY_REGISTRY)
