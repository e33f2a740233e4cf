"""Expressions on bigint ids."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def isin_ids(expression: str, ids: Iterable[int]) -> Column:
    """Test whether a column or SQL expression is in `ids`. Unlike `isin`, this passes all ids in one JVM call."""
    literals = ", ".join(f"{id_:d}L" for id_ in ids)
    return expr(f"{expression} IN ({literals})" if literals else "false")
