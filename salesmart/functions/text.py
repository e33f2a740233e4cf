"""Expressions for normalizing strings and labeling rows with the conditions they match."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    explode,
    lit,
    nullif,
    translate,
    trim,
    when,
)


def comparison_key(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters. Return null for a blank string.

    Non-ASCII letters keep their case, so that two different addresses never get the same key.
    """
    normalized = translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(normalized, lit(""))


def _name_or_null(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in conditions.items()]


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first matching condition, or null if none matches."""
    return coalesce(*_name_or_null(conditions))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching conditions, in the given order."""
    return concat_ws(",", *_name_or_null(conditions))


def explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode the names of all matching conditions into one row each."""
    return explode(array_compact(array(*_name_or_null(conditions))))
