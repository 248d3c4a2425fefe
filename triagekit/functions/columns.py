"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat_ws,
    create_map,
    lit,
    transform,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(col: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(col)``, evaluating ``col`` once regardless of how often ``func`` references it."""
    return transform(array(col), func)[0]


def translate(col: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``col`` in a small constant ``mapping``, returning null for missing keys."""
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_col, as_column(col))


def matching_names_array(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def matching_names_csv(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)
