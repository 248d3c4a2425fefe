"""Approximate distinct counts in bounded memory using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

from triagekit.functions.columns import ColumnOrName

# A sketch has m = 2 ** precision registers and a standard error of 1.04 / sqrt(m), or 0.8% at this precision.
DEFAULT_PRECISION = 14


def distinct_sketch(col: ColumnOrName, precision: int = DEFAULT_PRECISION) -> Column:
    """Aggregate a group's non-null values into a sketch. Merge sketches with ``hll_union_agg``."""
    return hll_sketch_agg(col, precision)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Return the estimated distinct count, independent of insertion order.

    A sketch's direct estimate depends on insertion order. Unioning it with itself removes that dependency.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
