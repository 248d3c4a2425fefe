"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from triagekit.operators.joins import join_null_safe


def exact_percentiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 20,
) -> DataFrame:
    """Compute nearest-rank percentiles per group: for each ``name: p``, the value at rank ``ceil(n * p / 100)``.

    ``counts`` has one row per group and integer ``value_col``, with its ``count``. A histogram with
    buckets of width ``2 ** bucket_bits`` locates each target rank in ascending order, and only those
    buckets are sorted. The cost of both steps is bounded by the value range, not the row count.
    """
    bucketed_df = counts.withColumn("_band", shiftright(value_col, bucket_bits))
    group_window = Window.partitionBy(*group_cols)

    def contains_percentile(percentile: int, preceding_count: Column) -> Column:
        rank = F.expr(f"(_total * {percentile} + 99) div 100")
        return (preceding_count < rank) & (rank <= preceding_count + col("count"))

    target_buckets = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn("_total", F.sum("count").over(group_window))
        .withColumn(
            "_below", F.sum("count").over(group_window.orderBy("_band")) - col("count")
        )
        .filter(
            reduce(
                or_,
                (contains_percentile(p, col("_below")) for p in percentiles.values()),
            )
        )
        .drop("count")
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    percentile_exprs = {
        name: when(contains_percentile(p, col("_before")), col(value_col))
        for name, p in percentiles.items()
    }
    return (
        join_null_safe(bucketed_df, target_buckets, [*group_cols, "_band"])
        .withColumn(
            "_before", col("_below") + F.sum("count").over(bucket_window) - col("count")
        )
        .groupBy(*group_cols)
        .agg(*(F.max(expr).alias(name) for name, expr in percentile_exprs.items()))
    )
