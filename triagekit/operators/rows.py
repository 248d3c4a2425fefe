"""Skew-tolerant helpers for selecting, indexing and partitioning rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from triagekit.functions.columns import ColumnOrName

# Spark reads inputs below this size in one or two tasks, regardless of how many cores are idle.
_SMALL_INPUT_BYTES = 8 * 2**20
# Minimum on-disk text size that justifies the overhead of launching a task.
_MIN_TASK_BYTES = 128 * 2**10


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for ``rows``, or a very large value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes to parallelize expensive per-row work. Return others unchanged."""
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _SMALL_INPUT_BYTES
        else rows
    )


def with_computed(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter that
    uses it. A single-row generator prevents that while still allowing predicate pushdown on other columns.

    Spark 4.1 can lose a column when it prunes nested fields through a generator, so inputs with structs
    use an always-true condition on the partition id instead. This blocks all predicate pushdown, so
    filter those inputs first.
    """
    if any("struct<" in dtype for _, dtype in rows.dtypes):
        return rows.withColumn(
            output_col, when(F.expr("spark_partition_id() >= 0"), expr)
        )
    return rows.withColumn(output_col, explode(array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Spark recomputes partitions if an executor is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def latest(rows: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the full row with the maximum ``order_by`` value for each key.

    Partial aggregation means each task shuffles at most one row per key. Select the columns you
    need first, because column pruning does not apply through this aggregate.
    """
    return _select_row_per_key(rows, key, order_by, "max_by")


def earliest(rows: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the full row with the minimum ``order_by`` value for each key; see :func:`latest`."""
    return _select_row_per_key(rows, key, order_by, "min_by")


def get_latest_tickets(tickets: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``ticket_id``, ``processed_at`` and ``columns`` from each ticket's latest warehouse row.

    The columns are computed before the shuffle, so long text fields need not be shuffled.
    """
    return latest(
        tickets.select("ticket_id", "processed_at", *columns),
        ["ticket_id"],
        ["processed_at"],
    )


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows for each key, with a 1-based row number in ``rank_col``.

    For limits up to 1000, Spark applies the limit in each task before the shuffle, which mitigates skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_sparse_index(
    rows: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    output_col: str,
    num_buckets: int = 4096,
) -> DataFrame:
    """Add a non-negative index that is unique per group and independent of input order, but may have gaps.

    Rows are hashed into buckets that are numbered independently, and bucket ``i`` uses the indices where
    ``index % num_buckets == i``. This avoids sorting an entire group in one task.
    """
    bucket = pmod(xxhash64(*id_cols), lit(num_buckets))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols, bucket).orderBy(*id_cols))
        .cast("long")
    )
    return rows.withColumn(output_col, (row_number - 1) * num_buckets + bucket)


def with_dense_index(
    rows: DataFrame, id_col: str, output_col: str, num_buckets: int = 64
) -> tuple[DataFrame, int]:
    """Add a contiguous 0-based index independent of input order. Return the DataFrame and its row count."""
    bucket = pmod(xxhash64(id_col), lit(num_buckets))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    *offsets, row_count = accumulate(
        (bucket_sizes.get(bucket_id, 0) for bucket_id in range(num_buckets)), initial=0
    )
    bucket_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        bucket.cast("int")
    ]
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(id_col))
    return rows.withColumn(output_col, bucket_offset + row_number - 1), row_count


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols_sql = ", ".join(f"`{name}`" for name in rows.columns if name not in key)
    order_cols_sql = ", ".join(f"`{name}`" for name in order_by)
    deduplicated = rows.groupBy(*key).agg(
        F.expr(
            f"{agg_func}(struct({value_cols_sql}), struct({order_cols_sql})) AS _row"
        )
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in key else f"_row.`{name}`" for name in rows.columns)
    )
