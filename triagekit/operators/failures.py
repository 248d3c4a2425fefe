"""Row-level error handling.

A step that cannot process a row records its name and the reason in the ``failure`` column, and
downstream steps skip that row. A bad record therefore never blocks the rest of the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, when

from triagekit.functions.columns import evaluate_once


class BadRecordError(ValueError):
    """Raised when a job configured to fail on invalid input encounters a bad record."""


def failure_struct(step: str, reason: Column) -> Column:
    """Build the ``failure`` struct for ``step``, or null where ``reason`` is null."""
    return evaluate_once(
        reason,
        lambda col: when(
            col.isNotNull(), struct(lit(step).alias("step"), col.alias("reason"))
        ),
    )


def with_failure(df: DataFrame, step: str, reason: Column) -> DataFrame:
    """Record a failure of ``step`` on rows with a non-null ``reason``, preserving any earlier failure."""
    existing_cols = ["failure"] if "failure" in df.columns else []
    return df.withColumn(
        "failure", coalesce(*existing_cols, failure_struct(step, reason))
    )


def split_failures(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and failed rows, the latter with ``step`` and ``reason`` columns."""
    valid_df = df.filter("failure IS NULL").drop("failure")
    return valid_df, df.filter("failure IS NOT NULL").select("*", "failure.*").drop(
        "failure"
    )


def require_no_failures(failed_df: DataFrame, *report_cols: str) -> None:
    """Raise :class:`BadRecordError` if any row failed, reporting the first when sorted by ``report_cols``."""
    first_failure = failed_df.select(*report_cols).orderBy(*report_cols).first()
    if first_failure is not None:
        raise BadRecordError(f"bad input: {first_failure.asDict()}")
