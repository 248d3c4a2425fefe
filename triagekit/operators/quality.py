"""Data-quality checks: nulls, declared constraints, keys and value formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    when,
)
from pyspark.sql.types import StructType

from triagekit.functions.columns import is_true, matching_names_array
from triagekit.functions.tickets import id_prefix, is_ticket_id
from triagekit.operators.records import build_cast_expressions
from triagekit.schemas import (
    PRIORITIES,
    PROCESSED_TICKET,
    REQUIRED_COLUMNS,
    SCORE_COLUMNS,
    SENTIMENTS,
    TEXT_LIMITS,
)

SCORE_SUM_TOLERANCE = 0.01


class NullsFoundError(ValueError):
    """Raised when the null check fails. ``counts`` covers every checked column, including those without nulls."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        self.total = sum(self.counts.values())
        super().__init__(f"the null gate found {self.total} null cells: {self.counts}")


def profile_nulls(
    df: DataFrame, schema: StructType = PROCESSED_TICKET, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``missing`` values and values that fail to cast, per group and column of ``schema``.

    All columns are counted in one pass. Columns absent from ``df`` are skipped.
    """
    cast_exprs = {
        f"_typed_{name}": expr
        for name, expr in build_cast_expressions(df, schema).items()
    }

    def count_non_nulls(name: str) -> Column:
        typed_col = f"_typed_{name}" if f"_typed_{name}" in cast_exprs else name
        return F.expr(
            f"struct('{name}' AS column_name, count(`{name}`) AS present, count(`{typed_col}`) AS kept)"
        )

    column_counts = array(
        *(count_non_nulls(name) for name in schema.names if name in df.columns)
    )
    return (
        df.withColumns(cast_exprs)
        .groupBy(*by)
        .agg(count("*").alias("rows"), column_counts.alias("columns"))
        .select(*by, "rows", inline("columns"))
        .selectExpr(
            *by,
            "column_name",
            "rows",
            "rows - present AS missing",
            "present - kept AS unconvertible",
            "rows - kept AS null_count",
        )
    )


def require_no_nulls(
    df: DataFrame, schema: StructType = PROCESSED_TICKET, require_all: bool = False
) -> None:
    """Raise :class:`NullsFoundError` if any column of ``schema`` contains a null after casting.

    Missing columns are ignored unless ``require_all`` is set, in which case they count as all null.
    """
    missing_fields = [field for field in schema if field.name not in df.columns]
    if require_all:
        df = df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
    elif len(missing_fields) == len(schema):
        return
    null_counts = dict(
        profile_nulls(df, schema).select("column_name", "null_count").collect()
    )
    if any(null_counts.values()):
        raise NullsFoundError(null_counts)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null. Empty strings count as non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(all_not_null(columns))


def check_constraints(
    required: Sequence[str] = REQUIRED_COLUMNS,
    limits: Mapping[str, int] = TEXT_LIMITS,
    count_bytes: bool = True,
) -> Column:
    """Return an array of each row's constraint violations, at most one per column.

    Each is a struct of ``column_name``, ``violation``, ``measured`` and ``allowed``. Some warehouses
    apply a length limit to UTF-8 bytes, which ``count_bytes`` checks as well.
    """

    def get_first_violation(name: str) -> Column:
        limit = limits.get(name)
        checks = (
            [(f"{name} IS NULL", "not_null", "int(NULL)", "int(NULL)")]
            if name in required
            else []
        )
        if limit is not None:
            exceeds_byte_limit = f"octet_length({name}) > {limit}"
            checks.append(
                (
                    f"{exceeds_byte_limit} AND length({name}) > {limit}",
                    "too_many_characters",
                    f"length({name})",
                    limit,
                )
            )
            if count_bytes:
                checks.append(
                    (
                        exceeds_byte_limit,
                        "too_many_bytes",
                        f"octet_length({name})",
                        limit,
                    )
                )
        cases = (
            f"WHEN {condition} THEN struct('{name}' AS column_name, '{violation}' AS violation,"
            f" {measured} AS measured, {allowed} AS allowed)"
            for condition, violation, measured, allowed in checks
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    return array_compact(
        array(*map(get_first_violation, dict.fromkeys([*required, *limits])))
    )


def find_constraint_violations(
    tickets: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value that violates a declared warehouse constraint, identified by ``key_cols``."""
    return tickets.select(*key_cols, inline(check_constraints()))


def find_duplicate_keys(tickets: DataFrame) -> DataFrame:
    """Find duplicate ticket IDs in the warehouse and classify the cause: collision, reprocessing or duplicate load."""
    processing_count = count("*")
    submission_count = count_distinct("submitted_at")
    cause = (
        when(submission_count > 1, "collision")
        .when(processing_count > 1, "reprocessed")
        .otherwise("loaded_twice")
    )
    # Rows with the same ID and timestamps are duplicates, so this leaves one row per processing event.
    processing_events = tickets.groupBy(
        "ticket_id", "submitted_at", "processed_at"
    ).count()
    return (
        processing_events.groupBy("ticket_id")
        .agg(
            F.sum("count").alias("row_count"),
            processing_count.alias("processings"),
            submission_count.alias("submissions"),
            cause.alias("cause"),
            F.min("processed_at").alias("first_processed_at"),
            F.max("processed_at").alias("last_processed_at"),
        )
        .filter("row_count > 1")
    )


def find_invalid_values(tickets: DataFrame) -> DataFrame:
    """Validate IDs, labels, scores and timestamps, returning one row per processing event and ``problem``."""
    scores = {name: col(SCORE_COLUMNS[name.title()]) for name in SENTIMENTS}
    in_range = is_true(reduce(and_, (score.between(0, 1) for score in scores.values())))
    label_score = coalesce(
        *(when(col("sentiment") == name, score) for name, score in scores.items())
    )
    problems = matching_names_array(
        {
            "id_format": ~is_ticket_id("ticket_id"),
            "id_day": is_ticket_id("ticket_id")
            & ~col("ticket_id").startswith(id_prefix("submitted_at")),
            "priority_value": ~is_true(col("priority").isin(*PRIORITIES)),
            "sentiment_value": ~is_true(col("sentiment").isin(*SENTIMENTS)),
            "score_range": ~in_range,
            "score_sum": in_range
            & (F.abs(reduce(add, scores.values()) - 1) > SCORE_SUM_TOLERANCE),
            "label_score": in_range & (greatest(*scores.values()) > label_score),
            "time_order": col("processed_at") < col("submitted_at"),
        }
    )
    return tickets.select(
        "ticket_id", "processed_at", explode(problems).alias("problem")
    ).distinct()
