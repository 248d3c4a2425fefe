"""Ticket schema conversions between workflow documents, the archive, the keyed table and the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct
from pyspark.sql.types import StructType

from triagekit.functions.encoding import parse_json_object
from triagekit.functions.text import parse_number, strip
from triagekit.functions.tickets import archive_key
from triagekit.functions.times import to_calendar_date, format_iso_timestamp, parse_iso
from triagekit.operators.events import TICKET_FIELDS
from triagekit.operators.rows import with_computed
from triagekit.schemas import (
    CURRENT_TICKET,
    DATE,
    DOUBLE,
    LEGACY_TICKET,
    LONG,
    PROCESSED_TICKET,
    SCORE_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    record,
)

# Archive writer schema: the record's identifying columns, plus the ticket with both timestamps as strings.
ARCHIVE_RECORD = record(
    record(execution_id=LONG, archive_key=STRING, processed_date=DATE),
    **{
        field.name: STRING if field.dataType == TIMESTAMP_NTZ else field.dataType
        for field in PROCESSED_TICKET
    },
)

# Union of the fields in the current and legacy archive schemas.
ARCHIVE_FIELDS = tuple(dict.fromkeys(PROCESSED_TICKET.names + LEGACY_TICKET.names))

# Maps each stored column to its source path in a workflow document.
_DOCUMENT_PATHS = (
    TICKET_FIELDS
    | {
        f"customer_{name}": TICKET_FIELDS[name]
        for name in ("first_name", "last_name", "full_name", "email")
    }
    | {
        "customer_name": TICKET_FIELDS["full_name"],
        "sentiment": "sentiment_result.Sentiment",
        "sentiment_score": "sentiment_result.SentimentScore",
        "response_text": "reply.response",
        "priority": "reply.priority",
        "priority_reasoning": "reply.priority_reasoning",
    }
)


def attach(documents: DataFrame, name: str, **result: Column) -> DataFrame:
    """Add a step's result as the struct column ``name``, leaving the input columns unchanged."""
    return documents.withColumn(
        name, struct(*(value.alias(field) for field, value in result.items()))
    )


def select_document_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Select nested workflow document fields by flat column name; unmapped names are selected as is."""
    return documents.selectExpr(
        *(f"{_DOCUMENT_PATHS.get(name, name)} AS {name}" for name in names)
    )


def to_archive_records(documents: DataFrame) -> DataFrame:
    """Flatten workflow documents into archive records. Missing scores default to 0."""
    scores = {
        column: expr(f"coalesce(sentiment_result.SentimentScore.{field}, 0D)")
        for field, column in SCORE_COLUMNS.items()
    }
    metadata_cols = {
        "archive_key": archive_key("processed_at", TICKET_FIELDS["ticket_id"]),
        "processed_date": to_calendar_date("processed_at"),
        "processed_at": format_iso_timestamp("processed_at"),
    }
    return select_document_columns(
        documents.withColumns(scores | metadata_cols), *ARCHIVE_RECORD.names
    )


def to_current_items(documents: DataFrame) -> DataFrame:
    """Convert workflow documents to keyed-table items, including the two columns used to order writes."""
    return select_document_columns(
        documents, *CURRENT_TICKET.names, "processed_at", "execution_id"
    )


def with_flat_scores(items: DataFrame) -> DataFrame:
    """Select the 13 attributes of keyed-table items, flattening the nested scores into four columns."""
    scores = [
        f"sentiment_score.{field} AS {column}"
        for field, column in SCORE_COLUMNS.items()
    ]
    score_index = CURRENT_TICKET.names.index("sentiment_score")
    return items.selectExpr(
        *CURRENT_TICKET.names[:score_index],
        *scores,
        *CURRENT_TICKET.names[score_index + 1 :],
    )


def parse_tickets(
    df: DataFrame, json_col: str = "body", fields: Sequence[str] = ARCHIVE_FIELDS
) -> DataFrame:
    """Parse the JSON ticket in ``json_col``, adding its ``fields`` and a ``readable`` flag.

    All values stay strings, so a later cast can distinguish missing values from invalid ones. Parsing
    fewer fields is faster and does not affect ``readable``.
    """
    parsed_df = with_computed(
        df,
        "_record",
        parse_json_object(json_col, record(**dict.fromkeys(fields, STRING))),
    )
    return parsed_df.selectExpr(
        *df.columns, "_record IS NOT NULL AS readable", "_record.*"
    )


def parse_export(lines: DataFrame, fields: Sequence[str] = ARCHIVE_FIELDS) -> DataFrame:
    """Apply :func:`parse_tickets` to export lines, trimming whitespace and skipping blank lines."""
    stripped_df = with_computed(lines, "_stripped", strip("line_text")).filter(
        "_stripped != ''"
    )
    return parse_tickets(stripped_df, "_stripped", fields).drop("_stripped")


def build_cast_expressions(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Build a cast expression for each column of ``df`` whose type differs from its type in ``schema``."""
    string_parsers = {TIMESTAMP_NTZ: parse_iso, DOUBLE: parse_number}
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {}
    for field in schema:
        if source_types.get(field.name, field.dataType) == field.dataType:
            continue
        parser = (
            string_parsers.get(field.dataType)
            if source_types[field.name] == STRING
            else None
        )
        cast_exprs[field.name] = (
            parser(field.name) if parser else col(field.name).try_cast(field.dataType)
        )
    return cast_exprs


def cast_to_schema(df: DataFrame, schema: StructType = PROCESSED_TICKET) -> DataFrame:
    """Cast existing columns to their types in ``schema``, leaving others unchanged. Invalid values become null."""
    return df.withColumns(build_cast_expressions(df, schema))


def upgrade_legacy(tickets: DataFrame) -> DataFrame:
    """Fill a missing full name from the legacy ``customer_name``, and flag records with that field as ``legacy``."""
    return tickets.withColumns(
        {
            "customer_full_name": coalesce("customer_full_name", "customer_name"),
            "legacy": col("customer_name").isNotNull(),
        }
    )


def parse_typed_tickets(files: DataFrame) -> DataFrame:
    """Parse current or legacy archive files and cast their columns to the warehouse types."""
    return cast_to_schema(upgrade_legacy(parse_tickets(files)))


def to_legacy_schema(tickets: DataFrame) -> DataFrame:
    """Convert tickets to the 17-column legacy schema, in which all columns but the scores are strings."""
    return cast_to_schema(tickets, LEGACY_TICKET).selectExpr(*LEGACY_TICKET.names)
