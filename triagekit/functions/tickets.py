"""Formats for ticket IDs, archive keys and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_string, lit, regexp_substr

from triagekit.functions.columns import ColumnOrName, as_column
from triagekit.functions.text import null_to_empty
from triagekit.functions.times import format_date

# External systems depend on these formats.
ARCHIVE_PREFIX = "tickets/"
FIRST_TICKET_NUMBER = 1000
ALERT_SUBJECT = "High Priority Ticket Alert"
ALERT_MESSAGE = "HIGH priority ticket detected %s submitted at %s: %s"


def id_prefix(submitted_at: ColumnOrName) -> Column:
    """Return the ``TKT-YYYYMMDD-`` prefix for the UTC submission date."""
    return concat(lit("TKT-"), format_date(submitted_at), lit("-"))


def ticket_id(submitted_at: ColumnOrName, ordinal: ColumnOrName) -> Column:
    """Build a ticket ID from the submission date and the ticket's zero-based ``ordinal`` within that day."""
    return concat(
        id_prefix(submitted_at),
        (as_column(ordinal) + FIRST_TICKET_NUMBER).cast("string"),
    )


def is_ticket_id(text: ColumnOrName) -> Column:
    """Check whether the entire string matches the ticket ID format."""
    return as_column(text).rlike(r"\ATKT-\d{8}-\d{4,}\z")


def extract_ticket_id(text: ColumnOrName) -> Column:
    """Return the first ticket ID in the text, or null if there is none."""
    return regexp_substr(text, lit(r"TKT-\d{8}-\d+"))


def archive_key(
    processed_at: ColumnOrName, ticket_id_col: ColumnOrName, root: str = ""
) -> Column:
    """Build a ticket's archive key, partitioned by processing date, or its full path if ``root`` is given."""
    prefix = f"{root.rstrip('/')}/{ARCHIVE_PREFIX}" if root else ARCHIVE_PREFIX
    id_text = coalesce(ticket_id_col, lit("None"))
    return concat(
        lit(prefix),
        format_date(processed_at, "/"),
        lit("/ticket_"),
        id_text,
        lit(".json"),
    )


def alert_message(
    ticket_id_col: ColumnOrName, submitted_at: ColumnOrName, reasoning: ColumnOrName
) -> Column:
    """Format the body of a HIGH priority alert, rendering nulls as empty strings."""
    return format_string(
        ALERT_MESSAGE,
        null_to_empty(ticket_id_col),
        null_to_empty(submitted_at),
        null_to_empty(reasoning),
    )
