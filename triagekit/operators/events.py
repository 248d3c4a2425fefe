"""Ticket event serialization: decoding raw stream records and encoding tickets as events."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from triagekit.functions.encoding import (
    decode_base64,
    decode_utf8,
    encode_base64,
    parse_json_object,
    to_json_with_nulls,
)
from triagekit.functions.times import format_iso_timestamp
from triagekit.operators.failures import failure_struct
from triagekit.operators.rows import with_computed
from triagekit.schemas import ENVELOPE, SUBMISSION_EVENT, TICKET_DATA, get_leaf_fields

# Maps each envelope field's flattened name to its nested path in the ``ticket`` column.
TICKET_FIELDS = {
    "event_name": "ticket.eventName",
    "ticket_id": "ticket.ticketId",
    "submitted_at": "ticket.submittedAt",
} | {
    field.name: f"ticket.data.{path}"
    for path, field in get_leaf_fields(TICKET_DATA).items()
}


def ticket_field(name: str) -> Column:
    """Return a ``ticket`` envelope field aliased to its flattened name; null if any parent struct is null."""
    return F.expr(f"{TICKET_FIELDS[name]} AS {name}")


def is_submission() -> Column:
    """Check whether ``ticket`` is a submission event. The match is case- and whitespace-sensitive."""
    return col("ticket.eventName").eqNullSafe(SUBMISSION_EVENT)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode ``payload`` into a ``ticket`` envelope and set ``failure`` on records that cannot be ingested.

    Only submissions are checked for required fields, because intake ignores other event types.
    """
    payload_bytes = decode_base64("payload")
    payload_text = decode_utf8(payload_bytes)
    decode_error = (
        when(payload_bytes.isNull(), "bad_base64")
        .when(payload_text.isNull(), "bad_utf8")
        .otherwise("bad_json")
    )
    validation_error = when(ticket_field("ticket_id").isNull(), "no_ticket_id").when(
        ticket_field("description").isNull(), "no_description"
    )
    reason = when(col("ticket").isNull(), decode_error).when(
        is_submission(), validation_error
    )
    decoded = with_computed(
        records, "ticket", parse_json_object(payload_text, ENVELOPE)
    )
    return decoded.withColumn("failure", failure_struct("decode", reason))


def filter_events(events: DataFrame, allowed: Mapping[str, Iterable[str]]) -> DataFrame:
    """Keep the events in which each field in ``allowed`` has one of its allowed values. Nulls never match."""
    for name, values in allowed.items():
        events = events.filter(ticket_field(name).isin(list(values)))
    return events


def filter_valid_submissions(records: DataFrame) -> DataFrame:
    """Return the valid submission records with their decoded ``ticket``.

    Redelivered records are not deduplicated here: that is cheaper once the text columns are dropped.
    """
    decoded = decode_records(records).drop("payload", "failure")
    has_required_fields = (
        ticket_field("ticket_id").isNotNull() & ticket_field("description").isNotNull()
    )
    return filter_events(decoded, {"event_name": [SUBMISSION_EVENT]}).filter(
        has_required_fields
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the ``ticket`` struct into one column per field."""
    fields = [f"{path} AS {name}" for name, path in TICKET_FIELDS.items()]
    return events.selectExpr(
        *(
            expr
            for name in events.columns
            for expr in (fields if name == "ticket" else [name])
        )
    )


def ticket_data_struct() -> Column:
    """Build the envelope's ``data`` struct from a warehouse row. ``company`` is null as the row has no such column."""
    contact = struct(
        *(
            col(f"customer_{name}").alias(name)
            for name in ("first_name", "last_name", "full_name", "email")
        ),
        lit(None).cast("string").alias("company"),
    )
    return struct(
        "subject",
        "description",
        contact.alias("customer_contact_information"),
        struct("product", "issue_type").alias("product_issue_information"),
    ).alias("data")


def encode_events(tickets: DataFrame) -> DataFrame:
    """Encode ``ticket_id``, ``submitted_at`` and ``data`` as submission records: ``partition_key``, ``payload``."""
    envelope = struct(
        lit(SUBMISSION_EVENT).alias("eventName"),
        col("ticket_id").alias("ticketId"),
        format_iso_timestamp("submitted_at").alias("submittedAt"),
        "data",
    )
    payload = encode_base64(to_json_with_nulls(envelope))
    return tickets.select(
        col("ticket_id").alias("partition_key"), payload.alias("payload")
    )
