"""Output tables managed by the support desk pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from triagekit.operators.records import ARCHIVE_RECORD
from triagekit.schemas import (
    CURRENT_TICKET,
    DEAD_LETTER,
    LONG,
    NOTIFICATION,
    TIMESTAMP_NTZ,
    record,
)
from triagekit.sources.tables import AppendTable, KeyedTable


def current_table(
    spark: SparkSession,
    location: str,
    order_by: Sequence[str] = ("processed_at", "execution_id"),
) -> KeyedTable:
    """Return the current-state table: each ticket's 13 attributes, processing time and execution ID."""
    schema = record(CURRENT_TICKET, processed_at=TIMESTAMP_NTZ, execution_id=LONG)
    return KeyedTable(spark, location, schema, ["ticket_id"], order_by)


def archive_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the archive table: the full ticket processing history, as JSON Lines partitioned by processing date."""
    return AppendTable(
        spark, location, ARCHIVE_RECORD, "processed_date", file_format="json"
    )


def outbox_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the outbox table of alerts and alarms pending delivery."""
    return AppendTable(spark, location, NOTIFICATION)


def dead_letter_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the dead-letter table, which stores failed stream records unchanged so that they can be replayed."""
    return AppendTable(spark, location, DEAD_LETTER)
