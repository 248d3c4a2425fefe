"""Batch jobs that load the full archive into typed tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, lit, transform, when

from triagekit.functions.times import to_calendar_date
from triagekit.operators.quality import drop_incomplete, check_constraints
from triagekit.operators.records import parse_tickets, parse_typed_tickets
from triagekit.operators.rows import (
    cached,
    earliest,
    latest,
    repartition_small_input,
    estimate_size_bytes,
    with_computed,
)
from triagekit.schemas import (
    ARCHIVE_FILE,
    DATE,
    BOOLEAN,
    PROCESSED_TICKET,
    REQUIRED_COLUMNS,
    STRING,
    record,
)
from triagekit.session import run_concurrently
from triagekit.sources.tables import AppendTable, KeyedTable

logger = logging.getLogger(__name__)

COMPACTED_TICKET_SCHEMA = record(
    record(object_key=STRING, legacy=BOOLEAN, processed_date=DATE), PROCESSED_TICKET
)
QUARANTINED_FILE_SCHEMA = record(ARCHIVE_FILE, cause=STRING)


@dataclass(frozen=True)
class AppendReport:
    """Counts of archive records read, skipped and appended in one run."""

    read: int
    skipped: int
    appended: int


def compact_archive(
    files: DataFrame, location: str, quarantine_location: str
) -> AppendTable:
    """Compact archive files of both versions into one typed Parquet table, partitioned by processing date.

    Unreadable files are quarantined. Rebalancing writes a single file for a small partition and
    splits a large one into full-sized files.
    """
    spark = files.sparkSession
    table = AppendTable(spark, location, COMPACTED_TICKET_SCHEMA, "processed_date")
    quarantine = AppendTable(spark, quarantine_location, QUARANTINED_FILE_SCHEMA)
    files = repartition_small_input(files)
    tickets = parse_typed_tickets(files).withColumn(
        "processed_date", to_calendar_date("processed_at")
    )
    readable = tickets.filter("readable").selectExpr(*COMPACTED_TICKET_SCHEMA.names)
    unreadable = parse_tickets(files, fields=["ticket_id"]).filter("NOT readable")
    unreadable = unreadable.withColumn("cause", lit("unreadable"))
    run_concurrently(
        spark,
        lambda: table.append_new(
            readable, "object_key", unique=True, complete=_rebalance_by_date
        ),
        lambda: quarantine.append_new(unreadable, "object_key", unique=True),
    )
    return table


def open_keyed_warehouse(spark: SparkSession, location: str) -> KeyedTable:
    """Open a warehouse keyed by ticket id. ``object_key`` tracks each row's source archive file."""
    schema = record(PROCESSED_TICKET, object_key=STRING)
    return KeyedTable(
        spark, location, schema, ["ticket_id"], ["processed_at", "object_key"]
    )


def read_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Read tickets from a keyed, append-only or plain Parquet warehouse. Any other layout raises ValueError."""
    keyed_table = open_keyed_warehouse(spark, location)
    tickets = (
        keyed_table.read()
        if keyed_table.exists()
        else spark.read.schema(PROCESSED_TICKET).parquet(str(location))
    )
    if not estimate_size_bytes(tickets):
        raise ValueError(f"{location} holds no warehouse table")
    return tickets.select(*PROCESSED_TICKET.names)


def initialize_keyed_warehouse(tickets: DataFrame, location: str) -> KeyedTable:
    """Seed the keyed warehouse with the latest row per ticket if it does not exist."""
    table = open_keyed_warehouse(tickets.sparkSession, location)
    if not table.exists():
        table.replace(
            latest(tickets, ["ticket_id"], ["processed_at"]).withColumn(
                "object_key", lit(None).cast(STRING)
            )
        )
    return table


def merge_archive(
    files: DataFrame, warehouse: KeyedTable, quarantine_location: str
) -> AppendTable:
    """Upsert valid archive records on ``ticket_id``, quarantine the rest and return the quarantine table.

    The latest ``processed_at`` wins. Ties are broken by the greatest object key, and rows with
    no source file rank last.
    """
    violations = check_constraints(
        required=[*REQUIRED_COLUMNS, "processed_at"], count_bytes=False
    )
    summary = array_join(
        transform(
            violations, lambda item: concat_ws(":", item.column_name, item.violation)
        ),
        ",",
    )
    cause = when(col("readable"), summary).otherwise("unreadable")
    validated = with_computed(
        parse_typed_tickets(repartition_small_input(files)), "cause", cause
    )
    quarantine = AppendTable(
        warehouse.spark, quarantine_location, QUARANTINED_FILE_SCHEMA
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(validated.filter("cause = ''")),
        lambda: quarantine.append_new(
            validated.filter("cause != ''"), "object_key", unique=True
        ),
    )
    return quarantine


def initialize_warehouse(tickets: DataFrame, location: str) -> AppendTable:
    """Seed the append-only warehouse with ``tickets``, unmodified, if it does not exist."""
    table = AppendTable(tickets.sparkSession, location, PROCESSED_TICKET)
    if not table.exists():
        table.append(tickets, "initial")
    return table


def append_new_tickets(
    files: DataFrame, warehouse: AppendTable
) -> tuple[DataFrame, AppendReport]:
    """Append the earliest complete record of each new ticket. Returns the appended rows and a report."""
    complete_tickets = drop_incomplete(
        parse_typed_tickets(repartition_small_input(files))
    ).selectExpr(*PROCESSED_TICKET.names, "modified_at", "object_key")
    with cached(
        earliest(complete_tickets, ["ticket_id"], ["modified_at", "object_key"])
    ) as deduplicated:
        appended = warehouse.append_new(deduplicated, "ticket_id", unique=True)
    read_count = files.count()
    appended_count = appended.count()
    report = AppendReport(read_count, read_count - appended_count, appended_count)
    logger.info("appended to %s: %s", warehouse.location, report)
    return appended, report


def _rebalance_by_date(tickets: DataFrame) -> DataFrame:
    return tickets.hint("rebalance", "processed_date")
