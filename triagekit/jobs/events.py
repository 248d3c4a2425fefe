"""Batch jobs that process stored stream records and publish tickets to the stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from triagekit.functions.times import utc_now
from triagekit.jobs.warehouse import read_warehouse
from triagekit.operators.alerts import build_ticket_alerts
from triagekit.operators.events import (
    filter_valid_submissions,
    decode_records,
    encode_events,
    ticket_data_struct,
    ticket_field,
)
from triagekit.operators.failures import require_no_failures, split_failures
from triagekit.operators.joins import get_latest_with_few_duplicates
from triagekit.operators.rows import repartition_small_input
from triagekit.operators.triage import assess
from triagekit.schemas import DEAD_LETTER, ENVELOPE, STREAM_RECORD, STRING, record
from triagekit.sources.tables import AppendTable, generate_batch_name

ROUTED_RECORD_SCHEMA = record(DEAD_LETTER, ticket=ENVELOPE, outcome=STRING)


def split_records(
    records: DataFrame, output_path: str, fail_on_bad: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Route decoded records to the ``outcome=good`` partition and raw invalid records to ``outcome=dead``.

    Writes each record once, in a single pass, and returns the valid and dead-letter records in that
    order. With ``fail_on_bad``, an invalid record raises before anything is written.
    """
    if fail_on_bad:
        require_no_failures(
            split_failures(decode_records(records))[1], "sequence_no", "reason"
        )
    routed_df = decode_records(repartition_small_input(records)).selectExpr(
        "sequence_no",
        "partition_key",
        "arrived_at",
        "failure.*",
        "if(failure IS NULL, NULL, payload) AS payload",
        "if(failure IS NULL, ticket, NULL) AS ticket",
        "if(failure IS NULL, 'good', 'dead') AS outcome",
    )
    output_table = AppendTable(
        records.sparkSession, output_path, ROUTED_RECORD_SCHEMA, "outcome"
    )
    output_table.append_new(routed_df, "sequence_no")
    valid_df = output_table.read(["good"]).select(
        "sequence_no", "partition_key", "arrived_at", "ticket"
    )
    return valid_df, output_table.read(["dead"]).select(*DEAD_LETTER.names)


def backfill_alerts(spark: SparkSession, source_path: str) -> DataFrame:
    """Triage the stream records at ``source_path`` in one batch and return the resulting alerts."""
    records = spark.read.schema(STREAM_RECORD).parquet(str(source_path))
    tickets = assess(filter_valid_submissions(repartition_small_input(records))).select(
        col("sequence_no").alias("execution_id"),
        col("arrived_at").alias("processed_at"),
        ticket_field("ticket_id"),
        ticket_field("submitted_at"),
        "priority",
        "priority_reasoning",
    )
    return (
        build_ticket_alerts(tickets, keep=["submitted_at"])
        .selectExpr(
            "execution_id AS sequence_no",
            "ticket_id",
            "submitted_at",
            "subject AS alert_subject",
            "message",
        )
        .distinct()
    )


def publish(
    events: DataFrame, target_path: str, batch_name: str | None = None
) -> DataFrame:
    """Append encoded events to the file stream at ``target_path`` and return the published records.

    Every call appends a new batch, unless it reuses the ``batch_name`` of an earlier call.
    """
    batch_name = batch_name or generate_batch_name()
    stream_table = AppendTable(events.sparkSession, target_path, STREAM_RECORD)
    max_sequence_no = (
        stream_table.read().agg(F.max("sequence_no")).first()[0]
        if stream_table.exists()
        else None
    )
    sequence_no = monotonically_increasing_id() + (max_sequence_no or 0) + 1
    stream_table.append(
        events.withColumns({"sequence_no": sequence_no, "arrived_at": utc_now()}),
        batch_name,
    )
    return stream_table.read_batch(batch_name)


def publish_to_kafka(events: DataFrame, topic: str, options: Mapping[str, str]) -> None:
    """Publish events to a Kafka topic. Unlike :func:`publish`, this sends plain JSON and Kafka assigns the offsets."""
    messages = events.selectExpr("partition_key AS key", "unbase64(payload) AS value")
    messages.write.save(format="kafka", topic=topic, **options)


def publish_tickets(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    batch_name: str | None = None,
) -> DataFrame:
    """Publish the latest row per ticket from the warehouse table at ``source_path``, for a replay or migration."""
    tickets = read_warehouse(spark, source_path).select(
        "ticket_id", "processed_at", "submitted_at", ticket_data_struct()
    )
    return publish(
        encode_events(
            get_latest_with_few_duplicates(tickets, ["ticket_id"], ["processed_at"])
        ),
        target_path,
        batch_name,
    )
