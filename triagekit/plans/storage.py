"""Queries on the JSON archive, the keyed ticket table and downstream alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.jobs.storage import (
    archive_documents,
    append_to_outbox,
    initialize_current_table,
    upsert_documents,
)
from triagekit.operators.alerts import (
    build_document_alerts,
    fan_out,
    find_missed_urgent_tickets,
    subscribers,
)
from triagekit.operators.audits import reconcile
from triagekit.operators.records import with_flat_scores
from triagekit.operators.rows import repartition_small_input
from triagekit.sources.datasets import get_packed_archive_source, read_table
from triagekit.workspace import generate_scratch_path


def write_dated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every execution to a JSON archive partitioned by processing date, and read the archive back."""
    return archive_documents(
        read_table(spark, data_dir, "workflow_documents"),
        generate_scratch_path(spark, "archive"),
    ).read()


def upsert_current_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert enriched tickets into the keyed table and return it. The latest write replaces the entire row."""
    scratch_dir = generate_scratch_path(spark, "keyed-store")
    table = initialize_current_table(
        read_table(spark, data_dir, "current_tickets"), f"{scratch_dir}/current"
    )
    upsert_documents(
        read_table(spark, data_dir, "workflow_documents"),
        table,
        f"{scratch_dir}/without_id",
    )
    return with_flat_scores(table.read())


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the keyed table with the archive, reporting tickets missing from either and mismatched fields."""
    return reconcile(
        read_table(spark, data_dir, "current_tickets"),
        repartition_small_input(get_packed_archive_source(data_dir).read(spark)),
    )


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an outbox with an alert for each HIGH execution and an alarm for each new failure episode."""
    documents = read_table(spark, data_dir, "workflow_documents")
    runs = read_table(spark, data_dir, "workflow_runs")
    return (
        append_to_outbox(documents, runs, generate_scratch_path(spark, "outbox"))
        .read()
        .drop("ticket_id")
    )


def alert_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each HIGH alert to all subscribers."""
    alerts = build_document_alerts(
        read_table(spark, data_dir, "workflow_documents")
    ).distinct()
    deliveries = fan_out(
        alerts, subscribers(read_table(spark, data_dir, "subscriber_lists"))
    )
    return deliveries.select("execution_id", "recipient", "ticket_id", "message")


def missed_urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that raised no alert because the model returned CRITICAL or a variant spelling of HIGH."""
    return find_missed_urgent_tickets(read_table(spark, data_dir, "workflow_documents"))
