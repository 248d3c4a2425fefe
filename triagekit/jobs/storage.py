"""Batch jobs that write enriched tickets to the archive, the keyed table and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, lit

from triagekit.operators.alarms import (
    DEFAULT_ALARM,
    AlarmSetting,
    build_alarm_notifications,
    with_alarm_states,
    count_failures,
)
from triagekit.operators.alerts import build_document_alerts
from triagekit.operators.events import ticket_field
from triagekit.operators.records import to_archive_records, to_current_items
from triagekit.schemas import LONG, TIMESTAMP_NTZ, WORKFLOW_DOCUMENT
from triagekit.session import run_concurrently
from triagekit.sources.stores import archive_table, current_table, outbox_table
from triagekit.sources.tables import AppendTable, KeyedTable


def archive_documents(documents: DataFrame, location: str) -> AppendTable:
    """Append new executions to the archive, partitioned by processing date."""
    archive = archive_table(documents.sparkSession, location)
    archive.append_new(to_archive_records(documents), "execution_id")
    return archive


def initialize_current_table(items: DataFrame, location: str) -> KeyedTable:
    """Seed the keyed table with ``items`` if it does not exist. Any upserted document overwrites its seed row."""
    table = current_table(items.sparkSession, location)
    if not table.exists():
        table.replace(
            items.withColumns(
                {
                    "processed_at": lit(None).cast(TIMESTAMP_NTZ),
                    "execution_id": lit(None).cast(LONG),
                }
            )
        )
    return table


def upsert_documents(
    documents: DataFrame, table: KeyedTable, quarantine_location: str
) -> AppendTable:
    """Upsert documents into the keyed table. The latest document per ticket replaces the entire row.

    Returns the quarantine table, which holds the documents that have no ticket id.
    """
    quarantine = AppendTable(table.spark, quarantine_location, WORKFLOW_DOCUMENT)
    has_id = ticket_field("ticket_id").isNotNull()
    run_concurrently(
        table.spark,
        lambda: table.upsert(to_current_items(documents.filter(has_id))),
        lambda: quarantine.append_new(documents.filter(~has_id), "execution_id"),
    )
    return quarantine


def append_to_outbox(
    documents: DataFrame,
    runs: DataFrame,
    location: str,
    alarm: AlarmSetting = DEFAULT_ALARM,
) -> AppendTable:
    """Append HIGH-priority ticket alerts and failure alarms that are not already in the outbox.

    Each alarm episode is notified once, even if late-arriving data moves its start before the period already notified.
    """
    failure_counts = count_failures(
        runs.filter("status = 'FAILED'"), alarm.period_seconds
    )
    outbox = outbox_table(documents.sparkSession, location)
    episode = count_if("notify").over(
        Window.partitionBy("workflow").orderBy("period_start")
    )
    alarm_periods = (
        with_alarm_states(failure_counts, alarm)
        .filter("state = 'ALARM'")
        .withColumn("episode", episode)
    )
    sent_alarms = (
        outbox.read()
        .filter("kind = 'alarm'")
        .selectExpr("workflow", "raised_at AS period_start")
    )
    notified = alarm_periods.join(
        sent_alarms, ["workflow", "period_start"], "left_semi"
    )
    alarms = build_alarm_notifications(
        alarm_periods.filter("notify").join(
            notified, ["workflow", "episode"], "left_anti"
        )
    )
    outbox.append_new(build_document_alerts(documents).unionByName(alarms), "alert_id")
    return outbox
