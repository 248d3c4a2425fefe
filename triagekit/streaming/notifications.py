"""A shared outbox for streaming ticket alerts and failure alarms, with fan-out to every subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct

from triagekit.functions.times import (
    MINUTE,
    floor_time,
    format_iso_timestamp,
    time_bucket_index,
)
from triagekit.operators.alarms import build_alarm_notifications
from triagekit.operators.alerts import build_document_alerts, fan_out, subscribers
from triagekit.operators.rows import earliest
from triagekit.schemas import (
    LONG,
    NOTIFICATION,
    STRING,
    TIMESTAMP_NTZ,
    WORKFLOW_DOCUMENT,
    WORKFLOW_RUN,
    record,
)
from triagekit.sources.streams import StreamSource
from triagekit.sources.tables import AppendTable
from triagekit.streaming.ledger import DeduplicationStore
from triagekit.streaming.runner import TimeSpan, run_micro_batches

LIVE_NOTIFICATION = record(NOTIFICATION, source_id=LONG, minute_start=TIMESTAMP_NTZ)
DELIVERY = record(
    kind=STRING,
    source_id=LONG,
    recipient=STRING,
    workflow=STRING,
    minute_start=TIMESTAMP_NTZ,
    raised_at=TIMESTAMP_NTZ,
    subject=STRING,
    message=STRING,
)
_FAILING_MINUTE = record(
    minute=STRING,
    workflow=STRING,
    period_start=TIMESTAMP_NTZ,
    reported_at=TIMESTAMP_NTZ,
    run_id=LONG,
)


def deliver_notifications(
    spark: SparkSession,
    documents: StreamSource,
    runs: StreamSource,
    subscriber_lists: DataFrame,
    target: str,
    state: str,
    every: str | None = None,
) -> AppendTable:
    """Append HIGH alerts and failure alarms to ``<target>/outbox`` and return the deliveries table.

    A failed run raises an alarm unless an earlier-arriving failure of the same workflow finished in the
    same or an adjacent minute, which avoids repeat alarms for a known incident. Duplicates are ignored,
    late rows are processed, and notifications are never retracted. A separate mailer sends the deliveries.
    """
    failure_minute_store = DeduplicationStore(
        spark, f"{target}/failing_minutes", _FAILING_MINUTE, "minute", "period_start"
    )
    outbox = DeduplicationStore(
        spark, f"{target}/outbox", LIVE_NOTIFICATION, "alert_id", "raised_at"
    )
    deliveries = AppendTable(spark, f"{target}/deliveries", DELIVERY)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        alerts_df = build_document_alerts(batch_df.filter("run_id IS NULL")).withColumn(
            "source_id", col("execution_id")
        )
        alarms_df = _detect_new_alarms(
            batch_df.filter("status = 'FAILED' AND finished_at IS NOT NULL"),
            failure_minute_store,
            batch,
        )
        new_notifications_df = outbox.admit(
            alerts_df.unionByName(alarms_df, allowMissingColumns=True), batch
        )
        deliveries.append(
            fan_out(new_notifications_df, subscribers(subscriber_lists)), batch
        )

    streams = documents.open(spark, WORKFLOW_DOCUMENT, state), runs.open(
        spark, WORKFLOW_RUN, state
    )
    run_micro_batches(
        streams[0].unionByName(streams[1], allowMissingColumns=True),
        process_batch,
        state,
        every,
    )
    return deliveries


def _detect_new_alarms(
    failures_df: DataFrame, failure_minute_store: DeduplicationStore, batch: str
) -> DataFrame:
    """Return new alarms using the first failure per workflow and minute, as no other can raise or suppress one."""
    period_start = floor_time("finished_at", MINUTE).alias("period_start")
    bucketed_df = failures_df.select("workflow", period_start, "reported_at", "run_id")
    first_failures_df = earliest(
        bucketed_df, ["workflow", "period_start"], ["reported_at", "run_id"]
    )
    new_minutes_df = failure_minute_store.admit(
        first_failures_df.withColumn(
            "minute", concat_ws("/", format_iso_timestamp("period_start"), "workflow")
        ),
        batch,
    )
    span = TimeSpan.of(new_minutes_df, "period_start")
    nearby_minutes_df = (
        failure_minute_store.read(span.widen(MINUTE, MINUTE))
        if span
        else new_minutes_df.withColumn("batch", lit(batch))
    )

    is_new = col("batch") == batch
    arrival_order = struct(is_new.alias("is_new"), "reported_at", "run_id")
    adjacent_window = (
        Window.partitionBy("workflow")
        .orderBy(time_bucket_index("period_start", MINUTE))
        .rangeBetween(-1, 1)
    )
    incident_starts_df = nearby_minutes_df.withColumn(
        "onset", is_new & (arrival_order == F.min(arrival_order).over(adjacent_window))
    ).filter("onset")
    alarms_df = build_alarm_notifications(
        incident_starts_df.withColumn("failures", lit(1)),
        keep=["run_id", "reported_at"],
    )
    return alarms_df.withColumnsRenamed(
        {"raised_at": "minute_start", "run_id": "source_id"}
    ).withColumnRenamed("reported_at", "raised_at")
