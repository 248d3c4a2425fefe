"""Queries that run a streaming monitor over a table and return its final result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.sources.datasets import read_table, get_table_stream_source
from triagekit.streaming import monitors, notifications, traffic
from triagekit.workspace import generate_scratch_path


def failure_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track failures and alarm state per workflow and minute, flagging when a notification was sent."""
    alarm = monitors.watch_failures(
        spark,
        get_table_stream_source(data_dir, "workflow_runs"),
        *_new_stream_paths(spark, "failure-alarm"),
    )
    return alarm.timeline().withColumnRenamed("period_start", "minute_start")


def stream_notification_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out streaming HIGH alerts and the alarm for each new failure episode to all subscribers."""
    sources = get_table_stream_source(
        data_dir, "workflow_documents"
    ), get_table_stream_source(data_dir, "workflow_runs")
    subscriber_lists = read_table(spark, data_dir, "subscriber_lists")
    return notifications.deliver_notifications(
        spark, *sources, subscriber_lists, *_new_stream_paths(spark, "notifications")
    ).read()


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track approximate run, failure and timeout counts and the slowest run per workflow and hour."""
    source = get_table_stream_source(data_dir, "workflow_runs")
    return monitors.watch_run_health(
        spark, source, *_new_stream_paths(spark, "run-health")
    ).read()


def stream_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily pass rates per criterion to detect drops in reply quality."""
    source = get_table_stream_source(data_dir, "reply_grades")
    return monitors.track_pass_rates(
        spark, source, *_new_stream_paths(spark, "pass-rates")
    ).read()


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle HIGH alerts to one per product every 30 minutes, and return each sent alert with its suppressed count."""
    source = get_table_stream_source(data_dir, "workflow_documents")
    return monitors.throttle_alerts(
        spark, source, *_new_stream_paths(spark, "throttle")
    ).read()


def stream_first_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions by ticket and count resends, so that each ticket is answered once."""
    source = get_table_stream_source(data_dir, "ticket_stream")
    return traffic.track_first_submissions(
        spark, source, *_new_stream_paths(spark, "first-submissions")
    ).read()


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the lag between ticket submission and stream arrival, by hour."""
    source = get_table_stream_source(data_dir, "ticket_stream")
    return traffic.track_arrival_lag(
        spark, source, *_new_stream_paths(spark, "arrival-lag")
    ).read()


def stream_product_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sliding one-hour windows in which a product received three or more submissions."""
    source = get_table_stream_source(data_dir, "ticket_stream")
    catalog = read_table(spark, data_dir, "issue_catalog")
    return traffic.track_product_surges(
        spark, source, *_new_stream_paths(spark, "surges"), catalog
    ).read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's submissions so that one specialist can handle them together."""
    source = get_table_stream_source(data_dir, "ticket_stream")
    return traffic.track_customer_sessions(
        spark, source, *_new_stream_paths(spark, "sessions")
    ).read()


def stream_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join submissions to the runs that picked them up within ten minutes, keeping unmatched submissions."""
    records = get_table_stream_source(data_dir, "ticket_stream")
    runs = get_table_stream_source(data_dir, "workflow_runs")
    return traffic.track_record_outcomes(
        spark, records, runs, *_new_stream_paths(spark, "outcomes")
    ).read()


def _new_stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Generate new output and checkpoint paths for a monitor."""
    scratch_dir = generate_scratch_path(spark, purpose)
    return f"{scratch_dir}/result", f"{scratch_dir}/state"
