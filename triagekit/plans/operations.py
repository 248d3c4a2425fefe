"""Operational queries on workflow executions, alarms, model calls and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.inference import usage
from triagekit.inference.completions import find_schema_errors
from triagekit.operators import alarms, costs, workflows
from triagekit.operators.events import filter_valid_submissions, ticket_field
from triagekit.operators.rows import repartition_small_input
from triagekit.sources.datasets import read_table


def unfinished_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted tickets with no completed execution so that they can be reprocessed."""
    submissions = filter_valid_submissions(
        repartition_small_input(read_table(spark, data_dir, "ticket_stream"))
    )
    submitted_tickets = submissions.select(
        "sequence_no", "arrived_at", ticket_field("ticket_id")
    )
    return workflows.find_unfinished_tickets(
        submitted_tickets, read_table(spark, data_dir, "workflow_runs")
    )


def workflow_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failed executions by workflow and step, with recovery counts and time to recovery."""
    return workflows.summarize_failure_recovery(
        read_table(spark, data_dir, "workflow_runs")
    )


def alarm_setting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine alarm configurations against the failure history to compare alert noise."""
    return alarms.backtest_alarms(read_table(spark, data_dir, "workflow_runs"))


def alarm_episode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alarm minutes into episodes and report the executions and tickets in flight during each."""
    return alarms.compute_episode_impact(read_table(spark, data_dir, "workflow_runs"))


def model_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly model calls, errors and tokens per task, and how often completions hit the token limit."""
    return usage.summarize_model_usage(read_table(spark, data_dir, "model_calls"))


def approx_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles of completed calls per task and day, to compare with timeouts."""
    return usage.summarize_model_latency(read_table(spark, data_dir, "model_calls"))


def completion_schema_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reply and grade completions that violate their output schema, and list the invalid fields."""
    return find_schema_errors(
        repartition_small_input(read_table(spark, data_dir, "model_calls"))
    )


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket costs by product and service component."""
    return costs.cost_breakdown(read_table(spark, data_dir, "processed_tickets"))
