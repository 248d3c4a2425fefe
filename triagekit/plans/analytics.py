"""Analytics queries on tickets and customers in the warehouse. Reprocessed tickets use their latest row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.operators import customers, history, trends
from triagekit.operators.escalation import compute_hourly_backlog
from triagekit.operators.priority import find_rule_disagreements
from triagekit.operators.rows import get_latest_tickets, repartition_small_input
from triagekit.sources.datasets import read_table


def ticket_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets, HIGH tickets and affected customers by issue type, product, category and overall."""
    tickets = _read_latest_tickets(
        spark, data_dir, "product", "issue_type", "priority", "customer_email"
    )
    return trends.compute_volume_rollup(
        tickets, read_table(spark, data_dir, "issue_catalog")
    )


def sentiment_priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate detected sentiment and assigned priority by week."""
    return trends.build_sentiment_priority_matrix(
        _read_latest_tickets(spark, data_dir, "submitted_at", "sentiment", "priority")
    )


def priority_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose model-assigned priority disagrees with the sentiment and impact rules."""
    return find_rule_disagreements(
        repartition_small_input(_read_warehouse(spark, data_dir))
    )


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day negative sentiment for each product."""
    tickets = _read_latest_tickets(
        spark,
        data_dir,
        "product",
        "submitted_at",
        "sentiment",
        "sentiment_score_negative",
    )
    return trends.compute_sentiment_trend(tickets)


def top_issues_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten product and issue pairs by ticket count, with the previous week's count."""
    return trends.top_issues_weekly(
        _read_latest_tickets(
            spark, data_dir, "submitted_at", "product", "issue_type", "priority"
        )
    )


def product_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a product's ticket volume exceeds three times its baseline, with the top issue type."""
    return trends.detect_volume_spikes(
        _read_latest_tickets(spark, data_dir, "submitted_at", "product", "issue_type")
    )


def escalation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the promised customer contacts open and due in each hour, for specialist staffing."""
    return compute_hourly_backlog(
        _read_latest_tickets(spark, data_dir, "submitted_at", "priority")
    )


def ticket_priority_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each ticket's priorities, a history that the keyed table overwrites."""
    return history.build_priority_history(_read_warehouse(spark, data_dir))


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles from submission to first processing, by day and priority."""
    return history.compute_processing_latency(_read_warehouse(spark, data_dir))


def follow_up_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each ticket's references back to the root ticket to identify recurring issues."""
    return history.build_follow_up_chains(_read_warehouse(spark, data_dir))


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with three or more consecutive negative tickets."""
    return customers.find_at_risk_customers(_read_warehouse(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve email addresses to customer identities using shared names and companies."""
    return customers.resolve_identities(
        read_table(spark, data_dir, "workflow_documents")
    )


def approx_customers_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per product and week, with totals across all weeks and all products."""
    return customers.estimate_affected_customers(_read_warehouse(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 0.4% of warehouse rows."""
    return customers.find_heavy_hitters(_read_warehouse(spark, data_dir))


def _read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_tickets")


def _read_latest_tickets(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_latest_tickets(_read_warehouse(spark, data_dir), *columns)
