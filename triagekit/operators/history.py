"""Ticket history from the warehouse: processing latency, priority changes and follow-up chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from triagekit.functions.tickets import extract_ticket_id
from triagekit.functions.times import to_calendar_date, micros_between
from triagekit.operators.graphs import find_roots
from triagekit.operators.joins import join_null_safe, join_salted, with_group_totals
from triagekit.operators.quantiles import exact_percentiles
from triagekit.operators.rows import earliest, get_latest_tickets
from triagekit.operators.sequences import find_value_runs
from triagekit.workspace import materialize

LATENCY_PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99}


def compute_processing_latency(tickets: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from submission to first processing, by date and priority.

    A ticket processed before its submission time counts as a clock error and has no latency.
    """
    group_cols = ["submitted_date", "priority"]
    processing_events = tickets.select(
        "ticket_id", "processed_at", "submitted_at", "priority"
    )
    first_events = earliest(processing_events, ["ticket_id"], ["processed_at"])
    latency = when(
        col("processed_at") >= col("submitted_at"),
        micros_between("submitted_at", "processed_at"),
    )
    counts = materialize(
        first_events.groupBy(
            to_calendar_date("submitted_at").alias("submitted_date"),
            "priority",
            latency.alias("latency"),
        ).count(),
        "latency-counts",
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum("count").alias("tickets"),
        F.sum(expr("if(latency IS NULL, count, 0)")).alias("clock_errors"),
        F.max("latency").alias("max_us"),
    )
    percentiles = exact_percentiles(
        counts.filter("latency IS NOT NULL"), group_cols, "latency", LATENCY_PERCENTILES
    )
    return join_null_safe(totals, percentiles, group_cols, "left").select(
        *group_cols, "tickets", "clock_errors", *LATENCY_PERCENTILES, "max_us"
    )


def build_priority_history(tickets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticket's priority, with no gaps or overlaps between periods."""
    processing_events = tickets.select(
        "ticket_id", "processed_at", "priority"
    ).distinct()
    return find_value_runs(
        processing_events, "ticket_id", "processed_at", "priority"
    ).selectExpr(
        "ticket_id",
        "int(run_no) AS period_no",
        "priority",
        "started_at AS valid_from",
        "next_started_at AS valid_to",
        "length AS processings",
    )


def build_follow_up_chains(tickets: DataFrame) -> DataFrame:
    """Return each ticket's parent, root ticket (``root_id``), depth and chain size.

    The parent is the first ticket referenced in the description, provided it exists and is strictly
    older, which rules out cycles. Only tickets with a parent are included in the iteration.
    """
    parent_id = extract_ticket_id("description").alias("parent")
    nodes = materialize(
        get_latest_tickets(tickets, "submitted_at", parent_id).drop("processed_at"),
        "citations",
    )
    parent_candidates = nodes.selectExpr(
        "ticket_id AS parent", "submitted_at AS parent_submitted_at"
    )
    edges = (
        join_salted(nodes, parent_candidates, ["parent"], "ticket_id", "inner")
        .filter("parent_submitted_at < submitted_at")
        .selectExpr("ticket_id AS node", "parent")
    )
    descendants = find_roots(edges)
    roots = descendants.selectExpr(
        "root AS node", "string(NULL) AS parent", "root", "0 AS depth"
    ).distinct()
    chains = with_group_totals(
        descendants.unionByName(roots), ["root"], "node", members=(F.sum, lit(1))
    )
    return (
        nodes.select("ticket_id")
        .join(chains, col("ticket_id") == col("node"), "left")
        .selectExpr(
            "ticket_id",
            "parent AS parent_id",
            "coalesce(root, ticket_id) AS root_id",
            "coalesce(depth, 0) AS depth",
            "coalesce(members, 1) AS chain_tickets",
        )
    )
