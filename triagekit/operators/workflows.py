"""Track submission outcomes and recovery from failed workflow runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    max_by,
    struct,
)

from triagekit.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    micros_between,
    time_bucket_index,
)
from triagekit.operators.joins import join_in_tiles
from triagekit.operators.sequences import with_next_event

PICKUP_TIMEOUT_SECONDS = 10 * MINUTE


def find_unfinished_tickets(submissions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return submitted tickets with no successful run, with their record counts and latest run status.

    Both sides are aggregated to one row per ticket before the join to avoid skew.
    """
    submission_stats = submissions.groupBy("ticket_id").agg(
        count_distinct("sequence_no").alias("records"),
        F.max("sequence_no").alias("last_sequence_no"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    run_stats = runs.groupBy("ticket_id").agg(
        count_distinct("run_id").alias("runs"),
        bool_or(col("status") == "SUCCEEDED").alias("succeeded"),
        max_by(struct("status", "failed_step"), struct("started_at", "run_id")).alias(
            "last"
        ),
    )
    return (
        submission_stats.join(run_stats, "ticket_id", "left")
        .filter("succeeded IS NOT TRUE")
        .selectExpr(
            *submission_stats.columns,
            "coalesce(runs, 0) AS runs",
            "last.status AS last_status",
            "last.failed_step",
        )
    )


def summarize_failure_recovery(runs: DataFrame) -> DataFrame:
    """Summarize failures, recoveries (a later success for the ticket) and recovery time by workflow and step."""
    finished = runs.filter("finished_at IS NOT NULL")
    failures = finished.filter("status = 'FAILED'").select(
        "run_id", "workflow", "failed_step", "ticket_id", "finished_at"
    )
    successes = finished.filter(
        "status = 'SUCCEEDED' AND ticket_id IS NOT NULL"
    ).select("ticket_id", "finished_at")
    recovery_seconds = micros_between("finished_at", "recovered_at") / MICROS_PER_SECOND
    # Failures without a ticket id can never recover, and would skew the join on the null key.
    with_ticket_id, without_ticket_id = (
        failures.filter(f"ticket_id {predicate}").distinct()
        for predicate in ("IS NOT NULL", "IS NULL")
    )
    return (
        with_next_event(
            with_ticket_id,
            successes.distinct(),
            "ticket_id",
            "finished_at",
            "recovered_at",
        )
        .unionByName(without_ticket_id, allowMissingColumns=True)
        .groupBy("workflow", "failed_step")
        .agg(
            count("*").alias("failures"),
            count_distinct("ticket_id").alias("tickets"),
            count("recovered_at").alias("recovered"),
            avg(recovery_seconds).alias("mean_recovery_seconds"),
            F.max(recovery_seconds).alias("max_recovery_seconds"),
        )
    )


def match_outcomes(
    submissions: DataFrame,
    runs: DataFrame,
    how: str = "left",
    within_seconds: int = PICKUP_TIMEOUT_SECONDS,
) -> DataFrame:
    """Join each submission to its ticket's runs that started at most ``within_seconds`` after arrival.

    The join key includes a time bucket, so rows of a hot ticket are compared only with those close in time,
    and oversized buckets are split into tiles. ``how`` is "inner", or "left" to keep unmatched submissions.
    """
    time_bucket = time_bucket_index("started_at", within_seconds)
    candidate_runs = runs.select(
        "ticket_id",
        explode(array(time_bucket - 1, time_bucket)).alias("slot"),
        "run_id",
        "status",
        "started_at",
        "finished_at",
    )
    arrivals = submissions.select(
        "ticket_id",
        time_bucket_index("arrived_at", within_seconds).alias("slot"),
        "sequence_no",
        "arrived_at",
    )
    elapsed_us = micros_between("arrived_at", "finished_at").alias("elapsed_us")
    matched = (
        join_in_tiles(
            arrivals, candidate_runs, ["ticket_id", "slot"], "sequence_no", "run_id"
        )
        .filter(
            col("started_at").between(
                col("arrived_at"), add_seconds("arrived_at", within_seconds)
            )
        )
        .select("sequence_no", "run_id", "ticket_id", "status", elapsed_us)
    )
    if how == "inner":
        return matched
    matched_keys = matched.select("sequence_no").distinct()
    unmatched = submissions.select("sequence_no", "ticket_id").join(
        matched_keys, "sequence_no", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)
