"""Queries that grade replies and summarise the grades."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from triagekit.inference.hosted import configured_endpoint
from triagekit.inference.replay import build_replay_model, get_replay_settings
from triagekit.inference.tasks import verify_with_model
from triagekit.jobs.exports import export_ungraded
from triagekit.jobs.grading import (
    grade_export_by_rules,
    grade_export_with_model,
    summarize_saved_grades,
)
from triagekit.operators import assignment, grade_reports, grading
from triagekit.operators.fact_check import check_statements
from triagekit.operators.records import ARCHIVE_RECORD, cast_to_schema, parse_export
from triagekit.operators.replies import check_format
from triagekit.operators.rows import repartition_small_input
from triagekit.schemas import ALL_CRITERIA_MET, PROCESSED_TICKET, PROCESSED_TICKET
from triagekit.sources.datasets import (
    get_packed_export_source,
    read_table,
    table_location,
)
from triagekit.workspace import generate_scratch_path


def grade_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored reply mentions the ticket's product and issue."""
    return _grade_stored_replies(spark, data_dir, grading.grade_relevance)


def grade_accuracy_by_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored reply uses a glossary term for its product and avoids unsafe advice."""
    return _grade_stored_replies(
        spark, data_dir, grading.grade_accuracy, "product_terms"
    )


def grade_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored reply has a formal tone, and report the reasons if it does not."""
    return _grade_stored_replies(spark, data_dir, grading.grade_tone)


def grade_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored reply gives two or three numbered, specific steps."""
    return _grade_stored_replies(
        spark, data_dir, grading.grade_guidance, "product_terms"
    )


def grade_factual_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the technical statements in each stored reply that the glossary, playbooks or a model confirm.

    Uses the hosted model configured on the session. Without one, statements not covered by the glossary
    or playbooks stay unverified, and a reply with an unverified statement is never marked accurate.
    """
    terms = read_table(spark, data_dir, "product_terms")
    catalog = read_table(spark, data_dir, "issue_catalog")
    replies = repartition_small_input(read_table(spark, data_dir, "processed_tickets"))
    if endpoint := configured_endpoint(spark):
        verify = partial(
            verify_with_model,
            model=endpoint.as_model(),
            settings=endpoint.settings("grade"),
        )
        return check_statements(replies, terms, catalog, verify=verify)
    return check_statements(replies, terms, catalog)


def reply_format_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored reply's length, greeting by name, ticket reference and promised response window."""
    return _grade_stored_replies(spark, data_dir, check_format)


def export_ungraded_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tickets with ungraded replies and return each exported line with its parsed fields."""
    table_locations = (
        table_location(data_dir, name) for name in ("processed_tickets", "reply_grades")
    )
    lines = export_ungraded(
        spark, *table_locations, generate_scratch_path(spark, "export")
    ).read(spark)
    tickets = cast_to_schema(
        parse_export(lines, PROCESSED_TICKET.names), ARCHIVE_RECORD
    )
    return tickets.select(*PROCESSED_TICKET.names, "line_text")


def reply_grading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule-based grading on every exported reply and return the saved grades."""
    terms = read_table(spark, data_dir, "product_terms")
    grades, _ = grade_export_by_rules(
        spark,
        get_packed_export_source(data_dir),
        terms,
        generate_scratch_path(spark, "grades"),
    )
    return grades


def reply_grading_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every exported reply with a model that replays the call log, and return the saved grades."""
    model = build_replay_model(
        read_table(spark, data_dir, "model_calls"), "grade", "line_id"
    )
    output_path = generate_scratch_path(spark, "model-grades")
    grades, _ = grade_export_with_model(
        spark,
        get_packed_export_source(data_dir),
        model,
        output_path,
        get_replay_settings("grade"),
    )
    return grades


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass/fail counts and the pass percentage for each criterion and for all four combined."""
    return summarize_saved_grades(spark, table_location(data_dir, "reply_grades"))


def reply_appropriateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved grade passed all four criteria, and list any that failed."""
    grades = grade_reports.with_appropriateness(
        read_table(spark, data_dir, "reply_grades")
    )
    return grades.select(
        "grade_id",
        "ticket_id",
        ALL_CRITERIA_MET,
        "strictly_appropriate",
        "failed_criteria",
    )


def criterion_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation report counts in long format, with one row per criterion and verdict."""
    return grade_reports.criterion_counts_long(
        read_table(spark, data_dir, "reply_grades")
    )


def pass_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply pass rates by product, by priority and by sentiment."""
    return grade_reports.compute_segment_pass_rates(
        *_read_tickets_and_grades(spark, data_dir)
    )


def rule_vs_model_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each rule-based grader and the saved model grades."""
    tickets, grades = _read_tickets_and_grades(spark, data_dir)
    return grade_reports.compute_rule_agreement(
        repartition_small_input(tickets),
        grades,
        read_table(spark, data_dir, "product_terms"),
    )


def grader_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the model grader's verdict changes when a ticket is regraded."""
    return grade_reports.compute_repeatability(
        read_table(spark, data_dir, "reply_grades")
    )


def grading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 ungraded replies per product, with sampling weights, to limit the cost of model grading."""
    return assignment.grading_sample(*_read_tickets_and_grades(spark, data_dir))


def _read_tickets_and_grades(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "processed_tickets"), read_table(
        spark, data_dir, "reply_grades"
    )


def _grade_stored_replies(
    spark: SparkSession, data_dir: str, grade: Callable[..., DataFrame], *tables: str
) -> DataFrame:
    """Return the columns ``grade`` adds per ticket and processing time. Deduplicate last, when rows are narrow."""
    tickets = repartition_small_input(read_table(spark, data_dir, "processed_tickets"))
    graded = grade(tickets, *(read_table(spark, data_dir, name) for name in tables))
    grade_columns = [
        name for name in graded.columns if name not in PROCESSED_TICKET.names
    ]
    return graded.select("ticket_id", "processed_at", *grade_columns).distinct()
