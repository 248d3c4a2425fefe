"""Grade the replies in an export, save the grades and report on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triagekit.inference.calls import TASK_SETTINGS, CallSettings
from triagekit.inference.model import Model, answers_kept_in
from triagekit.inference.tasks import grade_with_model
from triagekit.operators.failures import require_no_failures
from triagekit.operators.grade_reports import all_criteria_pass, evaluation_report
from triagekit.operators.grading import grade_replies
from triagekit.operators.records import parse_export
from triagekit.operators.rows import repartition_small_input
from triagekit.schemas import ALL_CRITERIA_MET, CRITERIA, GRADES
from triagekit.session import run_concurrently
from triagekit.sources.exports import ExportSource, read_grades
from triagekit.sources.tables import SnapshotTable

_GRADED_FIELDS = (
    "ticket_id",
    "product",
    "issue_type",
    "subject",
    "description",
    "response_text",
)


def grade_export_by_rules(
    spark: SparkSession,
    export: ExportSource,
    terms: DataFrame,
    output: str,
    fail_on_bad: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply rule-based grading to every exported reply and overwrite the grades at ``output``.

    Returns the saved grades and the quarantined lines (those that are not valid JSON objects).
    With ``fail_on_bad``, the first malformed line raises and the existing grades are left unchanged.
    """

    def grade(replies: DataFrame) -> DataFrame:
        return grade_replies(replies, terms).select(
            "ticket_id", *CRITERIA, all_criteria_pass().alias(ALL_CRITERIA_MET)
        )

    return _grade_export(spark, export, grade, output, fail_on_bad)


def grade_export_with_model(
    spark: SparkSession,
    export: ExportSource,
    model: Model,
    output: str,
    settings: CallSettings = TASK_SETTINGS["grade"],
    fail_on_bad: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`grade_export_by_rules`, but grade each line once with a language model."""

    def grade(replies: DataFrame) -> DataFrame:
        return grade_with_model(replies, model, settings).select(
            "line_id", "ticket_id", "outcome", *CRITERIA
        )

    return _grade_export(spark, export, grade, output, fail_on_bad)


def summarize_saved_grades(spark: SparkSession, grades_path: str) -> DataFrame:
    """Return counts and pass percentages for the grades saved at ``grades_path``."""
    return evaluation_report(read_grades(spark, grades_path))


def _grade_export(
    spark: SparkSession,
    export: ExportSource,
    grade_fn: Callable[[DataFrame], DataFrame],
    output: str,
    fail_on_bad: bool,
) -> tuple[DataFrame, DataFrame]:
    lines = repartition_small_input(export.read(spark))
    malformed_lines = (
        parse_export(lines, ["ticket_id"]).filter("NOT readable").select(*lines.columns)
    )
    if fail_on_bad:
        require_no_failures(malformed_lines, "file_name", "line_no", "line_id")
    # Key the journal by the next snapshot version so a rerun reuses the responses from an interrupted run.
    with answers_kept_in(
        f"{output}/answers/{SnapshotTable(spark, output, GRADES).next_version()}"
    ):
        grades = grade_fn(parse_export(lines, _GRADED_FIELDS).filter("readable"))
    grades_table = SnapshotTable(spark, output, grades.schema)
    quarantine_table = SnapshotTable(
        spark, f"{output}/quarantine", malformed_lines.schema
    )
    run_concurrently(
        spark,
        lambda: grades_table.replace(grades),
        lambda: quarantine_table.replace(malformed_lines),
    )
    return grades_table.read(), quarantine_table.read()
