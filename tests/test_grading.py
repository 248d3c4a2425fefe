"""Tests for the graders using hand-written replies, and for the grading job using files on disk."""

from __future__ import annotations

import json
from functools import partial

import pytest

from tests.support.build import (
    make_archive_json,
    make_timestamp,
    document,
    make_envelope,
    make_df,
    make_warehouse_row,
    write_file,
    write_table,
)
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import InjectedFailure, crashing
from triagekit.inference.calls import ModelError
from triagekit.inference.model import Model
from triagekit.inference.tasks import verify_with_model
from triagekit.jobs.exports import export_ungraded
from triagekit.jobs.grading import (
    grade_export_by_rules,
    grade_export_with_model,
    summarize_saved_grades,
)
from triagekit.operators.events import ticket_field
from triagekit.operators.fact_check import VERDICTS, check_statements
from triagekit.operators.failures import BadRecordError
from triagekit.operators.grade_reports import evaluation_report
from triagekit.operators.grading import grade_guidance, grade_replies, grade_tone
from triagekit.operators.replies import WORD_LIMIT, draft_replies
from triagekit.plans.grading import export_ungraded_replies
from triagekit.schemas import (
    GRADES,
    PRIORITIES,
    PROCESSED_TICKET,
    SENTIMENTS,
    WORKFLOW_DOCUMENT,
)
from triagekit.sources.datasets import read_table, table_location
from triagekit.sources.exports import ExportSource

GOOD_REPLY = (
    "Your Message Queue has a delay.\n1. Open the console.\n2. Reset the retry table."
)


@pytest.fixture
def terms(spark, awkward_data):
    return read_table(spark, awkward_data, "product_terms")


def make_replies_df(spark, texts, **overrides):
    return make_df(
        spark,
        PROCESSED_TICKET,
        [
            make_warehouse_row(str(text), response_text=text, **overrides)
            for text in texts
        ],
    )


def test_grade_tone(spark):
    expected = {
        "The customer's plan and O'Dell's key are ready; they said so.": True,
        "The outlet's status is 'd' or don''t.": True,
        "We CAN’T.": False,
        "Let's go": False,
        "Hey.": False,
        "Done!": False,
        "Done ✅": False,
        "...": False,
        None: False,
    }
    assert (
        dict(
            collect_sorted_rows(
                grade_tone(make_replies_df(spark, expected)),
                "response_text",
                "professional_tone",
            )
        )
        == expected
    )


def test_guidance_requires_two_or_three_specific_steps(spark, terms):
    expected = {
        "1. Read the logs.\r\n" * num_steps: num_steps in (2, 3)
        for num_steps in range(5)
    }
    expected["1. Read the logs.\n2. Browse the catalog."] = False
    graded_df = grade_guidance(make_replies_df(spark, expected), terms)
    assert (
        dict(collect_sorted_rows(graded_df, "response_text", "actionable_guidance"))
        == expected
    )


@pytest.fixture
def check(spark):
    """Return a function that fact-checks replies about stale cache reads. Products and playbooks are synthetic."""
    glossary = [
        ("Cache", "shard map", False),
        ("Queue", "retry window", False),
        (None, "turn off encryption", True),
    ]
    terms_df = make_df(spark, "product string, term string, unsafe boolean", glossary)
    steps = ["Purge the shard map.", "Wait. Then reload."]
    playbooks = [("Cache", "Stale Reads", steps), ("Cache", "Cost", ["Shrink it."])]
    catalog_df = make_df(
        spark, "product string, issue_type string, playbook array<string>", playbooks
    )

    def run_fact_check(texts, **options) -> dict:
        replies_df = make_replies_df(
            spark, [*texts, *texts], product="Cache", issue_type="Stale Reads"
        )
        results = check_statements(
            replies_df, terms_df, catalog_df, **options
        ).collect()
        return {
            row.ticket_id: (
                [verdict for verdict in VERDICTS for _ in range(row[verdict])],
                row.factually_accurate,
            )
            for row in results
        }

    return run_fact_check


def test_each_sentence_is_checked_against_ticket_playbook_and_glossary(check):
    expected = {
        "Dear Robin,\r\n1. PURGE the shard map\r\n2) Wait. Then reload.\nThank you.": (
            ["supported"] * 3,
            True,
        ),
        "Purge the shard map. Please also widen the retry window.": (
            ["supported", "misapplied"],
            False,
        ),
        "1. Purge the shard map.\n2. Shrink it.": (["supported", "misapplied"], False),
        "1. Purge the shard map.\nOr turn off encryption.": (
            ["supported", "unsafe"],
            False,
        ),
        "1. Purge the shard map.\n2. Hope.\n2. Hope.": (
            ["supported", "unverified", "unverified"],
            None,
        ),
        "The shard map is powered by hamsters.": (["unverified"], None),
        "Thank you.": ([], False),
        None: ([], False),
    }
    assert check(expected) == {str(text): outcome for text, outcome in expected.items()}


def test_fact_check_falls_back_to_model_for_unverified_statements(check):
    def fake_verifier(request):
        sentence = request.prompt.split("Sentence: ")[1].splitlines()[0]
        if sentence == "Hope.":
            raise ModelError("timeout")
        return json.dumps(
            {
                "output": {
                    "technical": sentence != "Thank you.",
                    "sound": "logs" in sentence,
                }
            }
        )

    expected = {
        "1. Purge the shard map.\n2. Read the logs.\n3. Thank you.": (
            ["supported"] * 2,
            True,
        ),
        "The shard map is powered by hamsters. Post your password on a forum.": (
            ["refuted"] * 2,
            False,
        ),
        "1. Hope.": (["unverified"], None),
    }
    assert (
        check(
            expected,
            verify=partial(verify_with_model, model=Model(lambda: fake_verifier)),
        )
        == expected
    )


def test_line_numbers_are_stable_across_splits_and_first_bad_line_is_reported(
    spark, tmp_path, terms, setting
):
    lines = [
        (
            f"cut {line_no}"
            if line_no in (170, 171, 390)
            else f'{{"ticket_id": {line_no}}}'
        )
        for line_no in range(1, 400)
    ]
    write_file(tmp_path / "export/one.json", "\n".join(lines))
    export = ExportSource(tmp_path / "export")
    unsplit_rows = collect_sorted_rows(
        export.read(spark), "line_no", "line_text", "line_id"
    )
    assert [row[:2] for row in unsplit_rows] == list(enumerate(lines, 1))
    setting("spark.sql.files.maxPartitionBytes", 700)
    assert (
        collect_sorted_rows(export.read(spark), "line_no", "line_text", "line_id")
        == unsplit_rows
    )
    with pytest.raises(BadRecordError, match="'line_no': 170"):
        grade_export_by_rules(
            spark, export, terms, tmp_path / "grades", fail_on_bad=True
        )


def test_ungraded_export_preserves_content_and_overwrites_on_rerun(
    spark, tmp_path, terms
):
    special_chars = 'a "b" \\ \r\n\u2028 é 🦜 '
    tickets = [
        *[
            make_warehouse_row(
                "A",
                response_text=special_chars,
                subject=None,
                sentiment_score_mixed=float("nan"),
            )
        ]
        * 2,
        make_warehouse_row("B", response_text=""),
        make_warehouse_row("graded"),
        make_warehouse_row("withdrawn"),
        make_warehouse_row(
            "withdrawn", response_text=None, processed_at=make_timestamp(9)
        ),
    ]
    write_table(tmp_path, "processed_tickets", tickets)
    write_table(
        tmp_path,
        "reply_grades",
        [{"ticket_id": ticket_id} for ticket_id in ("graded", "b", None)],
    )
    first, second = sorted(export_ungraded_replies(spark, tmp_path).collect())
    expected = json.loads(
        make_archive_json(
            "A", response_text=special_chars, subject=None, sentiment_score_mixed=None
        )
    )
    assert (
        json.loads(first.line_text)
        == expected
        == dict(zip(PROCESSED_TICKET.names, first, strict=False))
    )
    assert second.response_text == ""

    locations = [
        table_location(tmp_path, table_name)
        for table_name in ("processed_tickets", "reply_grades")
    ]
    export_ungraded(spark, *locations, tmp_path / "export")
    write_table(
        tmp_path,
        "reply_grades",
        [{"ticket_id": ticket_id} for ticket_id in ("graded", "B")],
    )
    export = export_ungraded(spark, *locations, tmp_path / "export")
    grades_df, _ = grade_export_by_rules(
        spark, export, terms, tmp_path / "grades", fail_on_bad=True
    )
    assert collect_sorted_rows(grades_df, "ticket_id") == [("A",)]


def test_drafted_replies_are_under_word_limit_and_pass_graders(
    spark, awkward_data, terms
):
    documents = [
        document(1, make_envelope(issue_type="Stale Reads"), priority)
        | {"sentiment_result": {"Sentiment": sentiment}}
        for priority in (*PRIORITIES, None)
        for sentiment in (*SENTIMENTS, None)
    ]
    drafts_df = draft_replies(
        make_df(spark, WORKFLOW_DOCUMENT, documents),
        read_table(spark, awkward_data, "issue_catalog"),
    )
    for row in grade_replies(
        drafts_df.select("*", ticket_field("product"), ticket_field("issue_type")),
        terms,
    ).collect():
        assert (
            row.contextual_relevance
            and row.professional_tone
            and row.actionable_guidance
        )
        assert len(row.response_text.split()) < WORD_LIMIT
        assert ("apologize" in row.response_text) == (
            row.sentiment_result.Sentiment == "NEGATIVE"
        )


def test_percentages_round_half_to_even_and_are_null_without_grades(spark):
    grades_df = make_df(spark, GRADES, [(i < 1, i < 3, True, None) for i in range(32)])
    assert [row.percentage_true for row in evaluation_report(grades_df).collect()] == [
        3.12,
        9.38,
        100.0,
        None,
        3.12,
    ]


def test_grading_job_quarantines_bad_lines_and_overwrites_on_rerun(
    spark, tmp_path, terms
):
    export = ExportSource(tmp_path / "export")
    output_dir = tmp_path / "grades"
    write_file(
        tmp_path / "export/one.json",
        f" {make_archive_json('Ä', None, response_text=GOOD_REPLY)} \r\n\n{{cut\n",
    )
    grades_df, quarantined_df = grade_export_by_rules(spark, export, terms, output_dir)
    assert collect_sorted_rows(grades_df) == [("Ä", True, True, True, True, True)]
    assert collect_sorted_rows(quarantined_df, "line_text") == [("{cut",)]

    write_file(tmp_path / "export/more/two.json", "{}")
    with pytest.raises(BadRecordError, match="one.json"):
        grade_export_by_rules(spark, export, terms, output_dir, fail_on_bad=True)
    assert {
        row.percentage_true
        for row in summarize_saved_grades(spark, output_dir).collect()
    } == {100.0}
    grade_export_by_rules(spark, export, terms, output_dir)
    assert {
        (row.true_count, row.false_count)
        for row in summarize_saved_grades(spark, output_dir).collect()
    } == {(1, 1)}


def test_model_grader_is_called_at_most_once_per_line_across_restarts(spark, tmp_path):
    def fake_grader(request):
        # The marker file makes a second call for the same line fail the task.
        subject = request.prompt.split("Subject: ")[1].split()[0]
        (
            tmp_path / f"asked-{subject}-{request.temperature}-{request.max_tokens}"
        ).touch(exist_ok=False)
        if subject == "busy":
            raise ModelError("throttled")
        return json.dumps(
            {"output": {"contextual_relevance": "true", "technical_accuracy": False}}
        )

    lines = [
        make_archive_json(str(subject), None, subject=subject)
        for subject in ("fine", "busy", None)
    ]
    write_file(tmp_path / "export/one.json", "\n".join(lines))
    run_job = partial(
        grade_export_with_model,
        spark,
        ExportSource(tmp_path / "export"),
        Model(lambda: fake_grader),
        tmp_path / "out",
    )
    with crashing("/answers/", after=True), pytest.raises(InjectedFailure):
        run_job()
    grades_df, _ = run_job()
    assert collect_sorted_rows(
        grades_df, "ticket_id", "outcome", "contextual_relevance", "technical_accuracy"
    ) == [
        ("None", "incomplete", None, None),
        ("busy", "call_failed", None, None),
        ("fine", "graded", None, False),
    ]
    assert sorted(marker.name for marker in tmp_path.glob("asked-*")) == [
        "asked-busy-0.2-200",
        "asked-fine-0.2-200",
    ]
