"""Edge-case tests for report queries, using small inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support.build import (
    make_archive_json,
    make_timestamp,
    document,
    make_envelope,
    make_warehouse_row,
    make_workflow_run,
    write_table,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from triagekit.plans.registry import QUERIES

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def query(spark, tmp_path):
    def run_query(query_name: str, **tables: list):
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def test_alarm_does_not_fire_at_threshold_and_clears_after_idle_minute(query):
    failure_minutes = [0] * 5 + [1, 1, 2, 4]
    runs = [
        make_workflow_run(index, "FAILED", make_timestamp(minute))
        for index, minute in enumerate(failure_minutes)
    ]
    result_df = query("alarm_setting_backtest", workflow_runs=runs + runs[:1])
    expected_alarms = {
        (0, 1): (4, 2, make_timestamp(0)),
        (0, 3): (1, 1, make_timestamp(2)),
        (1, 1): (2, 1, make_timestamp(0)),
    }
    settings = [
        (threshold, periods) for threshold in (0, 1, 5) for periods in (1, 3, 5)
    ]
    assert_same_rows(
        result_df,
        [
            ("main", *setting, *expected_alarms.get(setting, (0, 0, None)))
            for setting in settings
        ],
    )


def test_in_flight_includes_run_ending_at_episode_start_and_excludes_run_starting_at_episode_end(
    query,
):
    runs = [
        make_workflow_run(1, "FAILED", make_timestamp(10.5)),
        make_workflow_run(2, "FAILED", make_timestamp(12, -1)),
        make_workflow_run(3, "SUCCEEDED", make_timestamp(10), ticket_id="B"),
        make_workflow_run(4, "SUCCEEDED", make_timestamp(10, -1), ticket_id="C"),
        make_workflow_run(
            5,
            "ABORTED",
            make_timestamp(30),
            started_at=make_timestamp(12, -1),
            ticket_id=None,
        ),
        make_workflow_run(
            6,
            "SUCCEEDED",
            make_timestamp(30),
            started_at=make_timestamp(12),
            ticket_id="D",
        ),
        make_workflow_run(7, "RUNNING", None),
    ]
    assert collect_sorted_rows(query("alarm_episode_impact", workflow_runs=runs)) == [
        ("main", make_timestamp(10), make_timestamp(12), 2, 4, 2)
    ]


def test_ticket_is_open_from_submission_inclusive_to_deadline_exclusive(query):
    tickets = [
        make_warehouse_row(
            ticket_id, priority="HIGH", submitted_at=make_timestamp(0, offset)
        )
        for offset, ticket_id in enumerate("AB")
    ]
    assert collect_sorted_rows(
        query("escalation_backlog", processed_tickets=tickets).drop("priority")
    ) == [
        (make_timestamp(0), 1, 0, make_timestamp(0)),
        (make_timestamp(60), 2, 0, make_timestamp(0)),
        (make_timestamp(120), 2, 0, make_timestamp(0)),
        (make_timestamp(180), 2, 1, make_timestamp(0)),
        (make_timestamp(240), 1, 1, make_timestamp(0, 1)),
    ]


def test_spike_requires_five_tickets_and_more_than_three_times_baseline(query):
    daily_volumes = {
        ("even", 0): 28,
        ("even", 14): 6,
        ("up", 0): 21,
        ("up", 14): 5,
        ("few", 14): 4,
        ("early", 13): 9,
    }
    tickets = [
        make_warehouse_row(
            f"{product}{day}-{n}",
            product=product,
            submitted_at=make_timestamp(day * MINUTES_PER_DAY),
            issue_type="babac"[n % 5],
        )
        for (product, day), count in daily_volumes.items()
        for n in range(count)
    ]
    spikes_df = query("product_volume_spikes", processed_tickets=tickets)
    assert collect_sorted_rows(spikes_df) == [("up", date(2025, 3, 23), 5, 1.5, "a")]


def test_reconciliation_uses_latest_file_per_ticket(query):
    common_fields = {
        "submitted_at": make_timestamp().isoformat(),
        "customer_name": "Robin Vale",
    }
    tickets = [
        make_warehouse_row(ticket_id, **common_fields)
        for ticket_id in ("same", "changed", "unarchived")
    ]
    files = [
        ("tickets/1", make_timestamp(5), make_archive_json("same", subject="older")),
        (
            "tickets/2",
            make_timestamp(5),
            make_archive_json(
                "same", customer_full_name=None, customer_name="Robin Vale"
            ),
        ),
        (
            "tickets/3",
            make_timestamp(0),
            make_archive_json("changed", priority="normal", product=None),
        ),
        ("tickets/4", make_timestamp(0), make_archive_json("unstored")),
        ("other/5", make_timestamp(0), make_archive_json("unarchived")),
    ]
    assert collect_sorted_rows(
        query("store_reconciliation", current_tickets=tickets, archive_files=files)
    ) == [
        ("changed", "differs", "tickets/3", "product,priority"),
        ("unarchived", "only_current", None, None),
        ("unstored", "only_archive", "tickets/4", None),
    ]


def test_load_window_start_is_inclusive(query):
    files = [
        ("tickets/1", make_timestamp(60, -1), make_archive_json("A", subject="")),
        ("tickets/2", make_timestamp(180), make_archive_json("B")),
        ("tickets/3", make_timestamp(181), make_archive_json("C", submitted_at="soon")),
        ("tickets/4", make_timestamp(182), "{"),
    ]
    assert collect_sorted_rows(query("load_run_audit", archive_files=files)) == [
        (make_timestamp(-60), 1, 0, 1, 0, 1, "loaded", 1),
        (make_timestamp(60), 0, 0, 0, 0, 0, "empty", 0),
        (make_timestamp(180), 3, 1, 2, 20, 1, "rejected", 0),
    ]


def test_value_at_max_length_satisfies_constraint(query):
    bodies = [
        make_archive_json("A", subject="x" * 500, priority="é" * 10),
        make_archive_json("B", subject="x" * 500 + " ", priority="é" * 11),
        make_archive_json(None, submitted_at="2025-02-30T00:00:00"),
    ]
    files = [
        (f"tickets/{index}", make_timestamp(), body)
        for index, body in enumerate(bodies)
    ]
    assert collect_sorted_rows(
        query("archive_constraint_violations", archive_files=files)
    ) == [
        ("tickets/1", "priority", "too_many_bytes", 22, 20),
        ("tickets/1", "subject", "too_many_characters", 501, 500),
        ("tickets/2", "submitted_at", "not_null", None, None),
        ("tickets/2", "ticket_id", "not_null", None, None),
    ]


def test_value_audit_allows_tied_scores_and_equal_timestamps(query):
    tied_scores = {"sentiment_score_negative": 0.4, "sentiment_score_neutral": 0.4}
    tickets = [
        make_warehouse_row(
            "TKT-20250309-1000", processed_at=make_timestamp(), **tied_scores
        ),
        make_warehouse_row(
            "TKT-20250309-999",
            processed_at=make_timestamp(0, -1),
            sentiment_score_mixed=1.5,
        ),
        make_warehouse_row(
            "TKT-20250308-1000",
            priority="High",
            sentiment="MIXED",
            sentiment_score_mixed=0.12,
        ),
    ]
    assert collect_sorted_rows(
        query("warehouse_value_audit", processed_tickets=tickets * 2),
        "ticket_id",
        "problem",
    ) == [
        *(
            ("TKT-20250308-1000", problem)
            for problem in ("id_day", "label_score", "priority_value", "score_sum")
        ),
        *(
            ("TKT-20250309-999", problem)
            for problem in ("id_format", "score_range", "time_order")
        ),
    ]


def test_repeatability_counts_only_non_null_grade_pairs(query):
    grades = [
        ("A", True, True),
        ("A", True, None),
        ("A", False, True),
        ("a", True, True),
        (None, True, True),
    ]
    rows = [
        (index, ticket_id, make_timestamp(), *verdicts, None, None)
        for index, (ticket_id, *verdicts) in enumerate(grades)
    ]
    assert collect_sorted_rows(query("grader_repeatability", reply_grades=rows)) == [
        ("actionable_guidance", 0, 0, 0, 0, None),
        ("contextual_relevance", 1, 1, 3, 1, 1 / 3),
        ("professional_tone", 0, 0, 0, 0, None),
        ("technical_accuracy", 1, 0, 1, 1, 1.0),
    ]


def test_alert_fan_out_deduplicates_addresses_case_sensitively(query):
    # The addresses are made up for the test.
    subscriber_lists = [
        (1, "one", "a@desk.example,\tA@desk.example ,,"),
        (2, "two", " a@desk.example"),
        (3, "three", None),
    ]
    documents = [document(1, make_envelope(None, submitted_at="now"), "HIGH")] * 2 + [
        document(2, make_envelope(), "high")
    ]
    message = "HIGH priority ticket detected  submitted at now: As stated."
    result_df = query(
        "alert_fan_out", workflow_documents=documents, subscriber_lists=subscriber_lists
    )
    assert collect_sorted_rows(result_df) == [
        (1, "A@desk.example", None, message),
        (1, "a@desk.example", None, message),
    ]
