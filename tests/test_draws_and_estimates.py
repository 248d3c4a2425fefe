"""Tests for randomized and approximate queries, checking their guarantees against brute-force results."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.support.build import (
    make_timestamp,
    make_df,
    read_rows,
    make_warehouse_row,
    write_table,
)
from tests.support.compare import collect_sorted_rows
from triagekit.operators.assignment import MOOD_WEIGHTS
from triagekit.operators.costs import cost_breakdown
from triagekit.plans import analytics, enrichment, grading, operations
from triagekit.schemas import PROCESSED_TICKET

NUM_TICKETS = 12_000


@pytest.fixture(scope="module")
def many(tmp_path_factory, awkward_data):
    """Return two data directories: edge-case plus regular tickets, and a shuffled copy with extra duplicates."""
    rng = Random(3)
    rows = read_rows(awkward_data, "processed_tickets") + [
        make_warehouse_row(
            f"T{i}",
            submitted_at=make_timestamp(i),
            product=f"P{i % 3 * (i % 20)}",
            customer_email=f"c{i % 9000}",
        )
        for i in range(NUM_TICKETS)
    ]
    data_dirs = tmp_path_factory.mktemp("many"), tmp_path_factory.mktemp("shuffled")
    for data_dir, tickets in zip(
        data_dirs, (rows, rng.sample(rows, len(rows)) + rows[::7]), strict=True
    ):
        write_table(data_dir, "processed_tickets", tickets)
        for table_name in ("issue_catalog", "reply_grades"):
            write_table(data_dir, table_name, read_rows(awkward_data, table_name))
    return data_dirs


def assert_count_close(observed: int, expected: float) -> None:
    assert abs(observed - expected) <= 4 * math.sqrt(expected)


@pytest.mark.parametrize(
    "query",
    [
        enrichment.assign_scenarios,
        enrichment.assign_moods,
        enrichment.mint_ticket_ids,
        grading.grading_sample,
        analytics.approx_customers_affected,
    ],
)
def test_results_are_independent_of_row_order_and_duplicates(spark, many, query):
    assert collect_sorted_rows(query(spark, many[0])) == collect_sorted_rows(
        query(spark, many[1])
    )


@pytest.mark.parametrize(
    "query", [enrichment.assign_scenarios, enrichment.assign_moods]
)
def test_assignment_is_independent_of_other_tickets(spark, many, awkward_data, query):
    assert set(collect_sorted_rows(query(spark, awkward_data))) < set(
        collect_sorted_rows(query(spark, many[0]))
    )


def test_uniform_scenarios_and_weighted_moods_are_sampled_independently(spark, many):
    assignments = (
        enrichment.assign_scenarios(spark, many[0])
        .join(enrichment.assign_moods(spark, many[0]), "ticket_id")
        .collect()
    )
    assert len(assignments) == len(
        {row["ticket_id"] for row in read_rows(many[0], "processed_tickets")}
    )
    counts = Counter(row[1:] for row in assignments)
    catalog = read_rows(many[0], "issue_catalog")
    for scenario in catalog:
        for mood, weight in MOOD_WEIGHTS.items():
            observed = counts[
                scenario["scenario_id"],
                scenario["product"],
                scenario["issue_type"],
                mood,
            ]
            assert_count_close(observed, len(assignments) * weight / len(catalog))


def test_generated_ticket_ids_are_date_prefixed_and_unique(spark, many):
    generated = enrichment.mint_ticket_ids(spark, many[0]).collect()
    submissions = {
        (row["ticket_id"], row["submitted_at"])
        for row in read_rows(many[0], "processed_tickets")
    }
    assert {row[:2] for row in generated} == submissions
    assert (
        len({row.new_ticket_id for row in generated})
        == len(generated)
        == len(submissions)
    )
    for row in generated:
        assert row.id_prefix == f"TKT-{row.submitted_at:%Y%m%d}-"
        assert re.fullmatch(row.id_prefix + "[1-9][0-9]{3,}", row.new_ticket_id)
        assert row.submitted_text == row.submitted_at.isoformat()


def test_grading_sample_selects_ungraded_replies_uniformly_per_stratum(spark, many):
    tickets = sorted(
        read_rows(many[0], "processed_tickets"), key=lambda row: row["processed_at"]
    )
    graded_ids = {row["ticket_id"] for row in read_rows(many[0], "reply_grades")}
    strata = defaultdict(list)
    for row in {row["ticket_id"]: row for row in tickets}.values():
        if row["response_text"] is not None and row["ticket_id"] not in graded_ids:
            strata[row["product"]].append((row["submitted_at"], row["ticket_id"]))

    sample = grading.grading_sample(spark, many[0]).collect()
    in_first_half = []
    assert {row.product for row in sample} == set(strata)
    for product, members in strata.items():
        sampled, ids = [row for row in sample if row.product == product], [
            ticket_id for _, ticket_id in sorted(members)
        ]
        assert sorted(row.slot for row in sampled) == list(
            range(1, min(20, len(ids)) + 1)
        )
        assert len({row.ticket_id for row in sampled} & set(ids)) == len(sampled)
        assert {(row.stratum_size, row.weight) for row in sampled} == {
            (len(ids), len(ids) / len(sampled))
        }
        in_first_half += [
            ids.index(row.ticket_id) < len(ids) / 2 for row in sampled if len(ids) > 40
        ]
    assert_count_close(sum(in_first_half), len(in_first_half) / 2)


def test_customer_estimates_are_within_five_percent(spark, many):
    exact = defaultdict(set)
    for row in read_rows(many[0], "processed_tickets"):
        customer = (row["customer_email"] or "").lower().strip(" ")
        day = row["submitted_at"].date()
        if customer and row["product"] is not None:
            for product in (row["product"], None):
                for week in (day - timedelta(days=day.weekday()), None):
                    exact[product, week].add(customer)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            analytics.approx_customers_affected(spark, many[0])
        )
    }
    assert estimates == {
        group: pytest.approx(len(customers), rel=0.05, abs=2)
        for group, customers in exact.items()
    }


def test_approx_heavy_customers_finds_heavy_hitters(spark, tmp_path):
    emails = (
        ["edge"] * 40
        + ["below"] * 39
        + [f"c{i}" for i in range(6921)]
        + [" HOT", "hot"] * 1500
        + [
            "",
            None,
        ]
    )
    write_table(
        tmp_path,
        "processed_tickets",
        [make_warehouse_row(customer_email=email) for email in emails],
    )
    assert collect_sorted_rows(analytics.approx_heavy_customers(spark, tmp_path)) == [
        ("edge", 40, 10_000),
        ("hot", 3000, 10_000),
    ]


def test_latency_percentile_rank_error_is_within_half_a_percent(
    spark, tmp_path, awkward_data
):
    rng = Random(4)
    calls = read_rows(awkward_data, "model_calls") + [
        {
            "call_id": 1000 + i,
            "task": "busy",
            "called_at": make_timestamp(),
            "latency_ms": int(rng.lognormvariate(7, 1)),
        }
        for i in range(60_000)
    ]
    write_table(tmp_path, "model_calls", calls)
    groups = defaultdict(list)
    for call in calls:
        if call.get("error_code") is None and call["latency_ms"] is not None:
            groups[call["task"], call["called_at"].date()].append(call["latency_ms"])

    estimates = operations.approx_model_latency(spark, tmp_path).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        latencies = groups[row.task, row.called_date]
        assert (row.calls, row.max_ms) == (len(latencies), max(latencies))
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p90_ms, 0.9),
            (row.p99_ms, 0.99),
        ):
            assert estimate in latencies
            assert (
                sum(latency < estimate for latency in latencies) / row.calls
                <= quantile + 0.005
            )
            assert (
                sum(latency <= estimate for latency in latencies) / row.calls
                >= quantile - 0.005
            )


def test_cost_breakdown_uses_custom_rate_card(spark):
    tickets_df = make_df(
        spark, PROCESSED_TICKET, [make_warehouse_row(f"T{i % 5}") for i in range(8)]
    )
    costs_df = cost_breakdown(tickets_df, {"half": "0.01", "free": 0, "dear": 25_000.5})
    assert collect_sorted_rows(
        costs_df, "component", "cost_micro_usd", "cost_label"
    ) == [
        ("dear", 1_250_025_000, "$1250.025"),
        ("free", 0, "$0.000"),
        ("half", 500, "$0.001"),
    ]
