"""Tests for the physical plan properties that let queries scale to very large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_matches_sql, assert_same_rows
from triagekit.operators.events import decode_records
from triagekit.operators.grading import grade_tone
from triagekit.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    get_latest_with_few_duplicates,
    split_by_key_bitmap,
)
from triagekit.operators.rows import latest, repartition_small_input
from triagekit.plans.registry import QUERIES
from triagekit.sources.datasets import read_table

RULE_QUERIES = [
    "triage_backfill_alerts",
    "draft_replies",
    "rule_vs_model_grades",
    "grade_factual_accuracy",
    "alert_fan_out",
    "cost_breakdown",
    "alarm_setting_backtest",
    "load_run_audit",
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, awkward_data, setting):
    setting("spark.sql.maxMetadataStringLength", 2000)
    setting("spark.sql.debug.maxToStringFields", 200)
    return lambda name: get_physical_plan(QUERIES[name](spark, str(awkward_data)))


@pytest.mark.parametrize("name", RULE_QUERIES)
def test_plan_has_no_python_udfs_or_keyless_joins(plan, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "triage_backfill_alerts",
        "archive_constraint_violations",
        "completion_schema_errors",
    ],
)
def test_json_is_parsed_once_per_row(plan, name):
    assert (
        len(
            re.findall(
                r"from_json\(|json_array_length\(|lengthOfJsonArray\(", plan(name)
            )
        )
        == 1
    )


def test_filter_is_pushed_down_through_operators(spark, awkward_data, plan):
    graded_df = grade_tone(read_table(spark, awkward_data, "processed_tickets"))
    assert "EqualTo(product,x)" in get_physical_plan(graded_df.filter("product = 'x'"))
    decoded_df = decode_records(read_table(spark, awkward_data, "ticket_stream"))
    assert "GreaterThan(sequence_no,5)" in get_physical_plan(
        decoded_df.filter("sequence_no > 5")
    )


def test_recipient_lookup_uses_subquery_only_below_broadcast_limit(
    spark, awkward_data, setting, plan
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Subquery" in plan("alert_fan_out") and "Join" not in plan("alert_fan_out")
    setting(BROADCAST_LIMIT_CONF_KEY, 0)
    assert not re.search("Subquery|Broadcast", plan("alert_fan_out"))
    assert_matches_sql(
        QUERIES["alert_fan_out"](spark, str(awkward_data)),
        "alert_fan_out",
        awkward_data,
    )


def test_report_scan_prunes_unused_columns(plan):
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan("escalation_backlog"))
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "ticket_id",
        "submitted_at",
        "priority",
        "processed_at",
    }


def test_filters_are_pushed_down_to_scan(plan):
    assert "StringStartsWith(object_key,tickets/)" in plan("load_source_files")
    assert "body:string" not in plan("load_source_files")
    assert "EqualTo(reply.priority,HIGH)" in plan("alert_fan_out")
    assert "description:string" not in plan("alert_fan_out")


@pytest.mark.parametrize(
    "name",
    ["archive_null_profile", "evaluation_report", "grade_tone", "priority_by_rules"],
)
def test_plan_has_one_scan_and_one_shuffle(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["load_source_files", "grading_sample", "top_issues_weekly"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize("name", ["draft_replies", "grade_guidance"])
def test_dimension_is_broadcast_only_below_size_limit(
    spark, awkward_data, setting, plan, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in plan(name)
    setting(BROADCAST_LIMIT_CONF_KEY, 0)
    assert "Broadcast" not in plan(name)
    assert_matches_sql(QUERIES[name](spark, str(awkward_data)), name, awkward_data)


def test_split_by_key_bitmap_separates_unmatched_rows_without_shuffle(spark):
    df = spark.range(10_000)
    unmatched_df, candidates_df = split_by_key_bitmap(
        df, spark.range(0, 10_000, 100, numPartitions=1), ["id"]
    )
    assert "hashpartitioning(id" not in get_physical_plan(
        unmatched_df
    ) and "SortMergeJoin" not in get_physical_plan(unmatched_df)
    assert unmatched_df.filter("id % 100 = 0").isEmpty()
    assert 100 <= candidates_df.count() == 10_000 - unmatched_df.count() < 105


@pytest.mark.parametrize("mark_words", [1, 2**20])
def test_bitmap_collisions_preserve_latest_row_per_key(
    spark, monkeypatch, setting, mark_words
):
    setting(BROADCAST_LIMIT_CONF_KEY, 0)
    monkeypatch.setattr("triagekit.operators.joins.MARK_WORDS", mark_words)
    df = spark.range(500).selectExpr(
        "nullif(id % 470, 0) AS key", "id AS time", "string(id) AS text"
    )
    assert_same_rows(
        get_latest_with_few_duplicates(df, ["key"], ["time"]),
        latest(df, ["key"], ["time"]),
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert "RoundRobin" in get_physical_plan(
        repartition_small_input(spark.range(100_000))
    )
    assert "RoundRobin" not in get_physical_plan(
        repartition_small_input(spark.range(10**10))
    )
