"""End-to-end CLI tests that chain commands the way an operator would."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import pytest

from tests.support.build import (
    make_archive_json,
    make_timestamp,
    make_warehouse_row,
    write_file,
    write_table,
)
from tests.support.compare import collect_sorted_rows
from triagekit.cli import main
from triagekit.jobs.warehouse import open_keyed_warehouse
from triagekit.plans.registry import QUERIES
from triagekit.sources.datasets import table_location
from triagekit.streaming.monitors import FailureAlarmStores


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("triagekit.cli.build_session", lambda master, settings: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_pipeline_runs_from_publish_to_report(
    spark, run, tmp_path, awkward_data, capsys
):
    write_table(
        tmp_path,
        "processed_tickets",
        [make_warehouse_row("A", description="A security incident.")],
    )
    topic_dir = tmp_path / "topic"
    archive_dir = tmp_path / "store/archive"
    catalog_path, terms_path = (
        table_location(awkward_data, name)
        for name in ("issue_catalog", "product_terms")
    )

    run("publish", table_location(tmp_path, "processed_tickets"), topic_dir)
    run("land", topic_dir, tmp_path / "landing", tmp_path / "landing-state")
    run(
        "intake",
        tmp_path / "landing",
        tmp_path / "store",
        tmp_path / "intake-state",
        "--catalog",
        catalog_path,
    )
    run(
        "load",
        "--final",
        archive_dir,
        tmp_path / "warehouse",
        tmp_path / "bookmark",
        "--layout",
        "lines",
    )
    run("grade", archive_dir, tmp_path / "grades", "--terms", terms_path)
    run("report", tmp_path / "grades")

    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "warehouse")), "ticket_id", "priority"
    ) == [("A", "HIGH")]
    assert "|professional_tone|1|0|100.0|" in capsys.readouterr().out.replace(" ", "")


def test_compact_ingests_new_files_and_quarantines_empty_files(spark, run, tmp_path):
    for name, body in (("A", make_archive_json("A")), ("B", "")):
        write_file(tmp_path / f"tickets/2025/ticket {name}.json", body)
        run("compact", tmp_path / "tickets", tmp_path / "table", tmp_path / "state")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "table")), "ticket_id"
    ) == [("A",)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "state/quarantine")), "right(object_key, 6)"
    ) == [("B.json",)]


def test_merge_keeps_latest_record_when_files_arrive_out_of_order(spark, run, tmp_path):
    for minutes in (9, 1):
        write_file(
            tmp_path / f"tickets/{minutes}/ticket_A.json",
            make_archive_json("A", processed_at=make_timestamp(minutes)),
        )
        run("merge", tmp_path / "tickets", tmp_path / "table", tmp_path / "state")
    assert collect_sorted_rows(
        open_keyed_warehouse(spark, tmp_path / "table").read(),
        "ticket_id",
        "processed_at",
    ) == [("A", make_timestamp(9))]


def test_alarm_respects_threshold_option(spark, run, tmp_path, awkward_data):
    run(
        "alarm",
        table_location(awkward_data, "workflow_runs"),
        tmp_path / "alarm",
        tmp_path / "state",
        "--threshold",
        999,
    )
    stores = FailureAlarmStores(spark, tmp_path / "alarm")
    assert stores.counts.read().count() > stores.notifications.read().count() == 0


def test_runs_query_by_name(spark, run, tmp_path, awkward_data):
    run("query", "criterion_counts_long", awkward_data, "--output", tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 10


def test_docs_list_every_registered_query():
    queries_doc = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", queries_doc, re.MULTILINE) == list(QUERIES)


def test_intake_requires_catalog_or_model(run):
    with pytest.raises(SystemExit, match="--catalog"):
        run("intake", "source", "store", "state")


def test_train_intake_export_and_notify_commands(spark, run, tmp_path, awkward_data):
    table_path = partial(table_location, awkward_data)
    run(
        "train",
        table_path("processed_tickets"),
        tmp_path / "sentiment",
        tmp_path / "priority",
    )
    catalog_args = "--catalog", table_path("issue_catalog")
    intake_args = (
        "intake",
        table_path("ticket_stream"),
        tmp_path / "store",
        tmp_path / "intake",
        *catalog_args,
    )
    with pytest.raises(SystemExit, match="together"):
        run(*intake_args, "--sentiment-model", tmp_path / "sentiment")
    run(
        *intake_args,
        "--sentiment-model",
        tmp_path / "sentiment",
        "--priority-model",
        tmp_path / "priority",
    )
    assert (
        spark.read.json(str(tmp_path / "store/archive"))
        .first()
        .priority_reasoning.startswith("Past decisions")
    )

    run(
        "export",
        table_path("processed_tickets"),
        table_path("reply_grades"),
        tmp_path / "export",
    )
    assert list(tmp_path.glob("export/*/part-*"))
    source_paths = map(
        table_path, ("workflow_documents", "workflow_runs", "subscriber_lists")
    )
    run("notify", *source_paths, tmp_path / "sent", tmp_path / "notify")
    assert set(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "sent/deliveries")), "kind"
        )
    ) == {("alarm",), ("ticket",)}
