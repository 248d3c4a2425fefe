"""Tests for loading archive files from disk and for the storage and warehouse batch jobs."""

from __future__ import annotations

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import regexp_replace

from tests.support.build import (
    make_archive_json,
    make_timestamp,
    document,
    make_envelope,
    make_df,
    make_warehouse_row,
    make_workflow_run,
    write_file,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.crashes import InjectedFailure, crashing
from triagekit.functions.times import time_literal
from triagekit.jobs import storage, warehouse
from triagekit.jobs.events import publish_tickets
from triagekit.operators.quality import NullsFoundError, require_no_nulls
from triagekit.operators.records import cast_to_schema
from triagekit.schemas import (
    ARCHIVE_FILE,
    CURRENT_TICKET,
    LEGACY_TICKET,
    PROCESSED_TICKET,
    STRING,
    WORKFLOW_DOCUMENT,
    WORKFLOW_RUN,
    record,
)
from triagekit.sources.archive import ArchiveSource
from triagekit.sources.tables import AppendTable
from triagekit.sources.warehouse import CatalogTable, JdbcTable
from triagekit.streaming.bookmark import process_new_files
from triagekit.streaming.load import (
    TICKET_WITH_LINEAGE,
    NullPolicy,
    get_load_history,
    load_warehouse,
    retry_rejected,
)


@pytest.fixture
def archive(tmp_path) -> ArchiveSource:
    """Multiline JSON in nested directories: one valid two-hour window and one with a null and a truncated file."""
    archive_dir = tmp_path / "tickets"
    write_file(
        archive_dir / "2025/03/08/ticket_A.json",
        make_archive_json("A"),
        make_timestamp(0),
    )
    write_file(
        archive_dir / "2025/03/09/ticket_B.json",
        make_archive_json("B", sentiment_score_mixed="0.1"),
        make_timestamp(59),
    )
    write_file(
        archive_dir / "2025/03/09/ticket_C.json",
        make_archive_json("C"),
        make_timestamp(60),
    )
    write_file(
        archive_dir / "2025/03/09/ticket_D.json",
        make_archive_json("D", customer_email=None),
        make_timestamp(61),
    )
    write_file(
        archive_dir / "2025/03/09/ticket_E.json",
        make_archive_json("E")[:80],
        make_timestamp(62),
    )
    return ArchiveSource(archive_dir)


def make_archive_files_df(spark, *bodies: str):
    return make_df(
        spark,
        ARCHIVE_FILE,
        [
            (f"tickets/{index}", make_timestamp(index), body)
            for index, body in enumerate(bodies)
        ],
    )


def test_strict_load_reports_quarantines_and_retries_rejected_batch(
    spark, tmp_path, archive
):
    target = AppendTable(spark, tmp_path / "target", PROCESSED_TICKET)
    state = load_warehouse(spark, archive, target, tmp_path / "bookmark")
    assert_same_rows(
        target.read(),
        make_df(
            spark, PROCESSED_TICKET, [make_warehouse_row("A"), make_warehouse_row("B")]
        ),
    )
    loaded_report, rejected_report = (
        state.reports.read().orderBy("window_start").collect()
    )
    assert (
        loaded_report.rows_read,
        loaded_report.rows_written,
        loaded_report.null_cells,
    ) == (2, 2, 0)
    assert (
        rejected_report.rows_read,
        rejected_report.rows_written,
        rejected_report.null_cells,
    ) == (3, 0, 20)
    assert rejected_report.null_counts == dict.fromkeys(PROCESSED_TICKET.names, 1) | {
        "customer_email": 2
    }

    def fill_nulls(rejected_df):
        return rejected_df.withColumn(
            "body", regexp_replace("body", ": null", ': "unknown"')
        )

    for _ in range(2):
        retry_state = retry_rejected(state, target, repair=fill_nulls)
    assert collect_sorted_rows(target.read(), "ticket_id") == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]
    assert collect_sorted_rows(
        retry_state.rejected.read(), "right(object_key, 13)"
    ) == [("ticket_E.json",)]


def test_load_is_incremental_and_recovers_from_crash(spark, tmp_path, archive):
    target = AppendTable(spark, tmp_path / "target", PROCESSED_TICKET)
    load = partial(load_warehouse, spark, archive, target, tmp_path / "bookmark")
    with crashing("target/batch=job", after=True), pytest.raises(InjectedFailure):
        load()
    load()
    committed_batches = target.folder.names()
    load()
    assert target.folder.names() == committed_batches

    write_file(
        tmp_path / "tickets/2024/01/01/ticket_A.json",
        make_archive_json("A"),
        make_timestamp(-500_000),
    )
    state = load()
    assert collect_sorted_rows(target.read(), "ticket_id") == [("A",), ("A",), ("B",)]
    assert state.rejected.read().count() == 3


def test_late_arriving_file_in_rejected_window_is_also_rejected(
    spark, tmp_path, archive
):
    target = AppendTable(spark, tmp_path / "target", PROCESSED_TICKET)
    load_warehouse(spark, archive, target, tmp_path / "bookmark")
    write_file(
        tmp_path / "tickets/late/ticket_F.json",
        make_archive_json("F"),
        make_timestamp(179),
    )
    write_file(
        tmp_path / "tickets/late/ticket_G.json",
        make_archive_json("G"),
        make_timestamp(180),
    )
    state = load_warehouse(spark, archive, target, tmp_path / "bookmark")
    assert collect_sorted_rows(target.read(), "ticket_id") == [("A",), ("B",), ("G",)]
    assert state.rejected.read().count() == 4


def test_load_history_reports_outcome_per_file_version(spark, tmp_path):
    archive_dir = tmp_path / "tickets"
    target = AppendTable(spark, tmp_path / "target", TICKET_WITH_LINEAGE)
    load = partial(
        load_warehouse,
        spark,
        ArchiveSource(archive_dir),
        target,
        tmp_path / "bookmark",
        NullPolicy.QUARANTINE,
    )
    write_file(
        archive_dir / "ticket_A.json",
        make_archive_json("A", priority=None),
        make_timestamp(0),
    )
    write_file(archive_dir / "ticket_B.json", make_archive_json("B"), make_timestamp(1))
    write_file(archive_dir / "ticket_C.json", make_archive_json("C"), make_timestamp(2))
    load()
    write_file(
        archive_dir / "ticket_A.json", make_archive_json("A"), make_timestamp(60)
    )
    write_file(
        archive_dir / "ticket_B.json", make_archive_json("B"), make_timestamp(61)
    )
    with crashing("target/batch=job", after=True), pytest.raises(InjectedFailure):
        load()
    assert collect_sorted_rows(
        get_load_history(load(), target),
        "ticket_id",
        "window_start",
        "rewritten",
        "outcome",
    ) == [
        ("A", make_timestamp(-60), False, "quarantined"),
        ("A", make_timestamp(60), True, "loaded"),
        ("B", make_timestamp(-60), False, "loaded"),
        ("B", make_timestamp(60), True, "loaded"),
        ("C", make_timestamp(-60), False, "loaded"),
    ]


def test_empty_file_causes_batch_rejection(spark, tmp_path):
    write_file(
        tmp_path / "tickets/a/ticket_A.json", make_archive_json("A"), make_timestamp(0)
    )
    write_file(tmp_path / "tickets/b/ticket_B.json", "", make_timestamp(1))
    write_file(
        tmp_path / "tickets/c/ticket_C.json", make_archive_json("C"), make_timestamp(60)
    )
    target = AppendTable(spark, tmp_path / "target", PROCESSED_TICKET)
    state = load_warehouse(
        spark, ArchiveSource(tmp_path / "tickets"), target, tmp_path / "bookmark"
    )
    assert collect_sorted_rows(target.read(), "ticket_id") == [("C",)]
    assert state.rejected.read().count() == 2


def test_failed_null_check_writes_nothing_and_does_not_advance_bookmark(
    spark, tmp_path, archive
):
    target = AppendTable(spark, tmp_path / "target", PROCESSED_TICKET)
    with pytest.raises(NullsFoundError) as exc_info:
        load_warehouse(spark, archive, target, tmp_path / "bookmark", NullPolicy.FAIL)
    assert (
        exc_info.value.total,
        len(exc_info.value.counts),
        target.read().count(),
    ) == (20, 19, 0)
    load_warehouse(spark, archive, target, tmp_path / "bookmark", NullPolicy.QUARANTINE)
    assert collect_sorted_rows(target.read(), "ticket_id") == [("A",), ("B",), ("C",)]


def test_legacy_load_reports_row_counts_and_skips_write_when_all_rows_are_dropped(
    spark, tmp_path, archive
):
    target = AppendTable(spark, tmp_path / "target", LEGACY_TICKET)
    load = partial(
        load_warehouse, spark, archive, target, tmp_path / "bookmark", NullPolicy.LEGACY
    )
    load()
    committed_batches = target.folder.names()
    write_file(
        tmp_path / "tickets/ticket_None.json",
        make_archive_json(None),
        make_timestamp(500),
    )
    reports_df = load().reports.read()
    assert target.folder.names() == committed_batches
    assert collect_sorted_rows(
        reports_df, "rows_read", "rows_kept", "rows_written"
    ) == [(1, 0, 0), (2, 2, 2), (3, 2, 2)]


def test_catalog_table_is_created_once_and_exposes_loaded_rows(
    spark, tmp_path, archive
):
    target = CatalogTable(spark, "loaded_tickets", tmp_path / "target")
    target.create()
    assert spark.table("loaded_tickets").count() == 0
    load_warehouse(spark, archive, target, tmp_path / "bookmark")
    assert spark.table("loaded_tickets").schema == PROCESSED_TICKET
    assert collect_sorted_rows(spark.sql("SELECT ticket_id FROM loaded_tickets")) == [
        ("A",),
        ("B",),
    ]


def test_jdbc_append_skips_only_rows_already_written_by_same_batch(spark):
    existing_df = make_df(
        spark,
        record(PROCESSED_TICKET, load_batch=STRING),
        [make_warehouse_row("A", load_batch="first")],
    )
    batch_df = make_df(
        spark, PROCESSED_TICKET, [make_warehouse_row(ticket_id) for ticket_id in "AAB"]
    )
    target = JdbcTable(spark, {"dbtable": "desk.tickets"})
    with (
        patch.object(DataFrameReader, "load", return_value=existing_df),
        patch.object(DataFrameWriter, "save", autospec=True) as mock_save,
    ):
        target.create()
        target.append(batch_df, "first")
        target.append(batch_df, "second")
    create_call, retry_call, new_batch_call = mock_save.call_args_list
    assert create_call.kwargs["mode"] == "ignore"
    assert "subject VARCHAR(500)" in create_call.kwargs["createTableColumnTypes"]
    assert retry_call.kwargs == {
        "format": "jdbc",
        "mode": "append",
        "dbtable": "desk.tickets",
    }
    assert collect_sorted_rows(retry_call.args[0]._df, "ticket_id", "load_batch") == [
        ("A", "first"),
        ("B", "first"),
    ]
    assert collect_sorted_rows(
        new_batch_call.args[0]._df, "ticket_id", "load_batch"
    ) == [(ticket_id, "second") for ticket_id in "AAB"]


def test_strict_load_waits_for_window_to_close(spark, tmp_path):
    target = AppendTable(spark, tmp_path / "target", PROCESSED_TICKET)

    def load_at(minute: int, final: bool = False):
        archive = ArchiveSource(tmp_path / "tickets")
        clock = partial(time_literal, make_timestamp(minute))
        state = load_warehouse(
            spark, archive, target, tmp_path / "bookmark", final=final, clock=clock
        )
        return [
            ticket_id
            for (ticket_id,) in collect_sorted_rows(target.read(), "ticket_id")
        ], state.rejected.read().count()

    write_file(
        tmp_path / "tickets/ticket_A.json", make_archive_json("A"), make_timestamp(0)
    )
    assert load_at(1) == ([], 0)
    write_file(
        tmp_path / "tickets/ticket_B.json",
        make_archive_json("B", subject=None),
        make_timestamp(5),
    )
    write_file(
        tmp_path / "tickets/ticket_C.json", make_archive_json("C"), make_timestamp(60)
    )
    write_file(
        tmp_path / "tickets/ticket_D.json", make_archive_json("D"), make_timestamp(180)
    )
    assert load_at(60) == ([], 2)
    assert load_at(180) == (["C"], 2)
    assert load_at(181, final=True) == (["C", "D"], 2)


def test_overwritten_file_is_revalidated_and_reloaded(spark, tmp_path):
    target = AppendTable(spark, tmp_path / "target", PROCESSED_TICKET)
    file_path = tmp_path / "tickets/ticket_A.json"
    load = partial(
        load_warehouse,
        spark,
        ArchiveSource(file_path.parent),
        target,
        tmp_path / "bookmark",
        NullPolicy.QUARANTINE,
    )
    for minute, priority in enumerate([None, "NORMAL", "HIGH"]):
        write_file(
            file_path, make_archive_json("A", priority=priority), make_timestamp(minute)
        )
        load()
    assert load().rejected.read().count() == 1
    assert collect_sorted_rows(target.read(), "priority") == [("HIGH",), ("NORMAL",)]


def test_archive_source_includes_empty_files(spark, tmp_path):
    write_file(tmp_path / "a b/ticket_é%.json", "", make_timestamp(1))
    write_file(tmp_path / "a b/ticket_ü%.json", "{}", make_timestamp(2))
    assert collect_sorted_rows(
        ArchiveSource(tmp_path).read(spark), "modified_at", "body"
    ) == [(make_timestamp(1), ""), (make_timestamp(2), "{}")]


def test_interval_trigger_picks_up_new_files(spark, tmp_path, archive):
    batch_sizes = []

    def process_batch(new_files_df, _batch_id):
        batch_sizes.append(new_files_df.count())
        if len(batch_sizes) == 2:
            raise InjectedFailure
        write_file(tmp_path / "tickets/ticket_F.json", make_archive_json("F"))

    with pytest.raises(InjectedFailure):
        process_new_files(
            spark, archive, tmp_path / "bookmark", process_batch, every="1 second"
        )
    assert batch_sizes == [5, 1]


def test_publish_accepts_keyed_warehouse_and_rejects_unknown_layout(spark, tmp_path):
    table = warehouse.open_keyed_warehouse(spark, tmp_path / "parent/merged")
    for ticket_id in "AB":
        warehouse.merge_archive(
            make_archive_files_df(spark, make_archive_json(ticket_id)),
            table,
            tmp_path / "quarantine",
        )
    published_df = publish_tickets(
        spark, tmp_path / "parent/merged", tmp_path / "topic"
    )
    assert collect_sorted_rows(published_df, "partition_key") == [("A",), ("B",)]
    with pytest.raises(ValueError, match="no warehouse"):
        publish_tickets(spark, tmp_path / "parent", tmp_path / "topic")


def test_cast_and_null_check_ignore_missing_columns_by_default(spark):
    schema = "submitted_at string, sentiment_score_mixed int, extra string"
    df = make_df(spark, schema, [("2025-03-09T01:00:00", 1, None)])
    assert collect_sorted_rows(cast_to_schema(df)) == [(make_timestamp(), 1.0, None)]
    require_no_nulls(df)
    require_no_nulls(df.select("extra"))
    with pytest.raises(NullsFoundError, match="17 null cells"):
        require_no_nulls(df, require_all=True)


def test_compaction_is_idempotent_and_writes_one_file_per_day(spark, tmp_path):
    files_df = make_archive_files_df(
        spark,
        *(make_archive_json(f"T{index}") for index in range(20)),
        make_archive_json("U", processed_at="soon"),
        "{",
    )
    for _ in range(2):
        table = warehouse.compact_archive(
            files_df, tmp_path / "tickets", tmp_path / "quarantine"
        )
    assert (table.read().count(), len(table.read().inputFiles())) == (21, 2)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantined_df, "object_key", "cause") == [
        ("tickets/21", "unreadable")
    ]


def test_merge_quarantines_with_cause_and_leaves_table_unchanged_on_crash(
    spark, tmp_path
):
    existing_df = make_df(
        spark,
        PROCESSED_TICKET,
        [
            make_warehouse_row("A"),
            make_warehouse_row("B", processed_at=make_timestamp(99)),
        ],
    )
    files_df = make_archive_files_df(
        spark,
        make_archive_json("A", priority="HIGH"),
        make_archive_json("B", priority="HIGH"),
        make_archive_json(None, subject="x" * 501),
        "",
    )
    table = warehouse.initialize_keyed_warehouse(existing_df, tmp_path / "merged")
    with crashing("/merged/"), pytest.raises(InjectedFailure):
        warehouse.merge_archive(files_df, table, tmp_path / "quarantine")
    assert collect_sorted_rows(table.read(), "ticket_id", "priority") == [
        ("A", "NORMAL"),
        ("B", "NORMAL"),
    ]
    for _ in range(2):
        table = warehouse.initialize_keyed_warehouse(existing_df, tmp_path / "merged")
        quarantine = warehouse.merge_archive(files_df, table, tmp_path / "quarantine")
        assert collect_sorted_rows(table.read(), "ticket_id", "priority") == [
            ("A", "HIGH"),
            ("B", "NORMAL"),
        ]
    assert collect_sorted_rows(quarantine.read(), "cause") == [
        ("ticket_id:not_null,subject:too_many_characters",),
        ("unreadable",),
    ]


def test_append_new_tickets_reports_skipped_rows(spark, tmp_path):
    table = warehouse.initialize_warehouse(
        make_df(spark, PROCESSED_TICKET, [make_warehouse_row("A")] * 2), tmp_path
    )
    files_df = make_archive_files_df(
        spark,
        make_archive_json("A"),
        make_archive_json("B", subject="first"),
        make_archive_json("B"),
        "{",
    )
    appended_df, report = warehouse.append_new_tickets(files_df, table)
    assert collect_sorted_rows(appended_df, "ticket_id", "subject") == [("B", "first")]
    assert report == warehouse.AppendReport(read=4, skipped=3, appended=1)
    assert warehouse.append_new_tickets(files_df, table)[1] == warehouse.AppendReport(
        read=4, skipped=4, appended=0
    )
    assert table.read().count() == 3


def test_archive_preserves_null_fields_and_partitions_by_processed_date(
    spark, tmp_path
):
    documents_df = make_df(
        spark,
        WORKFLOW_DOCUMENT,
        [document(1, make_envelope(email=None), processed_at=make_timestamp(23 * 60))]
        * 2,
    )
    for _ in range(2):
        storage.archive_documents(documents_df, tmp_path)
    [part_file] = tmp_path.rglob("part-*.json")
    [line] = part_file.read_text().splitlines()
    assert "processed_date=2025-03-10" in part_file.parts
    assert '"customer_email":null' in line


def test_upsert_is_idempotent_and_quarantines_documents_without_ticket_id(
    spark, tmp_path
):
    existing_df = make_df(
        spark,
        CURRENT_TICKET,
        [{"ticket_id": "A", "priority": "OLD"}, {"ticket_id": "B", "priority": "OLD"}],
    )
    documents_df = make_df(
        spark,
        WORKFLOW_DOCUMENT,
        [document(1, make_envelope("A"), None), document(2, make_envelope(None))],
    )
    for _ in range(2):
        table = storage.initialize_current_table(existing_df, tmp_path / "current")
        quarantine = storage.upsert_documents(documents_df, table, tmp_path / "aside")
    assert collect_sorted_rows(table.read(), "ticket_id", "priority") == [
        ("A", None),
        ("B", "OLD"),
    ]
    assert collect_sorted_rows(quarantine.read(), "execution_id") == [(2,)]


def test_append_to_outbox_is_idempotent(spark, tmp_path):
    documents_df = make_df(
        spark,
        WORKFLOW_DOCUMENT,
        [
            document(1, make_envelope(), "HIGH"),
            document(2, make_envelope(), "CRITICAL"),
        ],
    )
    runs_df = make_df(
        spark,
        WORKFLOW_RUN,
        [
            make_workflow_run(1, "FAILED", make_timestamp(1, -1)),
            make_workflow_run(2, "FAILED", make_timestamp(1)),
        ],
    )
    for _ in range(2):
        outbox = storage.append_to_outbox(documents_df, runs_df, tmp_path)
    assert collect_sorted_rows(outbox.read(), "alert_id") == [
        ("alarm/main/2025-03-09T01:00:00",),
        ("ticket/1",),
    ]


def test_late_arriving_failure_for_previous_minute_does_not_duplicate_alarm(
    spark, tmp_path
):
    for failure_minutes in ([5], [4, 5, 7]):
        runs_df = make_df(
            spark,
            WORKFLOW_RUN,
            [
                make_workflow_run(minute, "FAILED", make_timestamp(minute))
                for minute in failure_minutes
            ],
        )
        outbox = storage.append_to_outbox(
            make_df(spark, WORKFLOW_DOCUMENT, []), runs_df, tmp_path
        )
    assert collect_sorted_rows(outbox.read(), "raised_at") == [
        (make_timestamp(5),),
        (make_timestamp(7),),
    ]
