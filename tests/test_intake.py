"""Tests for streaming intake and the batch jobs that process stream records."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.build import (
    make_timestamp,
    append_table_file,
    encode_payload,
    make_envelope,
    make_df,
    read_rows,
    make_stream_record,
    make_warehouse_row,
)
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.crashes import InjectedFailure, crashing
from triagekit.inference.calls import ModelError
from triagekit.inference.model import Model
from triagekit.jobs.events import publish_tickets, publish_to_kafka, split_records
from triagekit.operators.failures import BadRecordError
from triagekit.operators.triage import enrich_by_rules
from triagekit.plans.intake import publish_ticket_events
from triagekit.schemas import PROCESSED_TICKET, STREAM_RECORD, WORKFLOW_RUN
from triagekit.sources.datasets import read_table
from triagekit.sources.streams import StreamSource, parse_kafka_messages
from triagekit.sources.tables import AppendTable
from triagekit.streaming.intake import (
    IntakeStores,
    land_raw_records,
    redrive_dead_letters,
    run_rule_based_intake,
    triage_with_model,
)
from triagekit.streaming.load import intake_and_load

URGENT_TEXT = "This outage is unacceptable."


@pytest.fixture
def catalog(spark, awkward_data):
    return read_table(spark, awkward_data, "issue_catalog")


def make_nondeterministic_model(call_log_dir: Path) -> Model:
    """Build a fake model that returns a unique response and writes one log file per call."""
    call_log_dir.mkdir()

    def generate_response(request):
        call_id = uuid.uuid4().hex
        (call_log_dir / call_id).write_text(
            f"{request.temperature} {request.max_tokens}"
        )
        if "refuse" in request.prompt:
            raise ModelError("denied")
        return json.dumps(
            {
                "output": {
                    "customer_response": call_id,
                    "priority": "HIGH",
                    "priority_reasoning": call_id,
                }
            }
        )

    return Model(connect=lambda: generate_response)


def test_intake_keeps_latest_submission_and_deduplicates_across_runs(
    spark, tmp_path, catalog
):
    first = make_stream_record(1, make_envelope("A", description=URGENT_TEXT))
    second = make_stream_record(2, make_envelope("A"), make_timestamp(24 * 60))
    invalid_records = [
        make_stream_record(3, "not json"),
        make_stream_record(4, make_envelope(None)),
        make_stream_record(5, make_envelope(event_name="Other")),
    ]
    for rows in ([second, *invalid_records], [first, second, first, *invalid_records]):
        source = StreamSource(append_table_file(tmp_path, "ticket_stream", rows))
        stores = run_rule_based_intake(
            spark, source, tmp_path / "store", tmp_path / "state", catalog
        )

    assert collect_sorted_rows(
        stores.current.read(), "ticket_id", "execution_id", "priority"
    ) == [("A", 2, "NORMAL")]
    assert collect_sorted_rows(stores.archive.read(), "archive_key", "priority") == [
        ("tickets/2025/03/09/ticket_A.json", "HIGH"),
        ("tickets/2025/03/10/ticket_A.json", "NORMAL"),
    ]
    assert stores.archive.partitions() == ["2025-03-09", "2025-03-10"]
    assert collect_sorted_rows(stores.alerts.read(), "execution_id") == [(1,)]
    assert collect_sorted_rows(
        stores.dead_letters.read(), "sequence_no", "step", "reason", "payload"
    ) == [
        (3, "decode", "bad_json", invalid_records[0]["payload"]),
        (4, "decode", "no_ticket_id", invalid_records[1]["payload"]),
    ]


def test_stores_and_alert_reuse_model_response_after_failure_at_any_step(
    spark, tmp_path
):
    rows = [
        make_stream_record(1, make_envelope("A")),
        make_stream_record(2, make_envelope("B", description="refuse")),
    ]
    source = StreamSource(append_table_file(tmp_path, "ticket_stream", rows * 2))
    model = make_nondeterministic_model(tmp_path / "calls")
    run = partial(
        triage_with_model, spark, source, tmp_path / "store", tmp_path / "state", model
    )
    stores = IntakeStores(spark, tmp_path / "store")

    for table, fail_after_write in (
        ("/journal", True),
        ("/archive", False),
        ("/alerts", False),
    ):
        with crashing(f"store{table}", fail_after_write), pytest.raises(
            InjectedFailure
        ):
            run()
        assert not stores.alerts.exists()
    with crashing("store/alerts", after=True), pytest.raises(InjectedFailure):
        run()
    run()

    calls = {
        call_file.name: call_file.read_text()
        for call_file in (tmp_path / "calls").iterdir()
    }
    assert list(calls.values()) == ["0.7 1000"] * 2
    [(response,)] = collect_sorted_rows(stores.current.read(), "response_text")
    assert response in calls
    assert collect_sorted_rows(stores.archive.read(), "response_text") == [(response,)]
    assert collect_sorted_rows(stores.alerts.read(), "message") == [
        (
            f"HIGH priority ticket detected A submitted at 2025-03-09T00:59:30.250000: {response}",
        )
    ]
    assert collect_sorted_rows(
        stores.dead_letters.read(), "sequence_no", "step", "reason"
    ) == [(2, "reply", "call_failed")]


def test_alert_is_not_written_before_ticket_is_upserted(spark, tmp_path, catalog):
    source = StreamSource(
        append_table_file(
            tmp_path,
            "ticket_stream",
            [make_stream_record(1, make_envelope(description=URGENT_TEXT))],
        )
    )
    with crashing("store/current"), pytest.raises(InjectedFailure):
        run_rule_based_intake(
            spark, source, tmp_path / "store", tmp_path / "state", catalog
        )
    assert not IntakeStores(spark, tmp_path / "store").alerts.exists()


def test_redrive_is_idempotent_and_preserves_newer_submissions(
    spark, tmp_path, catalog
):
    tickets = [
        make_envelope("A", description="refuse"),
        make_envelope("B", description="refuse"),
        make_envelope("A"),
        "not json",
    ]
    source = StreamSource(
        append_table_file(
            tmp_path,
            "ticket_stream",
            [make_stream_record(*item) for item in enumerate(tickets)],
        )
    )
    stores = triage_with_model(
        spark,
        source,
        tmp_path / "store",
        tmp_path / "state",
        make_nondeterministic_model(tmp_path / "calls"),
    )
    for _ in range(2):
        redrive_dead_letters(
            stores, tmp_path / "redrive", partial(enrich_by_rules, catalog=catalog)
        )
    assert collect_sorted_rows(stores.current.read(), "ticket_id", "execution_id") == [
        ("A", 2),
        ("B", 1),
    ]
    assert collect_sorted_rows(stores.archive.read(), "execution_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_incremental_intake_and_load_matches_reference_sql_after_failures(
    spark, tmp_path, awkward_data, catalog
):
    rows = read_rows(awkward_data, "ticket_stream")
    warehouse = AppendTable(spark, tmp_path / "target", PROCESSED_TICKET)
    for batch, failure_path in (
        (rows[::2], "store/archive"),
        (rows[1::2], "target/batch=job"),
    ):
        source = StreamSource(append_table_file(tmp_path, "ticket_stream", batch))
        enrich = partial(enrich_by_rules, catalog=catalog)
        run = partial(
            intake_and_load,
            spark,
            source,
            tmp_path / "store",
            warehouse,
            tmp_path / "state",
            enrich,
        )
        with crashing(failure_path, after=True), pytest.raises(InjectedFailure):
            run()
    stores, load = run()
    loaded_count = assert_matches_sql(
        warehouse.read(), "stream_to_warehouse", awkward_data
    )
    assert (
        load.rejected.read().count() == stores.archive.read().count() - loaded_count > 0
    )


def test_landing_from_latest_skips_only_records_before_first_run(spark, tmp_path):
    for sequence_no in (1, 2, 3):
        source = StreamSource(
            append_table_file(
                tmp_path, "ticket_stream", [make_stream_record(sequence_no, "raw")]
            ),
            start="latest",
        )
        landing = land_raw_records(
            spark, source, tmp_path / "landing", tmp_path / "state"
        )
    assert collect_sorted_rows(landing.read(), "sequence_no") == [(2,), (3,)]


def test_landing_deduplicates_with_batch_limit_or_new_checkpoint(spark, tmp_path):
    for sequence_numbers in ((1, 2), (2, 3)):
        location = append_table_file(
            tmp_path,
            "ticket_stream",
            [
                make_stream_record(sequence_no, "raw")
                for sequence_no in sequence_numbers
            ],
        )
    landing = land_raw_records(
        spark,
        StreamSource(location, batch_limit=1),
        tmp_path / "landing",
        tmp_path / "state",
    )
    assert landing.read(with_batch=True).select("batch").distinct().count() == 2
    append_table_file(tmp_path, "ticket_stream", [make_stream_record(4, "raw")])
    land_raw_records(
        spark, StreamSource(location), tmp_path / "landing", tmp_path / "other-state"
    )
    assert collect_sorted_rows(landing.read(), "sequence_no") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_split_records_separates_bad_records_or_raises_with_fail_on_bad(
    spark, tmp_path
):
    records_df = make_df(
        spark,
        STREAM_RECORD,
        [make_stream_record(1, make_envelope("A")), make_stream_record(2, b"\xff")],
    )
    with pytest.raises(BadRecordError, match="bad_utf8"):
        split_records(records_df, tmp_path, fail_on_bad=True)
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        valid_df, dead_letters_df = split_records(records_df, tmp_path)
    assert collect_sorted_rows(valid_df, "ticket.ticketId") == [("A",)]
    assert collect_sorted_rows(dead_letters_df, "sequence_no", "reason") == [
        (2, "bad_utf8")
    ]


def test_published_events_decode_to_source_tickets(spark, awkward_data):
    stored_rows = sorted(
        read_rows(awkward_data, "processed_tickets"),
        key=lambda row: row["processed_at"],
    )
    expected = {
        row["ticket_id"]: {
            name.removeprefix("customer_"): value for name, value in row.items()
        }
        | {
            "submitted_at": row["submitted_at"].isoformat(),
            "company": None,
            "event_name": "TicketSubmitted",
        }
        for row in stored_rows
    }
    published_events = [
        row.asDict() for row in publish_ticket_events(spark, awkward_data).collect()
    ]
    assert len(published_events) == len(expected)
    for event in published_events:
        fields = expected[event.pop("partition_key")]
        assert json.loads(event.pop("event_json")) == make_envelope(**fields)
        assert event.items() <= fields.items()


def test_stream_reader_receives_each_published_batch_once(spark, tmp_path):
    tickets_path = append_table_file(
        tmp_path,
        "processed_tickets",
        [make_warehouse_row("A"), make_warehouse_row("B")],
    )
    for batch_id in ("monday", "monday", "tuesday"):
        publish_tickets(spark, tickets_path, tmp_path / "topic", batch_id)
    landing = land_raw_records(
        spark,
        StreamSource(tmp_path / "topic"),
        tmp_path / "landing",
        tmp_path / "state",
    )
    assert collect_sorted_rows(landing.read(), "partition_key") == [
        ("A",),
        ("A",),
        ("B",),
        ("B",),
    ]


def test_kafka_messages_parse_to_stream_records_or_typed_rows(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    sent_at = datetime(2025, 3, 9, 1, 0, tzinfo=timezone.utc)
    value = b'{"run_id": 7, "workflow": "%s"}' % (b"x" * 99)
    messages_df = make_df(
        spark, schema, [(b"A", value, 0, 1, sent_at), (None, None, 1, 1, sent_at)]
    )
    assert collect_sorted_rows(parse_kafka_messages(messages_df, STREAM_RECORD)) == [
        (65536, "A", make_timestamp(), encode_payload(value)),
        (65537, None, make_timestamp(), ""),
    ]
    assert collect_sorted_rows(
        parse_kafka_messages(messages_df, WORKFLOW_RUN), "run_id"
    ) == [(None,), (7,)]
    assert StreamSource("tickets", "kafka", "latest", 100).reader_options() == {
        "subscribe": "tickets",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
    }


def test_publish_to_kafka_writes_plain_json_keyed_by_ticket(spark):
    events_df = make_df(
        spark, "partition_key string, payload string", [("A", encode_payload("{}"))]
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        publish_to_kafka(events_df, "tickets", {"kafka.acks": "all"})
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "topic": "tickets",
        "kafka.acks": "all",
    }
    assert collect_sorted_rows(
        mock_save.call_args.args[0]._df, "key", "string(value)"
    ) == [("A", "{}")]
