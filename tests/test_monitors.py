"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.build import (
    make_timestamp,
    append_table_file,
    document,
    make_envelope,
    read_rows,
    make_stream_record,
    make_workflow_run,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.crashes import InjectedFailure, crashing
from triagekit.operators.alarms import AlarmSetting, build_alarm_notifications
from triagekit.sources.datasets import read_table, get_table_stream_source
from triagekit.streaming import monitors, traffic
from triagekit.streaming.notifications import deliver_notifications

# Directory prefix shared by all versions of a keyed table.
ANY_VERSION = "/v00000"

EVENT_TIME_COLUMNS = {
    "ticket_stream": "arrived_at",
    "workflow_runs": "started_at",
    "workflow_documents": "processed_at",
    "reply_grades": "graded_at",
}


def pieces(data_dir, table: str) -> list[list[dict]]:
    """Split a table into three out-of-order batches: most newer rows, most older rows, then late rows from the full time range."""
    rows = sorted(
        read_rows(data_dir, table), key=lambda row: row[EVENT_TIME_COLUMNS[table]]
    )
    on_time_rows = [row for i, row in enumerate(rows) if i % 4]
    return [
        on_time_rows[len(on_time_rows) // 2 :],
        on_time_rows[: len(on_time_rows) // 2],
        rows[::4],
    ]


def run_incrementally_with_failures(
    job, spark, work_dir, awkward_data, tables: list[str]
):
    """Run a job after each input batch, injecting one failure after a result is written and one before."""
    run = partial(
        job,
        spark,
        *(get_table_stream_source(work_dir, table) for table in tables),
        work_dir / "result",
        work_dir / "state",
    )
    batches_by_table = {
        table: pieces(awkward_data, table)[:: (-1) ** i]
        for i, table in enumerate(tables)
    }

    def append_batch(batch_index: int) -> None:
        for table, batches in batches_by_table.items():
            append_table_file(work_dir, table, batches[batch_index])

    append_batch(0)
    run()
    for batch_index in (1, 2):
        append_batch(batch_index)
        with crashing(ANY_VERSION, after=batch_index == 1), pytest.raises(
            InjectedFailure
        ):
            run()
    return run()


@pytest.mark.parametrize(
    ("name", "job", "tables"),
    [
        (
            "stream_first_submissions",
            traffic.track_first_submissions,
            ["ticket_stream"],
        ),
        ("stream_arrival_lag", traffic.track_arrival_lag, ["ticket_stream"]),
        (
            "stream_customer_sessions",
            traffic.track_customer_sessions,
            ["ticket_stream"],
        ),
        (
            "stream_record_outcomes",
            traffic.track_record_outcomes,
            ["ticket_stream", "workflow_runs"],
        ),
        ("stream_pass_rates", monitors.track_pass_rates, ["reply_grades"]),
        ("stream_alert_throttle", monitors.throttle_alerts, ["workflow_documents"]),
    ],
)
def test_incremental_result_matches_reference_sql(
    spark, tmp_path, awkward_data, name, job, tables
):
    assert_matches_sql(
        run_incrementally_with_failures(
            job, spark, tmp_path, awkward_data, tables
        ).read(),
        name,
        awkward_data,
    )


def test_resends_are_counted_without_reading_descriptions_from_other_batches(
    spark, tmp_path
):
    source = get_table_stream_source(tmp_path, "ticket_stream")
    run = partial(
        traffic.track_first_submissions,
        spark,
        source,
        tmp_path / "result",
        tmp_path / "state",
    )

    def submit_and_run(sequence_no: int, description: str):
        append_table_file(
            tmp_path,
            "ticket_stream",
            [
                make_stream_record(
                    sequence_no, make_envelope("A", description=description)
                )
            ],
        )
        return run()

    submit_and_run(1, "first")
    submit_and_run(2, "changed")
    # Deliberately corrupt the second batch so that reading its description column fails.
    paths = list(tmp_path.glob("result/submissions/*/batch=*1/*.parquet"))
    for path in paths:
        table = pq.ParquetFile(path).read().drop_columns("description")
        pq.write_table(
            table.append_column("description", pa.repeat(0.5, len(table))), path
        )
        path.with_name(f".{path.name}.crc").unlink()
    result_df = submit_and_run(3, "first").read()
    assert paths and collect_sorted_rows(
        result_df, "sequence_no", "description", "resends", "changed_resends"
    ) == [(1, "first", 2, 1)]

    append_table_file(
        tmp_path, "ticket_stream", [make_stream_record(4, "no submission")]
    )
    assert_same_rows(run().read(), result_df)


def test_incremental_product_surges_match_reference_sql(spark, tmp_path, awkward_data):
    job = partial(
        traffic.track_product_surges,
        catalog=read_table(spark, awkward_data, "issue_catalog"),
    )
    surges = run_incrementally_with_failures(
        job, spark, tmp_path, awkward_data, ["ticket_stream"]
    )
    assert_matches_sql(surges.read(), "stream_product_surges", awkward_data)


def test_incremental_run_health_counts_each_run_once(spark, tmp_path, awkward_data):
    reference_sql = """
        SELECT workflow, date_trunc('hour', finished_at), count(*), count_if(status = 'FAILED'),
               count_if(status = 'TIMED_OUT'), max(epoch_us(finished_at) - epoch_us(started_at))
        FROM (SELECT DISTINCT * FROM workflow_runs) WHERE finished_at IS NOT NULL GROUP BY ALL
    """
    health = run_incrementally_with_failures(
        monitors.watch_run_health, spark, tmp_path, awkward_data, ["workflow_runs"]
    )
    assert_same_rows(health.read(), run_sql(reference_sql, awkward_data))


def test_run_health_approximates_large_counts_and_tolerates_future_timestamps(
    spark, tmp_path
):
    peak_hour_runs = [
        make_workflow_run(i, "SUCCEEDED", make_timestamp(1)) for i in range(20_000)
    ]
    future_runs = [
        make_workflow_run(-days, "FAILED", make_timestamp(days * 24 * 60))
        for days in (3, 365)
    ]
    for runs in (
        peak_hour_runs + future_runs,
        [make_workflow_run(30_000 + i, "FAILED", make_timestamp(2)) for i in range(50)],
    ):
        append_table_file(tmp_path, "workflow_runs", runs)
        source = get_table_stream_source(tmp_path, "workflow_runs")
        health = monitors.watch_run_health(
            spark, source, tmp_path / "health", tmp_path / "state"
        )
    assert collect_sorted_rows(health.read(), "failures", "runs") == [
        (1, 1),
        (1, 1),
        (50, pytest.approx(20_050, rel=0.03)),
    ]


def test_incremental_notifications_reach_outbox_and_subscribers_exactly_once(
    spark, tmp_path, awkward_data
):
    runs = sorted(
        read_rows(awkward_data, "workflow_runs"),
        key=lambda row: (row["reported_at"], row["run_id"]),
    )
    sources = [
        get_table_stream_source(tmp_path, table)
        for table in ("workflow_documents", "workflow_runs")
    ]
    subscriber_lists_df = read_table(spark, awkward_data, "subscriber_lists")
    batch_size = len(runs) // 3 + 1
    run = partial(
        deliver_notifications,
        spark,
        *sources,
        subscriber_lists_df,
        tmp_path / "result",
        tmp_path / "state",
    )
    for batch_index, failure_path in enumerate(
        ["/failing_minutes/", "/outbox/", "/deliveries/"]
    ):
        append_table_file(
            tmp_path,
            "workflow_documents",
            pieces(awkward_data, "workflow_documents")[batch_index],
        )
        append_table_file(
            tmp_path, "workflow_runs", runs[: batch_size * (batch_index + 1)][::-1]
        )
        with crashing(failure_path, after=True), pytest.raises(InjectedFailure):
            run()
        deliveries = run()
    assert_matches_sql(deliveries.read(), "stream_notification_delivery", awkward_data)
    outbox_df = spark.read.parquet(str(tmp_path / "result/outbox"))
    assert_same_rows(
        outbox_df.select("kind", "source_id"),
        deliveries.read().select("kind", "source_id").distinct(),
    )


def test_incremental_alarm_ends_with_one_notification_per_transition_to_alarm(
    spark, tmp_path, awkward_data
):
    alarm = run_incrementally_with_failures(
        monitors.watch_failures, spark, tmp_path, awkward_data, ["workflow_runs"]
    )
    timeline_df = alarm.timeline()
    assert_matches_sql(
        timeline_df.withColumnRenamed("period_start", "minute_start"),
        "failure_alarm_stream",
        awkward_data,
    )
    assert_same_rows(
        alarm.notifications.read(),
        build_alarm_notifications(timeline_df.filter("notify")),
    )


def test_late_report_completes_consecutive_breaching_periods(spark, tmp_path):
    alarm_setting = AlarmSetting(threshold=1, periods=2, period_seconds=300)
    source = get_table_stream_source(tmp_path, "workflow_runs")
    notifications_per_run = []
    for minutes in ([0, 1, 5, 10, 11, 15, 16, 25], [9]):
        append_table_file(
            tmp_path,
            "workflow_runs",
            [
                make_workflow_run(minute, "FAILED", make_timestamp(minute))
                for minute in minutes
            ],
        )
        alarm = monitors.watch_failures(
            spark, source, tmp_path / "alarm", tmp_path / "state", alarm_setting
        )
        notifications_per_run.append(
            collect_sorted_rows(alarm.notifications.read(), "raised_at")
        )
    assert notifications_per_run == [[(make_timestamp(15),)], [(make_timestamp(5),)]]
    states = [
        state
        for _, state in collect_sorted_rows(alarm.timeline(), "period_start", "state")
    ]
    assert states == ["OK", "ALARM", "ALARM", "ALARM", "INSUFFICIENT_DATA", "OK"]


def test_late_record_merges_two_sessions(spark, tmp_path):
    source = get_table_stream_source(tmp_path, "ticket_stream")
    sessions_per_run = []
    for minutes in ([0, 60, 200], [30]):
        records = [
            make_stream_record(
                minute, make_envelope(product=f"P{minute % 60}"), make_timestamp(minute)
            )
            for minute in minutes
        ]
        append_table_file(tmp_path, "ticket_stream", records)
        sessions_df = traffic.track_customer_sessions(
            spark, source, tmp_path / "sessions", tmp_path / "state"
        ).read()
        sessions_per_run.append(collect_sorted_rows(sessions_df.drop("customer")))
    assert sessions_per_run[0] == [
        (make_timestamp(0), make_timestamp(0), 1, 1),
        (make_timestamp(60), make_timestamp(60), 1, 1),
        (make_timestamp(200), make_timestamp(200), 1, 1),
    ]
    assert sessions_per_run[1] == [
        (make_timestamp(0), make_timestamp(60), 3, 2),
        (make_timestamp(200), make_timestamp(200), 1, 1),
    ]


def test_throttle_cooldown_persists_across_batches(spark, tmp_path):
    source = get_table_stream_source(tmp_path, "workflow_documents")
    alerts_per_run = []
    for minutes in ([10, 20, 40], [50, 70], [0]):
        append_table_file(
            tmp_path,
            "workflow_documents",
            [
                document(minute, make_envelope(), "HIGH", make_timestamp(minute))
                for minute in minutes
            ],
        )
        sent_alerts_df = monitors.throttle_alerts(
            spark, source, tmp_path / "sent", tmp_path / "state"
        ).read()
        alerts_per_run.append(
            collect_sorted_rows(sent_alerts_df, "execution_id", "held_back")
        )
    assert alerts_per_run == [
        [(10, 1), (40, 0)],
        [(10, 1), (40, 1), (70, 0)],
        [(0, 2), (40, 1), (70, 0)],
    ]
