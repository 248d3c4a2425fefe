"""Streaming monitors for workflow failures, alert storms and reply quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_union_agg, when
from pyspark.sql.types import BinaryType

from triagekit.functions.sketches import estimate_distinct_count, distinct_sketch
from triagekit.functions.times import (
    HOUR,
    add_seconds,
    to_calendar_date,
    floor_time,
    micros_between,
)
from triagekit.operators.alarms import (
    DEFAULT_ALARM,
    AlarmSetting,
    build_alarm_notifications,
    with_alarm_states,
    build_alarm_timeline,
    count_failures,
)
from triagekit.operators.alerts import (
    COOLDOWN_SECONDS,
    filter_high_priority,
    product_group_key,
    throttle,
)
from triagekit.operators.grade_reports import pass_rates
from triagekit.operators.joins import lookup_join
from triagekit.operators.records import select_document_columns
from triagekit.schemas import (
    DATE,
    DOUBLE,
    LONG,
    NOTIFICATION,
    REPLY_GRADE,
    STRING,
    TIMESTAMP_NTZ,
    WORKFLOW_DOCUMENT,
    WORKFLOW_RUN,
    record,
)
from triagekit.sources.streams import StreamSource
from triagekit.sources.tables import KeyedTable
from triagekit.streaming.ledger import DeduplicationStore, merge_aggregates
from triagekit.streaming.runner import BatchHandler, TimeSpan, run_micro_batches
from triagekit.workspace import materialize

_FINISHED_RUN = record(
    run_id=LONG, workflow=STRING, finished_at=TIMESTAMP_NTZ, status=STRING
)
_ALERT = record(
    execution_id=LONG, product=STRING, ticket_id=STRING, processed_at=TIMESTAMP_NTZ
)
_RUN_COUNT_EXPRESSIONS = {
    "runs": "run_id",
    "failures": "if(status = 'FAILED', run_id, NULL)",
    "timeouts": "if(status = 'TIMED_OUT', run_id, NULL)",
}
_RUN_SKETCHES = record(
    workflow=STRING,
    window_start=TIMESTAMP_NTZ,
    **dict.fromkeys(_RUN_COUNT_EXPRESSIONS, BinaryType()),
    slowest_us=LONG,
)

FAILURE_COUNT = record(workflow=STRING, period_start=TIMESTAMP_NTZ, failures=LONG)
SENT_ALERT = record(_ALERT, held_back=LONG)
DAILY_PASS_RATE = record(
    graded_date=DATE, criterion=STRING, graded=LONG, passed=LONG, percentage_true=DOUBLE
)
RUN_HEALTH = record(
    workflow=STRING,
    window_start=TIMESTAMP_NTZ,
    runs=LONG,
    failures=LONG,
    timeouts=LONG,
    slowest_us=LONG,
)


class FailureAlarmStores:
    """Failure count and notification tables for the failure alarm, stored under one location.

    ``notifications`` has one row per transition to ALARM. If a late report shows that an alarm
    started a period earlier, the notification moves to that period.
    """

    def __init__(
        self, spark: SparkSession, location: str, setting: AlarmSetting = DEFAULT_ALARM
    ):
        self.setting = setting
        self.counts = KeyedTable(
            spark, f"{location}/counts", FAILURE_COUNT, ["workflow", "period_start"]
        )
        self.notifications = KeyedTable(
            spark, f"{location}/notifications", NOTIFICATION, ["alert_id"]
        )

    def timeline(self) -> DataFrame:
        """Return each workflow's alarm state for every period from its first run to its last."""
        return build_alarm_timeline(self.counts.read(), self.setting)

    def record(self, runs: DataFrame, batch: str) -> None:
        """Add new, already deduplicated runs to the failure counts and re-evaluate the affected periods."""
        span = TimeSpan.of(runs, "finished_at")
        if span is None:
            return
        batch_counts_df = count_failures(runs, self.setting.period_seconds)
        merge_aggregates(
            self.counts, batch_counts_df, [F.sum("failures").alias("failures")], batch
        )

        lookback_seconds = self.setting.periods * self.setting.period_seconds
        affected_span = span.widen(
            before=self.setting.period_seconds, after=lookback_seconds
        )
        counts_df = self.counts.read().filter(
            affected_span.widen(before=lookback_seconds).covers("period_start")
        )
        alarms_df = (
            with_alarm_states(counts_df, self.setting)
            .filter(affected_span.covers("period_start"))
            .filter("state = 'ALARM'")
        )
        triggered_df = alarms_df.filter("notify")
        ongoing_df = alarms_df.filter("NOT notify")
        self.notifications.upsert(
            build_alarm_notifications(triggered_df),
            batch,
            remove=build_alarm_notifications(ongoing_df),
        )


def watch_failures(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    setting: AlarmSetting = DEFAULT_ALARM,
    every: str | None = None,
) -> FailureAlarmStores:
    """Count failed runs per workflow and period, including late reports, and notify when a workflow enters ALARM."""
    alarm_stores = FailureAlarmStores(spark, target, setting)
    dedup_store = DeduplicationStore(
        spark, f"{target}/runs", _FINISHED_RUN, "run_id", "finished_at"
    )

    def process_batch(runs: DataFrame, batch: str) -> None:
        alarm_stores.record(
            dedup_store.admit(
                runs.filter("finished_at IS NOT NULL").select(*_FINISHED_RUN.names),
                batch,
            ),
            batch,
        )

    run_micro_batches(
        source.open(spark, WORKFLOW_RUN, state), process_batch, state, every
    )
    return alarm_stores


def watch_run_health(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    window_seconds: int = HOUR,
    every: str | None = None,
) -> KeyedTable:
    """Maintain dashboard metrics per workflow and window: finished runs, failures, timeouts and max duration.

    To keep this monitor cheap, runs are counted with HyperLogLog sketches, which ignore duplicates,
    need no per-run state and are accurate to about 1% for large counts. Each batch's sketches are merged
    into the stored sketches for the same windows, regardless of when the reports arrive.
    """
    key_cols = ["workflow", "window_start"]
    sketch_table = KeyedTable(
        spark, f"{target}/sketches", _RUN_SKETCHES, key_cols, cluster_by="window_start"
    )
    result = KeyedTable(spark, target, RUN_HEALTH, key_cols)

    def process_batch(runs: DataFrame, batch: str) -> None:
        window_start = floor_time("finished_at", window_seconds).alias("window_start")
        grouped_runs = runs.filter("finished_at IS NOT NULL").groupBy(
            "workflow", window_start
        )
        batch_sketches_df = grouped_runs.agg(
            *(
                distinct_sketch(expr(sql_expr)).alias(name)
                for name, sql_expr in _RUN_COUNT_EXPRESSIONS.items()
            ),
            F.max(micros_between("started_at", "finished_at")).alias("slowest_us"),
        )
        merge_exprs = [
            hll_union_agg(name).alias(name) for name in _RUN_COUNT_EXPRESSIONS
        ]
        merge_aggregates(
            sketch_table,
            batch_sketches_df,
            [*merge_exprs, F.max("slowest_us").alias("slowest_us")],
            batch,
        )
        changed_df, _ = sketch_table.read_changes(batch)
        result.upsert(
            changed_df.withColumns(
                {name: estimate_distinct_count(name) for name in _RUN_COUNT_EXPRESSIONS}
            ),
            batch,
        )

    run_micro_batches(
        source.open(spark, WORKFLOW_RUN, state), process_batch, state, every
    )
    return result


def track_pass_rates(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    every: str | None = None,
) -> KeyedTable:
    """Maintain daily pass rates. The state is only one row per day, so late grades are never dropped."""
    result = KeyedTable(spark, target, DAILY_PASS_RATE, ["graded_date", "criterion"])
    rates_df = pass_rates(
        source.open(spark, REPLY_GRADE, state),
        [to_calendar_date("graded_at").alias("graded_date")],
    )
    run_micro_batches(
        rates_df, _make_upsert_handler(result), state, every, output_mode="update"
    )
    return result


def throttle_alerts(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    quiet_seconds: int = COOLDOWN_SECONDS,
    every: str | None = None,
) -> KeyedTable:
    """Maintain the table of sent HIGH alerts, allowing at most one per product in any cooldown period.

    A late alert can change every later throttling decision for its product, so each batch recomputes
    from the sent alert whose cooldown covers the product's earliest new alert.
    """
    dedup_store = DeduplicationStore(
        spark, f"{target}/alerts", _ALERT, "execution_id", "processed_at"
    )
    result = KeyedTable(
        spark,
        target,
        SENT_ALERT,
        ["processed_at", "execution_id"],
        cluster_by="processed_at",
    )

    def process_batch(documents_df: DataFrame, batch: str) -> None:
        high_priority_df = filter_high_priority(
            select_document_columns(documents_df, *_ALERT.names, "priority")
        )
        alerts_df = dedup_store.admit(high_priority_df.drop("priority"), batch)
        stale_df = None
        if result.exists() and (span := TimeSpan.of(alerts_df, "processed_at")):
            recompute_span = TimeSpan(span.first, datetime.max).widen(
                before=quiet_seconds
            )
            sent_df = result.read().filter(recompute_span.covers("processed_at"))
            start_times_df = _get_recompute_start_times(
                alerts_df, sent_df, quiet_seconds
            )
            alerts_df = _filter_alerts_to_recompute(
                dedup_store.read(recompute_span), start_times_df
            )
            stale_df = _filter_alerts_to_recompute(sent_df, start_times_df)
        result.upsert(throttle(alerts_df, quiet_seconds), batch, remove=stale_df)

    run_micro_batches(
        source.open(spark, WORKFLOW_DOCUMENT, state), process_batch, state, every
    )
    return result


def _get_recompute_start_times(
    new_alerts_df: DataFrame, sent_df: DataFrame, quiet_seconds: int
) -> DataFrame:
    """Return the time from which to recompute throttling for each product with new alerts."""
    earliest_new_df = new_alerts_df.groupBy(product_group_key()).agg(
        F.min("processed_at").alias("new_at")
    )
    in_cooldown = (col("sent_at") <= col("new_at")) & (
        col("new_at") < add_seconds("sent_at", quiet_seconds)
    )
    start_time = F.min(
        when(in_cooldown, col("sent_at")).otherwise(col("new_at"))
    ).alias("restart")
    joined_df = earliest_new_df.join(
        sent_df.select(product_group_key(), col("processed_at").alias("sent_at")),
        "group",
        "left",
    )
    return materialize(joined_df.groupBy("group").agg(start_time), "restarts")


def _filter_alerts_to_recompute(
    alerts_df: DataFrame, start_times_df: DataFrame
) -> DataFrame:
    return lookup_join(
        alerts_df.select("*", product_group_key()), start_times_df, ["group"], "inner"
    ).filter("processed_at >= restart")


def _make_upsert_handler(table: KeyedTable) -> BatchHandler:
    """Return a batch handler that upserts the updates from a stateful aggregation into ``table``.

    Spark commits the aggregation state only if the batch is fully consumed, so a replayed batch is
    written to the noop sink when its rows are already in the table.
    """

    def process_batch(updates_df: DataFrame, batch: str) -> None:
        if table.has_batch(batch):
            updates_df.write.save(format="noop", mode="append")
        table.upsert(updates_df, batch)

    return process_batch
