"""Alarms on failed workflow executions.

Runs are first aggregated to one row per workflow and period. The window functions sort only those
rows, so their input size scales with the time range rather than the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    format_string,
    greatest,
    lead,
    least,
    lit,
    when,
)

from triagekit.functions.times import (
    MINUTE,
    floor_time,
    format_iso_timestamp,
    time_bucket_index,
    time_bucket_start,
)
from triagekit.operators.joins import lookup_join
from triagekit.operators.sequences import SLOT_SECONDS, explode_slots
from triagekit.workspace import materialize

ALARM_SUBJECT = "Workflow Failure Alarm"


@dataclass(frozen=True)
class AlarmSetting:
    """Alarm when each of ``periods`` consecutive periods has more than ``threshold`` failures."""

    threshold: int = 0
    periods: int = 1
    period_seconds: int = MINUTE

    def __post_init__(self):
        if self.threshold < 0 or self.periods < 1 or self.period_seconds < 1:
            raise ValueError(f"not a usable alarm setting: {self}")


DEFAULT_ALARM = AlarmSetting()


def count_failures(runs: DataFrame, period_seconds: int = MINUTE) -> DataFrame:
    """Count distinct failed runs as ``failures`` for each workflow and period in which any run finished."""
    failed_run_id = when(col("status") == "FAILED", col("run_id"))
    return (
        runs.filter("finished_at IS NOT NULL")
        .groupBy(
            "workflow", floor_time("finished_at", period_seconds).alias("period_start")
        )
        .agg(count_distinct(failed_run_id).alias("failures"))
    )


def with_alarm_states(
    counts: DataFrame, setting: AlarmSetting = DEFAULT_ALARM
) -> DataFrame:
    """Add each period's ``state`` (ALARM or OK) and a ``notify`` flag for transitions into ALARM."""
    window = Window.partitionBy("workflow").orderBy("_slot")
    breach_count = count_if(col("failures") > setting.threshold)
    in_alarm = (
        breach_count.over(window.rangeBetween(1 - setting.periods, 0))
        == setting.periods
    )
    was_in_alarm = (
        breach_count.over(window.rangeBetween(-setting.periods, -1)) == setting.periods
    )
    return (
        counts.withColumn(
            "_slot", time_bucket_index("period_start", setting.period_seconds)
        )
        .withColumns(
            {
                "state": when(in_alarm, "ALARM").otherwise("OK"),
                "notify": in_alarm & ~was_in_alarm,
            }
        )
        .drop("_slot")
    )


def build_alarm_timeline(
    counts: DataFrame, setting: AlarmSetting = DEFAULT_ALARM
) -> DataFrame:
    """Apply :func:`with_alarm_states` and fill the gaps between a workflow's runs with INSUFFICIENT_DATA periods."""
    states = with_alarm_states(counts, setting).withColumn(
        "own", time_bucket_index("period_start", setting.period_seconds)
    )
    gap_end = coalesce(
        lead("own").over(Window.partitionBy("workflow").orderBy("own")) - 1, "own"
    )
    has_data = col("slot") == col("own")
    return explode_slots(
        states.withColumn("gap_end", gap_end), "own", "gap_end", "slot"
    ).select(
        "workflow",
        time_bucket_start("slot", setting.period_seconds).alias("period_start"),
        when(has_data, col("failures")).alias("failures"),
        when(has_data, col("state")).otherwise("INSUFFICIENT_DATA").alias("state"),
        (has_data & col("notify")).alias("notify"),
    )


def build_alarm_notifications(
    periods: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one notification per input period, with a deterministic ``alert_id``."""
    return periods.select(
        concat_ws(
            "/", lit("alarm"), "workflow", format_iso_timestamp("period_start")
        ).alias("alert_id"),
        lit("alarm").alias("kind"),
        lit(None).cast("long").alias("execution_id"),
        lit(None).cast("string").alias("ticket_id"),
        "workflow",
        col("period_start").alias("raised_at"),
        lit(ALARM_SUBJECT).alias("subject"),
        format_string("%d failed", "failures").alias("message"),
        *keep,
    )


def backtest_alarms(
    runs: DataFrame,
    thresholds: Sequence[int] = (0, 1, 5),
    periods: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Compute how often each combination of threshold and period count would have alarmed, per workflow.

    A streak of ``n`` breaching minutes is in alarm for ``n - periods + 1`` of them and notifies once,
    so streaks are computed once per threshold and reused for every period count.
    """
    is_failed = col("status") == "FAILED"
    minute_counts = runs.groupBy(
        "workflow",
        when(is_failed, time_bucket_index("finished_at", MINUTE)).alias("minute"),
    ).agg(count_distinct(when(is_failed, col("run_id"))).alias("failures"))
    # Non-breaching minutes collapse into one null streak, so workflows that never alarm stay in the result.
    breach_minutes = minute_counts.withColumn(
        "threshold", explode(lit(list(thresholds)))
    ).withColumn("minute", when(col("failures") > col("threshold"), col("minute")))
    alarm_start = col("first_minute") + col("periods") - 1
    triggers_alarm = alarm_start <= col("last_minute")
    return (
        _find_streaks(breach_minutes, "workflow", "threshold")
        .withColumn("periods", explode(lit(list(periods))))
        .groupBy("workflow", "threshold", "periods")
        .agg(
            F.sum(
                when(triggers_alarm, col("last_minute") - alarm_start + 1).otherwise(0)
            ).alias("alarm_minutes"),
            count_if(triggers_alarm).alias("notifications"),
            time_bucket_start(F.min(when(triggers_alarm, alarm_start)), MINUTE).alias(
                "first_alarm_at"
            ),
        )
    )


def find_failure_episodes(runs: DataFrame) -> DataFrame:
    """Find each workflow's failure episodes: maximal streaks of consecutive minutes with a failure."""
    counts = count_failures(runs.filter("status = 'FAILED'"))
    return _find_streaks(
        counts.withColumn("minute", time_bucket_index("period_start", MINUTE)),
        "workflow",
    ).select(
        "workflow",
        time_bucket_start("first_minute", MINUTE).alias("episode_start"),
        time_bucket_start(col("last_minute") + 1, MINUTE).alias("episode_end"),
        "failures",
    )


def compute_episode_impact(
    runs: DataFrame, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Count the runs and tickets that were in flight during each failure episode.

    The range join is implemented as an equi-join on time buckets, so each run is compared only with
    episodes that share a bucket with it.
    """
    episodes = materialize(find_failure_episodes(runs), "alarm-episodes")
    episode_slots = explode_slots(
        episodes,
        time_bucket_index("episode_start", slot_seconds),
        time_bucket_index("episode_end", slot_seconds),
        "slot",
    )
    # Clamp the start time: buckets before the first episode cannot match, however old started_at is.
    first_episode_start = episodes.select(F.min("episode_start")).scalar()
    clamped_start = least(greatest("started_at", first_episode_start), "finished_at")
    run_slots = explode_slots(
        runs.filter(col("finished_at") >= first_episode_start).withColumn(
            "watched_from", clamped_start
        ),
        time_bucket_index("watched_from", slot_seconds),
        time_bucket_index("finished_at", slot_seconds),
        "slot",
    )
    in_flight = (
        lookup_join(run_slots, episode_slots, ["workflow", "slot"], "inner")
        .filter("started_at < episode_end AND finished_at >= episode_start")
        .select(*episodes.columns, "run_id", "ticket_id")
    )
    return (
        in_flight.unionByName(episodes, allowMissingColumns=True)
        .groupBy(*episodes.columns)
        .agg(
            count_distinct("run_id").alias("runs_in_flight"),
            count_distinct("ticket_id").alias("tickets_in_flight"),
        )
    )


def _find_streaks(minute_counts: DataFrame, *key_cols: str) -> DataFrame:
    """Group consecutive minutes into streaks by ``minute - row_number`` (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy("minute"))
    return (
        minute_counts.withColumn("streak", col("minute") - row_number)
        .groupBy(*key_cols, "streak")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum("failures").alias("failures"),
        )
    )
