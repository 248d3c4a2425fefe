"""A model that replays the call log to reproduce past traffic exactly, with no inference cost."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, to_json

from triagekit.inference.calls import (
    NOT_SENT,
    TASK_SETTINGS,
    CallSettings,
    ModelError,
    Request,
)
from triagekit.inference.model import Model
from triagekit.operators.rows import top_n_per_key


def get_replay_settings(task: str) -> CallSettings:
    """Return the task's default settings with no retry delay and large chunks, since replayed calls are free."""
    defaults = TASK_SETTINGS[task]
    return replace(
        defaults,
        retry=replace(defaults.retry, first_wait_seconds=0),
        chunk_rows=10_000_000,
    )


def build_replay_model(calls: DataFrame, task: str, join_key: str) -> Model:
    """Build a model that replays each row's logged ``task`` calls in order, one per attempt, matched on ``join_key``."""
    task_calls = calls.filter((col("task") == task) & col(join_key).isNotNull())
    attempts_json = to_json(
        sort_array(collect_list(struct("attempt", "error_code", "completion")))
    )

    def attach_call_history(df: DataFrame, settings: CallSettings) -> DataFrame:
        replayable_calls = top_n_per_key(
            task_calls, [join_key], ["call_id"], 1 + settings.retry.retries, "attempt"
        )
        return df.join(
            replayable_calls.groupBy(join_key).agg(attempts_json.alias("context")),
            join_key,
            "left",
        )

    return Model(connect=lambda: _replay_completion, attach=attach_call_history)


def _replay_completion(request: Request) -> str | None:
    recorded_calls = json.loads(request.context or "[]")
    if request.attempt >= len(recorded_calls):
        raise ModelError(NOT_SENT)
    call = recorded_calls[request.attempt]
    if call.get("error_code") is not None:
        raise ModelError(call["error_code"])
    return call.get("completion")
