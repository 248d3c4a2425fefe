"""Helpers for running streaming queries in micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from triagekit.files import HadoopDirectory
from triagekit.functions.times import time_literal
from triagekit.workspace import scratch

BatchHandler = Callable[[DataFrame, str], None]


def run_micro_batches(
    stream: DataFrame,
    handler: BatchHandler,
    state: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, batch)`` for each micro-batch, checkpointing the stream under ``state``.

    Without ``every``, process all available data and return. With a trigger interval such as
    ``"2 hours"``, run until stopped. The next run replays a failed batch under the same batch name,
    which is unique across jobs and state directories.
    """
    job_id = get_job_id(stream.sparkSession, state)
    handler_errors = []

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch(stream.sparkSession):
                handler(batch_df, f"{job_id}-{batch_id:09d}")
        except Exception as error:
            handler_errors.append(error)
            raise

    writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{state}/checkpoint").start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark reports the handler's error only as text, so re-raise the original exception for callers.
        if handler_errors:
            raise handler_errors[0] from None
        raise
    finally:
        query.stop()


@dataclass(frozen=True)
class TimeSpan:
    """The inclusive time range covered by a batch, used to prune reads of stored rows."""

    first: datetime
    last: datetime

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> TimeSpan | None:
        """Return the span from the earliest to the latest ``time_col`` value, or None if ``df`` is empty."""
        first, last = df.agg(F.min(time_col), F.max(time_col)).first()
        return None if first is None else cls(first, last)

    def widen(self, before: int = 0, after: int = 0) -> TimeSpan:
        """Return the span extended by ``before`` seconds at the start and ``after`` seconds at the end."""
        first = self.first - min(timedelta(seconds=before), self.first - datetime.min)
        return TimeSpan(
            first, self.last + min(timedelta(seconds=after), datetime.max - self.last)
        )

    def covers(self, time_col: str) -> Column:
        return col(time_col).between(time_literal(self.first), time_literal(self.last))


def get_job_id(spark: SparkSession, state: str) -> str:
    """Get or create a job ID that is stable for the lifetime of the ``state`` directory."""
    job_dir = HadoopDirectory(spark, f"{state}/job")
    if not job_dir.names():
        job_dir.create(f"job{uuid.uuid4().hex[:12]}")
    return job_dir.names()[0]
