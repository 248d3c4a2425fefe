"""Spark session helpers with defaults tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Enlarge the codegen cache so later micro-batches and passes can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression slows down building every micro-batch's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("triagekit").config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already sets a size.

    Each batch is copied several times outside the JVM heap, so with Spark's default each task that
    reads text columns uses hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all, then return their results or raise if any failed."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
