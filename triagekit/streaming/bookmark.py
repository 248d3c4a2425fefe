"""Job bookmarks for processing each version of an archive file exactly once.

Spark's file stream source tracks only paths, so it misses overwritten files. A bookmark is instead
a table of the ``object_key`` and ``modified_at`` of the files assigned to each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from triagekit.files import HadoopDirectory
from triagekit.sources.archive import FILE_VERSION, ArchiveSource
from triagekit.sources.tables import AppendTable
from triagekit.streaming.runner import (
    BatchHandler,
    TimeSpan,
    get_job_id,
    run_micro_batches,
)
from triagekit.workspace import materialize, generate_scratch_path, scratch


def process_new_files(
    spark: SparkSession,
    archive: ArchiveSource,
    bookmark_dir: str,
    handler: BatchHandler,
    every: str | None = None,
    is_ready: Callable[[], Column] = lambda: lit(True),
) -> None:
    """Call ``handler`` on the files added or modified since earlier runs with the same ``bookmark_dir``.

    Files that do not yet satisfy ``is_ready`` are deferred to a later run. Each batch is logged before
    processing, so a failed batch is retried with the same files and name. If ``every`` is a trigger
    interval such as ``"2 hours"``, the job runs until it is stopped.
    """
    batch_log = AppendTable(spark, f"{bookmark_dir}/taken", FILE_VERSION)
    commit_log = HadoopDirectory(spark, f"{bookmark_dir}/finished")
    job_id = get_job_id(spark, bookmark_dir)

    def run_batch() -> bool:
        """Process the next batch and return whether it was a retry of an unfinished batch."""
        batch = f"{job_id}-{len(commit_log.names()):09d}"
        is_retry = batch_log.has_batch(batch)
        with scratch(spark):
            ready_df = archive.versions(spark).filter(is_ready())
            batch_log.append(
                ready_df.join(batch_log.read(), FILE_VERSION.names, "left_anti"), batch
            )
            versions_df = batch_log.read_batch(batch)
            if span := TimeSpan.of(versions_df, "modified_at"):
                candidates_df = archive.read(spark).filter(span.covers("modified_at"))
                batch_df = candidates_df.join(
                    versions_df, FILE_VERSION.names, "left_semi"
                )
                handler(
                    (
                        _compact_files(batch_df)
                        if archive.layout == "documents"
                        else batch_df
                    ),
                    batch,
                )
        commit_log.create(batch)
        return is_retry

    def run_pending_batches(*_args) -> None:
        if run_batch():
            run_batch()

    if every:
        run_micro_batches(
            spark.readStream.format("rate").load(),
            run_pending_batches,
            generate_scratch_path(spark, "timer"),
            every,
        )
    else:
        run_pending_batches()


def _compact_files(files_df: DataFrame) -> DataFrame:
    """Compact per-ticket files, which are slow to open and would produce just as many small output files."""
    return materialize(files_df.hint("rebalance"), "packed-files")
