"""Incremental warehouse load: cast new archive files to the schema, check for nulls and append."""

from __future__ import annotations

import logging
from collections.abc import Callable
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import MapType

from triagekit.functions.times import floor_time, utc_now
from triagekit.operators.audits import (
    LOAD_INTERVAL_SECONDS,
    compute_window_quality,
    with_load_window,
)
from triagekit.operators.joins import lookup_join
from triagekit.operators.quality import drop_incomplete, all_not_null, require_no_nulls
from triagekit.operators.records import cast_to_schema, to_legacy_schema, parse_tickets
from triagekit.operators.rows import cached, repartition_small_input
from triagekit.schemas import (
    ARCHIVE_FILE,
    LONG,
    PROCESSED_TICKET,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from triagekit.session import run_concurrently
from triagekit.sources.archive import FILE_VERSION, ArchiveSource
from triagekit.sources.streams import StreamSource
from triagekit.sources.tables import AppendTable
from triagekit.sources.warehouse import Warehouse
from triagekit.streaming.bookmark import process_new_files
from triagekit.streaming.intake import Enricher, IntakeStores, run_intake
from triagekit.workspace import materialize

logger = logging.getLogger(__name__)

LOAD_REPORT = record(
    window_start=TIMESTAMP_NTZ,
    rows_read=LONG,
    rows_kept=LONG,
    rows_written=LONG,
    null_cells=LONG,
    null_counts=MapType(STRING, LONG),
)
# Target schema that also records the source file version of each row.
TICKET_WITH_LINEAGE = record(FILE_VERSION, PROCESSED_TICKET)


class NullPolicy(Enum):
    """How a load handles nulls. A load batch consists of the files in one two-hour window."""

    STRICT = "strict"
    """Quarantine any batch that contains a null, including its late-arriving files, and load the other batches."""
    FAIL = "fail"
    """Fail on any null before writing. The next run reprocesses the same files."""
    QUARANTINE = "quarantine"
    """Quarantine only the records that contain a null."""
    LEGACY = "legacy"
    """Drop records with no ID or submission time, and load the rest using the legacy 17-column schema."""


class LoadState:
    """Tables stored under a load's bookmark location: per-batch reports and quarantined files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self.reports = AppendTable(spark, f"{location}/reports", LOAD_REPORT)
        self.rejected = AppendTable(spark, f"{location}/rejected", ARCHIVE_FILE)


def load_warehouse(
    spark: SparkSession,
    archive: ArchiveSource,
    target: Warehouse,
    bookmark: str,
    policy: NullPolicy = NullPolicy.STRICT,
    every: str | None = None,
    repair: Callable[[DataFrame], DataFrame] = lambda df: df,
    final: bool = False,
    clock: Callable[[], Column] = utc_now,
) -> LoadState:
    """Load the archive files added or rewritten since the last run with this ``bookmark``.

    The bookmark advances only after all writes succeed. ``repair`` can fix the ``body`` of the files
    before validation. The strict policy validates whole windows, so files in a window that is still
    open according to ``clock`` are deferred to a later run, unless the input is marked ``final``.
    """
    state = LoadState(spark, bookmark)

    def load_batch(files_df: DataFrame, batch: str) -> None:
        _load_files(repair(files_df), batch, target, state, policy)

    def is_ready() -> Column:
        if final or policy is not NullPolicy.STRICT:
            return lit(True)
        return col("modified_at") < floor_time(clock(), LOAD_INTERVAL_SECONDS)

    target.create()
    process_new_files(spark, archive, bookmark, load_batch, every, is_ready)
    return state


def retry_rejected(
    state: LoadState,
    target: Warehouse,
    policy: NullPolicy = NullPolicy.QUARANTINE,
    repair: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LoadState:
    """Retry each quarantined file in ``state`` once, with a more lenient policy or after a repair.

    Files that fail again are quarantined in the returned state, which can also be retried.
    """
    state.rejected.folder.create()
    rejected_source = ArchiveSource(state.rejected.location, "packed", folder="")
    return load_warehouse(
        state.spark,
        rejected_source,
        target,
        f"{state.location}/retry",
        policy,
        repair=repair,
    )


def get_load_history(state: LoadState, target: AppendTable) -> DataFrame:
    """Return the typed ticket and load ``outcome`` for every file version processed so far.

    ``target`` must have the columns of ``TICKET_WITH_LINEAGE``. ``rewritten`` is true if an older version
    of the file was read before. Rewritten files are detected using only the key columns.
    """
    rejected_df = cast_to_schema(parse_tickets(state.rejected.read())).select(
        *TICKET_WITH_LINEAGE.names
    )
    loaded_df = target.read().withColumn("outcome", lit("loaded"))
    history_df = loaded_df.unionByName(
        rejected_df.withColumn("outcome", lit("quarantined"))
    )
    versions_df = (
        target.read()
        .select(*FILE_VERSION.names)
        .union(state.rejected.read().select(*FILE_VERSION.names))
    )
    version_ranges_df = versions_df.groupBy("object_key").agg(
        F.min("modified_at").alias("first"), F.max("modified_at").alias("last")
    )
    rewritten_df = materialize(
        version_ranges_df.filter("first < last").drop("last"), "rewritten-files"
    )
    return with_load_window(
        lookup_join(history_df, rewritten_df, ["object_key"])
    ).selectExpr(
        "object_key AS archive_key",
        "window_start",
        "(modified_at > first) IS TRUE AS rewritten",
        "outcome",
        *PROCESSED_TICKET.names,
    )


def intake_and_load(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    target: Warehouse,
    state: str,
    enrich: Enricher,
) -> tuple[IntakeStores, LoadState]:
    """Run the pipeline end to end once: triage the available stream records, then load the new archive files."""
    stores = run_intake(spark, source, store, f"{state}/intake", enrich)
    stores.archive.folder.create()
    archive = ArchiveSource(stores.archive.location, "lines")
    return stores, load_warehouse(
        spark, archive, target, f"{state}/load", NullPolicy.QUARANTINE
    )


def _load_files(
    files_df: DataFrame,
    batch: str,
    target: Warehouse,
    state: LoadState,
    policy: NullPolicy,
) -> None:
    """Load a batch of files, parsing each body once and reusing the result for the report and both writes."""
    files_df = with_load_window(repartition_small_input(files_df))
    parsed_df = parse_tickets(files_df)
    with cached(
        parsed_df if policy is NullPolicy.QUARANTINE else parsed_df.drop("body")
    ) as tickets_df:
        if policy is NullPolicy.FAIL:
            require_no_nulls(tickets_df)
        state.reports.append(
            _build_load_report(tickets_df, state.reports.read(), policy), batch
        )
        report_df = state.reports.read_batch(batch)
        sum_exprs = (
            coalesce(F.sum(name), lit(0))
            for name in ("rows_read", "rows_written", "null_cells")
        )
        rows_read, rows_written, null_cells = report_df.agg(*sum_exprs).first()

        valid_df, rejected_df = _split_valid_and_rejected(
            files_df, tickets_df, report_df, policy
        )
        write_tasks = []
        if rows_written:
            write_tasks.append(lambda: target.append(valid_df, batch))
        if rows_written < rows_read and rejected_df is not None:
            write_tasks.append(lambda: state.rejected.append(rejected_df, batch))
        run_concurrently(state.spark, *write_tasks)
    logger.info(
        "load %s: %d rows read, %d written, %d null cells",
        batch,
        rows_read,
        rows_written,
        null_cells,
    )


def _build_load_report(
    tickets_df: DataFrame, previous_reports_df: DataFrame, policy: NullPolicy
) -> DataFrame:
    """Count the valid rows in each window and how many of them the policy allows to be written."""
    valid_count_col = "lenient_rows" if policy is NullPolicy.LEGACY else "complete_rows"
    window_stats_df = compute_window_quality(tickets_df).selectExpr(
        "*", "files AS rows_read", f"{valid_count_col} AS rows_kept"
    )
    if policy is not NullPolicy.STRICT:
        return window_stats_df.withColumn("rows_written", col("rows_kept"))
    rejected_windows_df = (
        previous_reports_df.filter("null_cells > 0")
        .selectExpr("window_start", "true AS refused")
        .distinct()
    )
    rows_written = expr("if(null_cells > 0 OR refused, 0, rows_read)")
    return lookup_join(
        window_stats_df, rejected_windows_df, ["window_start"]
    ).withColumn("rows_written", rows_written)


def _split_valid_and_rejected(
    files_df: DataFrame, tickets_df: DataFrame, report_df: DataFrame, policy: NullPolicy
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows to load and the files to quarantine (None under the legacy policy)."""
    if policy is NullPolicy.LEGACY:
        return to_legacy_schema(drop_incomplete(tickets_df)), None
    typed_df = cast_to_schema(tickets_df)
    if policy is NullPolicy.STRICT:
        rejected_windows_df = report_df.filter("rows_written < rows_read").select(
            "window_start"
        )
        rejected_df = lookup_join(
            files_df, rejected_windows_df, ["window_start"], "left_semi"
        )
        return (
            lookup_join(typed_df, rejected_windows_df, ["window_start"], "left_anti"),
            rejected_df,
        )
    is_complete = all_not_null(PROCESSED_TICKET.names)
    return typed_df.filter(is_complete), typed_df.filter(~is_complete)
