"""Incrementally maintained views of the ticket stream.

Each job updates a keyed result table at ``target`` after every batch, stores the processed records
alongside it for deduplication, and checkpoints the stream under ``state``. Batch boundaries, arrival
order and restarts do not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract
from pyspark.sql.types import BinaryType

from triagekit.functions.text import normalize_key
from triagekit.functions.times import time_literal
from triagekit.operators import traffic
from triagekit.operators.customers import (
    SESSION_KEY,
    SESSION_GAP_SECONDS,
    merge_sessions,
    aggregate_sessions,
)
from triagekit.operators.joins import lookup_join
from triagekit.operators.workflows import PICKUP_TIMEOUT_SECONDS, match_outcomes
from triagekit.schemas import (
    INT,
    LONG,
    STREAM_RECORD,
    STRING,
    TIMESTAMP_NTZ,
    WORKFLOW_RUN,
    record,
)
from triagekit.sources.streams import StreamSource
from triagekit.sources.tables import AppendTable, KeyedTable
from triagekit.streaming.ledger import (
    DeduplicationStore,
    SubmissionDeduplicationStore,
    merge_aggregates,
    cache_decoded_submissions,
)
from triagekit.streaming.runner import TimeSpan, run_micro_batches
from triagekit.workspace import materialize

_SUBMISSION = record(
    ticket_id=STRING,
    sequence_no=LONG,
    arrived_at=TIMESTAMP_NTZ,
    subject=STRING,
    description=STRING,
)
_SESSION_BOUNDS = record(
    customer=STRING, first_arrived_at=TIMESTAMP_NTZ, last_arrived_at=TIMESTAMP_NTZ
)
_PARTIAL_SESSION = record(_SESSION_BOUNDS, product=STRING, records=LONG)

FIRST_SUBMISSION = record(_SUBMISSION, resends=LONG, changed_resends=LONG)
HOURLY_LAG = record(
    hour_start=TIMESTAMP_NTZ,
    records=LONG,
    **dict.fromkeys(traffic.LAG_CLASSES, LONG),
    max_lag_us=LONG,
)
SURGE = record(
    product=STRING,
    window_start=TIMESTAMP_NTZ,
    category=STRING,
    records=LONG,
    tickets=LONG,
)
CUSTOMER_SESSION = record(_SESSION_BOUNDS, records=LONG, products=LONG)
RECORD_OUTCOME = record(
    sequence_no=LONG, run_id=LONG, ticket_id=STRING, status=STRING, elapsed_us=LONG
)

_NUM_BUCKETS = 1024


def track_first_submissions(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    every: str | None = None,
) -> KeyedTable:
    """Keep each ticket's first submission and count its resends, however late they arrive.

    Records are partitioned by a hash of the date in their ticket ID, so a ticket's records share one
    partition and a batch reads only its own tickets' partitions. Counting uses only IDs and digests.
    Text columns are read only from the batches that contain those tickets' first records.
    """
    submissions_table = AppendTable(
        spark,
        f"{target}/submissions",
        record(_SUBMISSION, wording=BinaryType(), shelf=INT),
        "shelf",
    )
    result = KeyedTable(spark, target, FIRST_SUBMISSION, ["ticket_id"])

    def process_batch(records: DataFrame, batch: str) -> None:
        with cache_decoded_submissions(
            records, ["ticket_id", "subject", "description"]
        ) as submissions_df:
            bucketed_df = submissions_df.withColumn(
                "shelf", _ticket_date_bucket("ticket_id")
            )
            new_records_df = submissions_table.append_new(
                bucketed_df, "sequence_no", batch, complete=traffic.with_wording
            )
        stored_df = submissions_table.read(
            submissions_table.partitions(batch), with_batch=True
        )
        affected_df = lookup_join(
            stored_df,
            new_records_df.select("ticket_id").distinct(),
            ["ticket_id"],
            "left_semi",
        )
        first_records_df = materialize(
            traffic.deduplicate_submissions(affected_df, "batch"), "first-records"
        )
        source_batches = [
            row.batch for row in first_records_df.select("batch").distinct().collect()
        ]
        texts_df = stored_df.filter(col("batch").isin(source_batches)).drop(
            "ticket_id", "batch"
        )
        result.upsert(texts_df.join(first_records_df, "sequence_no"), batch)

    run_micro_batches(
        source.open(spark, STREAM_RECORD, state), process_batch, state, every
    )
    return result


def track_arrival_lag(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    every: str | None = None,
) -> KeyedTable:
    """Maintain hourly arrival lag metrics for submissions."""
    dedup_store = SubmissionDeduplicationStore(
        spark, f"{target}/submissions", "submitted_at"
    )
    result = KeyedTable(spark, target, HOURLY_LAG, ["hour_start"])

    def process_batch(records: DataFrame, batch: str) -> None:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("records", *traffic.LAG_CLASSES)
        ]
        lag_df = traffic.compute_arrival_lag(dedup_store.admit_records(records, batch))
        merge_aggregates(
            result, lag_df, [*sum_exprs, F.max("max_lag_us").alias("max_lag_us")], batch
        )

    run_micro_batches(
        source.open(spark, STREAM_RECORD, state), process_batch, state, every
    )
    return result


def track_product_surges(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    catalog: DataFrame,
    every: str | None = None,
) -> KeyedTable:
    """Detect surges per product. Each batch recomputes only the sliding windows that overlap its time span."""
    dedup_store = SubmissionDeduplicationStore(
        spark, f"{target}/submissions", "ticket_id", "product"
    )
    result = KeyedTable(spark, target, SURGE, ["product", "window_start"])
    window_seconds = traffic.SURGE_WINDOW_SECONDS

    def process_batch(records: DataFrame, batch: str) -> None:
        if span := TimeSpan.of(dedup_store.admit_records(records, batch), "arrived_at"):
            surges_df = traffic.detect_product_surges(
                dedup_store.read(span.widen(window_seconds, window_seconds)), catalog
            )
            result.upsert(
                surges_df.filter(
                    span.widen(before=window_seconds).covers("window_start")
                ),
                batch,
            )

    run_micro_batches(
        source.open(spark, STREAM_RECORD, state), process_batch, state, every
    )
    return result


def track_customer_sessions(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> KeyedTable:
    """Sessionize each customer's submissions. A late record can extend a session or merge two.

    The state is one count per session and product, so the per-batch cost does not grow with
    session length.
    """
    dedup_store = SubmissionDeduplicationStore(
        spark, f"{target}/submissions", "email", "product"
    )
    partial_sessions = KeyedTable(
        spark,
        f"{target}/parts",
        _PARTIAL_SESSION,
        [*SESSION_KEY, "product"],
        cluster_by="last_arrived_at",
    )
    result = KeyedTable(
        spark, target, CUSTOMER_SESSION, ["customer", "first_arrived_at"]
    )

    def process_batch(records: DataFrame, batch: str) -> None:
        new_records_df = dedup_store.admit_records(records, batch)
        intervals_df = (
            new_records_df.withColumn("customer", normalize_key("email"))
            .filter("customer IS NOT NULL")
            .selectExpr(
                "customer",
                "arrived_at AS first_arrived_at",
                "arrived_at AS last_arrived_at",
                "product",
                "1L AS records",
            )
        )
        merge_candidates_df = None
        if partial_sessions.exists() and (
            span := TimeSpan.of(new_records_df, "arrived_at")
        ):
            merge_span = span.widen(gap_seconds, gap_seconds)
            merge_candidates_df = (
                partial_sessions.read()
                .filter(col("last_arrived_at") >= time_literal(merge_span.first))
                .filter(col("first_arrived_at") <= time_literal(merge_span.last))
                .join(
                    intervals_df.select("customer").distinct(), "customer", "left_semi"
                )
            )
            intervals_df = intervals_df.unionByName(merge_candidates_df)
        partial_sessions.upsert(
            merge_sessions(intervals_df, gap_seconds), batch, remove=merge_candidates_df
        )
        merged_df, replaced_df = partial_sessions.read_changes(batch)
        result.upsert(aggregate_sessions(merged_df), batch, remove=replaced_df)

    run_micro_batches(
        source.open(spark, STREAM_RECORD, state), process_batch, state, every
    )
    return result


def track_record_outcomes(
    spark: SparkSession,
    records: StreamSource,
    runs: StreamSource,
    target: str,
    state: str,
    within_seconds: int = PICKUP_TIMEOUT_SECONDS,
    every: str | None = None,
) -> KeyedTable:
    """Join submissions to the workflow runs that picked them up.

    An unmatched submission is emitted immediately with a null ``run_id``. That row is retracted when
    a matching run is reported, however late.
    """
    record_store = SubmissionDeduplicationStore(
        spark, f"{target}/submissions", "ticket_id"
    )
    run_store = DeduplicationStore(
        spark, f"{target}/runs", WORKFLOW_RUN, "run_id", "started_at"
    )
    result = KeyedTable(spark, target, RECORD_OUTCOME, ["sequence_no", "run_id"])

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        new_records_df = record_store.admit_records(
            batch_df.filter("run_id IS NULL").select(*STREAM_RECORD.names), batch
        )
        new_runs_df = run_store.admit(
            batch_df.filter("run_id IS NOT NULL").select(*WORKFLOW_RUN.names), batch
        )
        arrival_span = TimeSpan.of(new_records_df, "arrived_at")
        candidate_runs_df = (
            run_store.read(arrival_span.widen(after=within_seconds))
            if arrival_span
            else new_runs_df
        )
        outcomes_df = match_outcomes(
            new_records_df, candidate_runs_df, "left", within_seconds
        )
        retractions_df = None
        if result.exists() and (
            run_start_span := TimeSpan.of(new_runs_df, "started_at")
        ):
            previous_records_df = record_store.read(
                run_start_span.widen(before=within_seconds)
            ).filter(col("batch") != batch)
            late_matches_df = match_outcomes(
                previous_records_df, new_runs_df, "inner", within_seconds
            )
            outcomes_df = outcomes_df.unionByName(late_matches_df)
            retractions_df = late_matches_df.withColumn("run_id", lit(None).cast(LONG))
        result.upsert(outcomes_df, batch, remove=retractions_df)

    record_stream = records.open(spark, STREAM_RECORD, state)
    run_stream = runs.open(spark, WORKFLOW_RUN, state)
    run_micro_batches(
        record_stream.unionByName(run_stream, allowMissingColumns=True),
        process_batch,
        state,
        every,
    )
    return result


def _ticket_date_bucket(ticket_id_col: str) -> Column:
    return pmod(F.hash(regexp_extract(ticket_id_col, r"-\d{8}-", 0)), lit(_NUM_BUCKETS))
