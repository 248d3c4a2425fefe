"""Streaming ticket intake: load raw records into the current-state table and archive, and emit HIGH alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from triagekit.inference.calls import TASK_SETTINGS, CallSettings
from triagekit.inference.model import Model, answers_kept_in
from triagekit.inference.tasks import enrich_with_model
from triagekit.operators.alerts import ALERT_LEVELS, build_document_alerts
from triagekit.operators.failures import split_failures
from triagekit.operators.records import to_archive_records, to_current_items
from triagekit.operators.triage import enrich_by_rules, to_documents
from triagekit.schemas import (
    DEAD_LETTER,
    FAILURE,
    INT,
    STREAM_RECORD,
    WORKFLOW_DOCUMENT,
    record,
)
from triagekit.session import run_concurrently
from triagekit.sources.stores import (
    archive_table,
    current_table,
    dead_letter_table,
    outbox_table,
)
from triagekit.sources.streams import StreamSource
from triagekit.sources.tables import AppendTable
from triagekit.streaming.ledger import DeduplicationStore
from triagekit.streaming.runner import run_micro_batches

# Adds ``sentiment_result``, ``reply`` and ``attempts`` to workflow documents, and may set their ``failure``.
Enricher = Callable[[DataFrame], DataFrame]

JOURNAL_ENTRY = record(STREAM_RECORD, WORKFLOW_DOCUMENT, attempts=INT, failure=FAILURE)


class IntakeStores:
    """The intake job's output tables, stored under one location.

    The journal is a write-ahead log of every record's outcome. The other tables are populated from it,
    so they all contain the same model response, even after a restart. Each redrive has its own
    journal and dead-letter table, and shares the remaining tables.
    """

    def __init__(self, spark: SparkSession, location: str, redrives: int = 0):
        self.spark = spark
        self.location = location
        self.redrives = redrives
        attempt_dir = f"{location}/redrive-{redrives}" if redrives else location
        self.journal = DeduplicationStore(
            spark, f"{attempt_dir}/journal", JOURNAL_ENTRY, "sequence_no", "arrived_at"
        )
        self.dead_letters = dead_letter_table(spark, f"{attempt_dir}/dead_letters")
        self.current = current_table(
            spark, f"{location}/current", order_by=["execution_id"]
        )
        self.archive = archive_table(spark, f"{location}/archive")
        self.alerts = outbox_table(spark, f"{location}/alerts")


def process_records(
    records: DataFrame,
    batch: str,
    stores: IntakeStores,
    enrich: Enricher,
    alert_levels: Sequence[str] = ALERT_LEVELS,
) -> None:
    """Process one batch of raw records. Alerts are written only after the current-state and archive writes commit."""

    def decode_and_enrich(new_df: DataFrame) -> DataFrame:
        return enrich(to_documents(new_df)).withColumn(
            "payload", expr("if(failure IS NULL, NULL, payload)")
        )

    with answers_kept_in(f"{stores.location}/answers/{batch}"):
        documents_df, failed_df = split_failures(
            stores.journal.admit(records, batch, decode_and_enrich)
        )
    run_concurrently(
        stores.spark,
        lambda: stores.dead_letters.append(failed_df, batch),
        lambda: stores.current.upsert(to_current_items(documents_df), batch),
        lambda: stores.archive.append(to_archive_records(documents_df), batch),
    )
    stores.alerts.append(build_document_alerts(documents_df, alert_levels), batch)


def run_intake(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    state: str,
    enrich: Enricher,
    every: str | None = None,
    alert_levels: Sequence[str] = ALERT_LEVELS,
) -> IntakeStores:
    """Run intake from ``source`` into the tables under ``store``, checkpointing to ``state``."""
    stores = IntakeStores(spark, store)
    handler = partial(
        process_records, stores=stores, enrich=enrich, alert_levels=alert_levels
    )
    run_micro_batches(source.open(spark, STREAM_RECORD, state), handler, state, every)
    return stores


def run_rule_based_intake(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    state: str,
    catalog: DataFrame,
    every: str | None = None,
) -> IntakeStores:
    """Call :func:`run_intake` with keyword-based sentiment and priority, and replies from the playbooks."""
    return run_intake(
        spark, source, store, state, partial(enrich_by_rules, catalog=catalog), every
    )


def triage_with_model(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    state: str,
    model: Model,
    settings: CallSettings = TASK_SETTINGS["reply"],
    sentiment_model: Model | None = None,
    every: str | None = None,
) -> IntakeStores:
    """Call :func:`run_intake` with a language model generating the reply and assigning the priority."""
    enrich = partial(
        enrich_with_model,
        model=model,
        settings=settings,
        sentiment_model=sentiment_model,
    )
    return run_intake(spark, source, store, state, enrich, every)


def redrive_dead_letters(
    stores: IntakeStores, state: str, enrich: Enricher
) -> IntakeStores:
    """Reprocess each record dead-lettered by a model failure once. Run this only while intake is paused.

    A record keeps its sequence number, so it never overwrites a later submission of the same ticket. Records
    that fail again go to the dead-letter table of the returned stores, which can also be redriven.
    """
    redrive_stores = IntakeStores(stores.spark, stores.location, stores.redrives + 1)
    stores.dead_letters.folder.create()
    failed_df = StreamSource(stores.dead_letters.location).open(
        stores.spark, DEAD_LETTER, state
    )
    retryable_df = failed_df.filter("step != 'decode'").select(*STREAM_RECORD.names)
    run_micro_batches(
        retryable_df,
        partial(process_records, stores=redrive_stores, enrich=enrich),
        state,
    )
    return redrive_stores


def land_raw_records(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    every: str | None = None,
) -> AppendTable:
    """Persist deduplicated raw records, partitioned by arrival date, before they expire from the stream."""
    landing_store = DeduplicationStore(
        spark, target, STREAM_RECORD, "sequence_no", "arrived_at", day="arrival_date"
    )
    run_micro_batches(
        source.open(spark, STREAM_RECORD, state), landing_store.admit, state, every
    )
    return landing_store.table
