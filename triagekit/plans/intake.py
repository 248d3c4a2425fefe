"""Queries that run raw stream records through the intake pipeline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from triagekit.functions.encoding import decode_base64, decode_utf8
from triagekit.inference.replay import build_replay_model, get_replay_settings
from triagekit.jobs.events import backfill_alerts, publish_tickets, split_records
from triagekit.learning.triage import enrich_by_learned_models, train_triage_models
from triagekit.operators.events import decode_records, flatten_events, is_submission
from triagekit.operators.records import select_document_columns, with_flat_scores
from triagekit.operators.rows import repartition_small_input
from triagekit.operators.triage import enrich_by_rules
from triagekit.schemas import PROCESSED_TICKET, SCORE_COLUMNS
from triagekit.sources.datasets import (
    read_table,
    table_location,
    get_table_stream_source,
)
from triagekit.sources.tables import AppendTable
from triagekit.streaming.intake import (
    IntakeStores,
    land_raw_records,
    redrive_dead_letters,
    run_intake,
    run_rule_based_intake,
    triage_with_model,
)
from triagekit.streaming.load import intake_and_load
from triagekit.workspace import generate_scratch_path


def decode_ticket_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, deduplicate and flatten the parseable stream records, flagging submissions."""
    decoded = decode_records(
        repartition_small_input(read_table(spark, data_dir, "ticket_stream"))
    ).filter("ticket IS NOT NULL")
    events = decoded.select("sequence_no", "arrived_at", "ticket").dropDuplicates(
        ["sequence_no"]
    )
    return flatten_events(events.withColumn("is_submission", is_submission()))


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream records that intake cannot process, with the failure reason and the payload for replay."""
    _, dead_letters = split_records(
        read_table(spark, data_dir, "ticket_stream"),
        generate_scratch_path(spark, "records"),
    )
    return dead_letters.select(
        "sequence_no", "partition_key", "arrived_at", "reason", "payload"
    )


def triage_backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for stored submissions that the rules classify as HIGH, matching streaming intake."""
    return backfill_alerts(spark, table_location(data_dir, "ticket_stream"))


def ticket_triage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule-based streaming intake and return the keyed table with archive and alert counts per ticket."""
    scratch_dir = generate_scratch_path(spark, "triage")
    catalog = read_table(spark, data_dir, "issue_catalog")
    stores = run_rule_based_intake(
        spark,
        get_table_stream_source(data_dir, "ticket_stream"),
        f"{scratch_dir}/store",
        f"{scratch_dir}/state",
        catalog,
    )
    record_counts = (
        stores.archive.read()
        .selectExpr("ticket_id", "true AS archived")
        .unionByName(stores.alerts.read().selectExpr("ticket_id", "false AS archived"))
        .groupBy("ticket_id")
        .agg(
            count_if("archived").alias("archived"),
            count_if(~col("archived")).alias("alerts"),
        )
    )
    return with_flat_scores(stores.current.read()).join(
        record_counts, "ticket_id", "left"
    )


def ticket_triage_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming intake with a model that replays the call log, and return each submission's outcome."""
    stores = _replay_triage(spark, data_dir)
    return (
        stores.journal.read()
        .filter("failure.step IS DISTINCT FROM 'decode'")
        .join(
            stores.alerts.read().select("execution_id", "alert_id"),
            "execution_id",
            "left",
        )
        .selectExpr(
            "sequence_no",
            "ticket.ticketId AS ticket_id",
            "attempts",
            "coalesce(failure.reason, 'stored') AS outcome",
            "reply.response AS response_text",
            "reply.priority",
            "reply.priority_reasoning",
            "alert_id IS NOT NULL AS alerted",
        )
    )


def ticket_triage_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming intake with models trained on the warehouse, and join the LLM's priority for comparison."""
    scratch_dir = generate_scratch_path(spark, "learned-triage")
    model_paths = {
        "sentiment_model": f"{scratch_dir}/sentiment",
        "priority_model": f"{scratch_dir}/priority",
    }
    train_triage_models(read_table(spark, data_dir, "processed_tickets"), **model_paths)
    enrich = partial(
        enrich_by_learned_models,
        catalog=read_table(spark, data_dir, "issue_catalog"),
        **model_paths,
    )
    stores = run_intake(
        spark,
        get_table_stream_source(data_dir, "ticket_stream"),
        f"{scratch_dir}/store",
        f"{scratch_dir}/state",
        enrich,
    )
    logged_priorities = ticket_triage_with_model(spark, data_dir).selectExpr(
        "sequence_no", "priority AS logged_priority"
    )
    triage_columns = "sentiment", *SCORE_COLUMNS.values(), "priority", "response_text"
    return (
        stores.archive.read()
        .join(
            stores.alerts.read().select("execution_id", "alert_id"),
            "execution_id",
            "left",
        )
        .selectExpr(
            "execution_id AS sequence_no",
            "ticket_id",
            *triage_columns,
            "alert_id IS NOT NULL AS alerted",
        )
        .join(logged_priorities, "sequence_no", "left")
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive submissions the model failed to answer through rule-based triage and return the results."""
    enrich = partial(
        enrich_by_rules, catalog=read_table(spark, data_dir, "issue_catalog")
    )
    redrive_stores = redrive_dead_letters(
        _replay_triage(spark, data_dir),
        generate_scratch_path(spark, "redrive-state"),
        enrich,
    )
    output_columns = ("execution_id", "ticket_id", "priority", "response_text")
    return select_document_columns(
        redrive_stores.journal.read(), *output_columns
    ).withColumnRenamed("execution_id", "sequence_no")


def stream_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (stream, triage, JSON archive, typed load) and return the warehouse table."""
    scratch_dir = generate_scratch_path(spark, "end-to-end")
    warehouse = AppendTable(spark, f"{scratch_dir}/warehouse", PROCESSED_TICKET)
    enrich = partial(
        enrich_by_rules, catalog=read_table(spark, data_dir, "issue_catalog")
    )
    intake_and_load(
        spark,
        get_table_stream_source(data_dir, "ticket_stream"),
        f"{scratch_dir}/store",
        warehouse,
        f"{scratch_dir}/state",
        enrich,
    )
    return warehouse.read()


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each raw record once and unchanged, even if malformed, in a table partitioned by arrival date."""
    scratch_dir = generate_scratch_path(spark, "landing")
    landing = land_raw_records(
        spark,
        get_table_stream_source(data_dir, "ticket_stream"),
        f"{scratch_dir}/records",
        f"{scratch_dir}/state",
    )
    return landing.read().select(
        "sequence_no", "partition_key", "arrived_at", "arrival_date", "payload"
    )


def publish_ticket_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every warehouse ticket as an event and return the records as a consumer would decode them."""
    records = publish_tickets(
        spark,
        table_location(data_dir, "processed_tickets"),
        generate_scratch_path(spark, "published"),
    )
    event_json = decode_utf8(decode_base64("payload")).alias("event_json")
    return flatten_events(
        decode_records(repartition_small_input(records)).select(
            "partition_key", event_json, "ticket"
        )
    )


def _replay_triage(spark: SparkSession, data_dir: str) -> IntakeStores:
    scratch_dir = generate_scratch_path(spark, "model-triage")
    model = build_replay_model(
        read_table(spark, data_dir, "model_calls"), "reply", "sequence_no"
    )
    source = get_table_stream_source(data_dir, "ticket_stream")
    return triage_with_model(
        spark,
        source,
        f"{scratch_dir}/store",
        f"{scratch_dir}/state",
        model,
        get_replay_settings("reply"),
    )
