"""Queries that run individual enrichment steps or prepare tickets for model inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from triagekit.inference.completions import parse_completions
from triagekit.inference.hosted import configured_endpoint
from triagekit.inference.prompts import (
    GRADE_PROMPT,
    REPLY_PROMPT,
    TICKET_PROMPT,
    render_prompts,
    with_ticket_context,
)
from triagekit.inference.replay import build_replay_model, get_replay_settings
from triagekit.inference.tasks import enrich_with_model
from triagekit.operators import assignment, replies
from triagekit.operators.escalation import with_deadlines
from triagekit.operators.events import filter_valid_submissions, ticket_field
from triagekit.operators.quality import drop_incomplete
from triagekit.operators.records import parse_export
from triagekit.operators.rows import get_latest_tickets, repartition_small_input
from triagekit.operators.sentiment import score_sentiment
from triagekit.operators.triage import assess, to_documents
from triagekit.schemas import SCORE_COLUMNS, TICKET_DATA, get_leaf_fields
from triagekit.sources.datasets import get_packed_export_source, read_table

_SENTIMENT_COLUMNS = [
    "sentiment_result.Sentiment AS sentiment",
    *(
        f"sentiment_result.SentimentScore.{field} AS {column}"
        for field, column in SCORE_COLUMNS.items()
    ),
]


def sentiment_by_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sentiment label and four scores for each submission from cue phrases in its description."""
    scored = score_sentiment(
        _read_submissions(spark, data_dir), ticket_field("description")
    )
    return scored.selectExpr(
        "sequence_no", "ticket.ticketId AS ticket_id", *_SENTIMENT_COLUMNS
    ).distinct()


def priority_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a rule-based impact class, priority and reason to each submission."""
    assessed = assess(_read_submissions(spark, data_dir))
    return assessed.selectExpr(
        "sequence_no",
        "ticket.ticketId AS ticket_id",
        _SENTIMENT_COLUMNS[0],
        "impact",
        "priority",
        "priority_reasoning",
    ).distinct()


def escalation_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promised contact window and its two deadlines for each ticket, based on priority."""
    tickets = get_latest_tickets(
        read_table(spark, data_dir, "processed_tickets"), "priority", "submitted_at"
    )
    return with_deadlines(tickets.drop("processed_at"))


def draft_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a six-part first reply for each execution from the playbook for its product and issue type."""
    drafted = replies.draft_replies(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "issue_catalog")
    )
    return drafted.select(
        "execution_id", "scenario_id", "step_count", "promised_window", "response_text"
    )


def render_reply_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each execution's reply prompt for batch inference."""
    rendered = render_prompts(
        with_ticket_context(_read_documents(spark, data_dir)), REPLY_PROMPT
    )
    return rendered.select("execution_id", "ticket_context", "system_message", "prompt")


def render_grading_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the grading prompt for each exported line that has a subject, a description and a reply."""
    required_cols = ["subject", "description", "response_text"]
    tickets = drop_incomplete(
        parse_export(
            get_packed_export_source(data_dir).read(spark),
            ["ticket_id", *required_cols],
        ),
        required_cols,
    )
    return render_prompts(tickets, GRADE_PROMPT).select(
        "line_id", "ticket_id", "system_message", "prompt"
    )


def render_ticket_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a prompt for each ticket id that generates a synthetic ticket from a sampled scenario and mood."""
    assignments = assignment.assign_moods(assign_scenarios(spark, data_dir))
    return render_prompts(assignments, TICKET_PROMPT)


def parse_ticket_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse model-generated tickets into flat columns, with the parse status in ``outcome``."""
    successful_calls = read_table(spark, data_dir, "model_calls").filter(
        "task = 'ticket' AND error_code IS NULL"
    )
    return parse_completions(successful_calls, TICKET_DATA).selectExpr(
        "call_id",
        "coalesce(problem, 'parsed') AS outcome",
        *(f"output.{path}" for path in get_leaf_fields(TICKET_DATA)),
    )


def assign_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a catalog scenario to each ticket id using deterministic uniform sampling."""
    return assignment.assign_scenarios(
        _read_ticket_ids(spark, data_dir), read_table(spark, data_dir, "issue_catalog")
    )


def assign_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one of five moods to each ticket id using deterministic weighted sampling."""
    return assignment.assign_moods(_read_ticket_ids(spark, data_dir))


def mint_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a collision-free, date-based id for each submission in the warehouse, alongside its original id."""
    return assignment.generate_ticket_ids(
        read_table(spark, data_dir, "processed_tickets")
    )


def hosted_model_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each submission with sentiment, reply and priority from the session's configured hosted model.

    If no endpoint is configured, no model is called: earlier replies from the hosted model are replayed
    from the call log, and sentiment is scored from cue phrases. ``sentiment_by`` and ``answered_by``
    record the source of each.
    """
    endpoint = configured_endpoint(spark)
    if endpoint:
        reply_model = sentiment_model = endpoint.as_model()
        settings = endpoint.settings("reply")
        sentiment_source = endpoint.model_name
        reply_source = endpoint.model_name
    else:
        reply_model = build_replay_model(
            read_table(spark, data_dir, "model_calls"), "reply", "sequence_no"
        )
        sentiment_model = None
        settings = get_replay_settings("reply")
        sentiment_source = "cue phrases"
        reply_source = "call log"
    records = read_table(spark, data_dir, "ticket_stream").dropDuplicates(
        ["sequence_no"]
    )
    documents = to_documents(records).filter("failure IS NULL").drop("payload")
    enriched = enrich_with_model(
        documents, reply_model, settings, sentiment_model=sentiment_model
    ).selectExpr(
        "sequence_no",
        "ticket.ticketId AS ticket_id",
        *_SENTIMENT_COLUMNS,
        "reply.response AS response_text",
        "reply.priority",
        "reply.priority_reasoning",
        "attempts",
        "failure.step AS failed_step",
        "failure.reason",
    )
    return enriched.withColumns(
        {"sentiment_by": lit(sentiment_source), "answered_by": lit(reply_source)}
    )


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_submissions(
        repartition_small_input(read_table(spark, data_dir, "ticket_stream"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_documents").dropDuplicates(
        ["execution_id"]
    )


def _read_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "processed_tickets").select("ticket_id").distinct()
    )
