"""Transform raw stream records into enriched workflow documents, in both batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from triagekit.functions.columns import ColumnOrName, as_column
from triagekit.operators.events import decode_records, is_submission, ticket_field
from triagekit.operators.priority import DEFAULT_RULES, PriorityRules, classify_priority
from triagekit.operators.records import attach
from triagekit.operators.replies import draft_replies
from triagekit.operators.sentiment import DEFAULT_LEXICON, Lexicon, score_sentiment

_HTTP_OK = 200


def to_documents(
    records: DataFrame, processed_at: ColumnOrName = "arrived_at"
) -> DataFrame:
    """Create a workflow document for every submission and every malformed record.

    The stream sequence number is used as ``execution_id``. ``processed_at`` defaults to the
    arrival time, which makes reprocessing a record idempotent.
    """
    relevant_records = decode_records(records).filter(
        col("ticket").isNull() | is_submission()
    )
    return relevant_records.withColumns(
        {"execution_id": col("sequence_no"), "processed_at": as_column(processed_at)}
    )


def assess(
    documents: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    rules: PriorityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add rule-based ``sentiment_result``, ``impact``, ``priority`` and ``priority_reasoning`` columns."""
    description = ticket_field("description")
    scored = score_sentiment(documents, description, lexicon)
    return classify_priority(
        scored,
        ticket_field("subject"),
        description,
        "sentiment_result.Sentiment",
        rules,
    )


def attach_reply(
    documents: DataFrame,
    text: ColumnOrName,
    priority: ColumnOrName,
    reasoning: ColumnOrName,
) -> DataFrame:
    """Add the ``reply`` struct to each workflow document."""
    return attach(
        documents,
        "reply",
        statusCode=lit(_HTTP_OK),
        response=as_column(text),
        priority=as_column(priority),
        priority_reasoning=as_column(reasoning),
    )


def reply_from_playbooks(
    assessed: DataFrame, catalog: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` and ``sentiment_result`` with a playbook ``reply`` and ``attempts`` set to 0."""
    drafted = draft_replies(assessed, catalog, "priority")
    with_reply = attach_reply(
        drafted, "response_text", "priority", "priority_reasoning"
    )
    return with_reply.select(
        *passthrough_cols, "sentiment_result", "reply", lit(0).alias("attempts")
    )


def enrich_by_rules(
    documents: DataFrame,
    catalog: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    rules: PriorityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``sentiment_result``, ``reply`` and ``attempts`` without calling a model."""
    return reply_from_playbooks(
        assess(documents, lexicon, rules), catalog, documents.columns
    )
