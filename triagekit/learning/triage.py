"""Ticket intake using the trained MLlib models instead of the hosted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, struct

from triagekit.learning.features import PRIORITY_INPUTS
from triagekit.learning.labels import (
    predict_priority,
    predict_sentiment,
    train_priority,
    train_sentiment,
)
from triagekit.operators.events import ticket_field
from triagekit.operators.records import attach
from triagekit.operators.rows import get_latest_tickets, repartition_small_input
from triagekit.operators.triage import reply_from_playbooks
from triagekit.schemas import PRIORITIES, SCORE_COLUMNS, SENTIMENTS
from triagekit.session import run_concurrently
from triagekit.workspace import materialize


def train_triage_models(
    warehouse: DataFrame, sentiment_model: str, priority_model: str
) -> None:
    """Train and save the sentiment and priority models, using the latest warehouse row per ticket."""
    columns = dict.fromkeys(["description", "sentiment", *PRIORITY_INPUTS, "priority"])
    tickets = repartition_small_input(
        materialize(get_latest_tickets(warehouse, *columns), "tickets")
    )
    sentiment_examples = tickets.filter(
        col("description").isNotNull() & col("sentiment").isin(*SENTIMENTS)
    )
    run_concurrently(
        warehouse.sparkSession,
        lambda: train_sentiment(sentiment_examples, sentiment_model),
        lambda: train_priority(
            tickets.filter(col("priority").isin(*PRIORITIES)), priority_model
        ),
    )


def enrich_by_learned_models(
    documents: DataFrame, catalog: DataFrame, sentiment_model: str, priority_model: str
) -> DataFrame:
    """Enrich intake documents using the sentiment and priority models saved at the given locations."""
    tickets = documents.select(
        "*", *map(ticket_field, ("subject", "description", "product", "issue_type"))
    )
    with_sentiment = predict_sentiment(tickets, sentiment_model).withColumnRenamed(
        "predicted", "sentiment"
    )
    with_priority = predict_priority(with_sentiment, priority_model).withColumnRenamed(
        "predicted", "priority"
    )
    scores = struct(
        *(col(column).alias(field) for field, column in SCORE_COLUMNS.items())
    )
    reasoning = format_string(
        "Past decisions give HIGH a chance of %.0f%%.", col("high_probability") * 100
    )
    enriched = attach(
        with_priority,
        "sentiment_result",
        Sentiment=col("sentiment"),
        SentimentScore=scores,
    )
    return reply_from_playbooks(
        enriched.withColumn("priority_reasoning", reasoning), catalog, documents.columns
    )
