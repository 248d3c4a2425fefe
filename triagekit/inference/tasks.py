"""Model-based pipeline steps: sentiment analysis, reply generation, prioritization and grading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from triagekit.inference.calls import TASK_SETTINGS, CallSettings
from triagekit.inference.model import Model, run_inference
from triagekit.inference.prompts import (
    GRADE_PROMPT,
    REPLY_PROMPT,
    SENTIMENT_PROMPT,
    STATEMENT_PROMPT,
    Prompt,
    with_ticket_context,
)
from triagekit.operators.events import ticket_field
from triagekit.operators.failures import with_failure
from triagekit.operators.quality import all_not_null
from triagekit.operators.sentiment import score_sentiment
from triagekit.operators.triage import attach_reply


def enrich_with_model(
    documents: DataFrame,
    model: Model,
    settings: CallSettings = TASK_SETTINGS["reply"],
    prompt: Prompt = REPLY_PROMPT,
    sentiment_model: Model | None = None,
) -> DataFrame:
    """Add ``sentiment_result``, the generated ``reply`` and the number of ``attempts`` made to generate it.

    Sentiment is scored by phrase matching unless ``sentiment_model`` is given. Documents that have
    already failed skip inference, and those without a valid response are marked as failed.
    """
    if sentiment_model is None:
        scored_df = score_sentiment(documents, ticket_field("description"))
    else:
        sentiment_responses = run_inference(
            documents,
            sentiment_model,
            SENTIMENT_PROMPT,
            settings,
            where="failure IS NULL",
        )
        scored_df = with_failure(
            sentiment_responses, "sentiment", _failure_cause()
        ).selectExpr(*documents.columns, "output AS sentiment_result")
    responses = run_inference(
        with_ticket_context(scored_df), model, prompt, settings, where="failure IS NULL"
    )
    enriched_df = attach_reply(
        responses,
        "output.customer_response",
        "output.priority",
        "output.priority_reasoning",
    )
    return with_failure(enriched_df, "reply", _failure_cause()).selectExpr(
        *scored_df.columns, "if(failure IS NULL, reply, NULL) AS reply", "attempts"
    )


def grade_with_model(
    replies: DataFrame,
    model: Model,
    settings: CallSettings = TASK_SETTINGS["grade"],
    prompt: Prompt = GRADE_PROMPT,
) -> DataFrame:
    """Add the grading ``outcome`` and the model's four grades. Grades that are not JSON booleans are null."""
    flagged_df = replies.withColumn(
        "_complete", all_not_null(["subject", "description", "response_text"])
    )
    outcome = (
        when(~col("_complete"), "incomplete")
        .when(col("error_code").isNotNull(), "call_failed")
        .when(col("output").isNull(), "bad_completion")
        .otherwise("graded")
    )
    responses = run_inference(flagged_df, model, prompt, settings, where="_complete")
    return responses.select(*replies.columns, outcome.alias("outcome"), "output.*")


def verify_with_model(
    sentences: DataFrame, model: Model, settings: CallSettings = TASK_SETTINGS["grade"]
) -> DataFrame:
    """Fact-check sentences with a null or unverified ``verdict``, leaving it unchanged if there is no valid response."""
    responses = run_inference(
        sentences,
        model,
        STATEMENT_PROMPT,
        settings,
        where="coalesce(verdict = 'unverified', true)",
    )
    model_verdict = when(
        col("output.technical"),
        when(col("output.sound"), "supported").otherwise("refuted"),
    )
    has_valid_output = expr("output.technical IS NOT NULL AND output.sound IS NOT NULL")
    return responses.withColumn(
        "verdict", when(has_valid_output, model_verdict).otherwise(col("verdict"))
    ).select(*sentences.columns)


def _failure_cause() -> Column:
    return when(col("error_code").isNotNull(), "call_failed").when(
        col("problem").isNotNull(), "bad_completion"
    )
