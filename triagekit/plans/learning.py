"""Queries that train models on earlier warehouse tickets and apply them to a later holdout set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from triagekit.functions.times import to_calendar_date
from triagekit.learning import labels
from triagekit.learning.features import PRIORITY_INPUTS, REPLY_INPUTS
from triagekit.learning.forecast import forecast_volume
from triagekit.learning.themes import discover_themes
from triagekit.operators.catalog import nullify_unknown_issue_types
from triagekit.operators.grade_reports import get_latest_grades
from triagekit.operators.rows import get_latest_tickets, repartition_small_input
from triagekit.schemas import CRITERIA, PRIORITIES, SCORE_COLUMNS, SENTIMENTS
from triagekit.sources.datasets import read_table
from triagekit.workspace import materialize, generate_scratch_path

# Tickets submitted on or after this date are held out from training.
HOLDOUT_START = date(2025, 2, 17)


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the hosted service's sentiment labels and score the holdout tickets with the saved model."""
    tickets = _read_latest_tickets(spark, data_dir, "description", "sentiment")
    valid_tickets = tickets.filter(
        col("description").isNotNull() & col("sentiment").isin(*SENTIMENTS)
    )
    train_df, test_df = _train_test_split(valid_tickets, _is_before_holdout())
    model_path = generate_scratch_path(spark, "sentiment-model")
    labels.train_sentiment(train_df, model_path)
    predictions = labels.predict_sentiment(test_df, model_path)
    return predictions.selectExpr(
        "ticket_id", "sentiment AS actual", "predicted", *SCORE_COLUMNS.values()
    )


def learn_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the LLM's priority labels and score the holdout tickets with the saved model."""
    tickets = _read_latest_tickets(spark, data_dir, *PRIORITY_INPUTS, "priority")
    train_df, test_df = _train_test_split(
        tickets.filter(col("priority").isin(*PRIORITIES)), _is_before_holdout()
    )
    model_path = generate_scratch_path(spark, "priority-model")
    labels.train_priority(train_df, model_path)
    predictions = labels.predict_priority(test_df, model_path)
    return predictions.selectExpr(
        "ticket_id", "priority AS actual", "predicted", "high_probability"
    )


def learn_issue_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the catalog's issue types, then classify holdout tickets and any with a missing or unknown type."""
    tickets = _read_latest_tickets(spark, data_dir, "description", "issue_type").filter(
        "description IS NOT NULL"
    )
    cleaned_tickets = nullify_unknown_issue_types(
        tickets, read_table(spark, data_dir, "issue_catalog")
    )
    train_df, inference_df = _train_test_split(
        cleaned_tickets, _is_before_holdout() & col("issue_type").isNotNull()
    )
    model_path = generate_scratch_path(spark, "routing-model")
    labels.train_routing(train_df, model_path)
    predictions = labels.predict_routing(inference_df, model_path)
    return predictions.selectExpr(
        "ticket_id", "issue_type AS actual", "predicted", "confidence"
    )


def learn_reply_grader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the model grader's four verdicts and grade every holdout reply with the saved models."""
    grades = get_latest_grades(read_table(spark, data_dir, "reply_grades"))
    train_df, test_df = _train_test_split(
        _read_latest_tickets(spark, data_dir, *REPLY_INPUTS).join(
            grades, "ticket_id", "left"
        ),
        _is_before_holdout(),
    )
    model_path = generate_scratch_path(spark, "grader-model")
    labels.train_grader(train_df.dropna(how="all", subset=list(CRITERIA)), model_path)
    actual = coalesce(
        *(when(col("criterion") == name, col(name)) for name in CRITERIA)
    ).alias("actual")
    predictions = labels.predict_grades(test_df, model_path)
    return predictions.select(
        "ticket_id", "criterion", actual, "predicted", "pass_probability"
    )


def discover_ticket_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickets into 40 themes by their text to find issues missing from the catalog."""
    tickets = _read_latest_tickets(
        spark, data_dir, "issue_type", "subject", "description"
    ).drop("processed_at", "submitted_at")
    tickets_with_text = tickets.dropna(how="all", subset=["subject", "description"])
    return discover_themes(
        repartition_small_input(materialize(tickets_with_text, "worded-tickets"))
    )


def forecast_ticket_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume per priority for the first two weeks of the holdout period."""
    return forecast_volume(
        _read_latest_tickets(spark, data_dir, "priority"), HOLDOUT_START
    )


def _read_latest_tickets(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_latest_tickets(
        read_table(spark, data_dir, "processed_tickets"), "submitted_at", *columns
    )


def _is_before_holdout() -> Column:
    return to_calendar_date("submitted_at") < lit(HOLDOUT_START)


def _train_test_split(
    tickets: DataFrame, train_condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Split tickets into training and test sets, materializing the input so it is computed only once."""
    materialized = materialize(
        tickets.withColumn("for_training", train_condition), "examples"
    )
    return repartition_small_input(
        materialized.filter("for_training")
    ), repartition_small_input(materialized.filter("NOT for_training"))
