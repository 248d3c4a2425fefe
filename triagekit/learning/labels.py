"""Classifiers trained on labels from the hosted models: sentiment, priority, issue type and grades.

Each ``train_*`` function saves a model, and the matching ``predict_*`` function loads and applies it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    create_map,
    explode,
    lit,
    map_values,
    when,
)

from triagekit.learning.classifier import TermClassifier, with_features
from triagekit.learning.features import (
    with_description_terms,
    with_priority_terms,
    with_reply_terms,
)
from triagekit.operators.grade_reports import criterion_counts
from triagekit.operators.rows import cached
from triagekit.schemas import CRITERIA, PRIORITIES, SCORE_COLUMNS, SENTIMENTS
from triagekit.session import run_concurrently

# Fallback label for a routing model trained with no labelled tickets.
UNROUTED = "Unrouted"


def train_sentiment(tickets: DataFrame, location: str) -> None:
    """Train a model that predicts ``sentiment`` from ``description``."""
    _train_softmax(with_description_terms(tickets), "sentiment", SENTIMENTS, location)


def predict_sentiment(tickets: DataFrame, location: str) -> DataFrame:
    """Add the ``predicted`` sentiment and the four sentiment scores."""
    scored = TermClassifier.load(location).predict(with_description_terms(tickets))
    scores = {
        column: col("chances")[name.upper()] for name, column in SCORE_COLUMNS.items()
    }
    return scored.withColumns(scores).drop("chances")


def train_priority(tickets: DataFrame, location: str) -> None:
    """Train a model that predicts ``priority`` from features available before the reply is written."""
    _train_softmax(with_priority_terms(tickets), "priority", PRIORITIES, location)


def predict_priority(tickets: DataFrame, location: str) -> DataFrame:
    """Add the ``predicted`` priority and ``high_probability``."""
    scored = TermClassifier.load(location).predict(with_priority_terms(tickets))
    return scored.withColumn("high_probability", col("chances")["HIGH"]).drop("chances")


def train_routing(tickets: DataFrame, location: str, max_types: int = 1000) -> None:
    """Train a model that predicts ``issue_type`` from ``description``.

    Naive Bayes trains in a single pass, which suits this many classes better than an iterative solver.
    The model stores weights for every type, so more than ``max_types`` types raises ValueError.
    """
    labelled = tickets.filter("issue_type IS NOT NULL")
    issue_types = sorted(
        row.issue_type
        for row in labelled.select("issue_type").distinct().take(max_types + 1)
    )
    if len(issue_types) > max_types:
        raise ValueError(
            f"more than {max_types} issue types; keep only those of the catalog"
        )
    examples = with_features(with_description_terms(labelled))
    TermClassifier.fit(
        examples, "issue_type", issue_types or [UNROUTED], NaiveBayes(smoothing=0.05)
    ).save(location)


def predict_routing(tickets: DataFrame, location: str) -> DataFrame:
    """Add the ``predicted`` issue type and the model's ``confidence`` in it."""
    scored = TermClassifier.load(location).predict(with_description_terms(tickets))
    return scored.withColumn("confidence", array_max(map_values("chances"))).drop(
        "chances"
    )


def train_grader(graded: DataFrame, location: str) -> None:
    """Train one reply classifier per grading criterion. Failures are rare, so class weights are balanced."""

    def train_criterion(
        examples: DataFrame, criterion: str, pass_count: int, failure_count: int
    ) -> None:
        weight = when(col(criterion), 1.0).otherwise(
            (pass_count + 1) / (failure_count + 1)
        )
        estimator = LogisticRegression(
            maxIter=15, regParam=0.003, standardization=False
        )
        model = TermClassifier.fit(
            examples.withColumn("weight", weight),
            criterion,
            ["false", "true"],
            estimator,
        )
        model.save(f"{location}/{criterion}")

    with cached(
        with_features(with_reply_terms(graded).select("terms", *CRITERIA))
    ) as examples:
        counts = (
            criterion_counts(examples)
            .filter(col("criterion").isin(*CRITERIA))
            .collect()
        )
        run_concurrently(
            graded.sparkSession,
            *(partial(train_criterion, examples, *row) for row in counts),
        )


def predict_grades(replies: DataFrame, location: str) -> DataFrame:
    """Return one row per reply and ``criterion``, with the ``predicted`` pass flag and ``pass_probability``."""
    loaders = (
        partial(TermClassifier.load, f"{location}/{criterion}")
        for criterion in CRITERIA
    )
    models = run_concurrently(replies.sparkSession, *loaders)
    scored = with_features(with_reply_terms(replies), models[0].dimensions)
    for criterion, model in zip(CRITERIA, models, strict=True):
        scored = model.predict(scored).withColumn(
            f"_{criterion}", col("chances")["true"]
        )
        scored = scored.drop("predicted", "chances")
    probabilities = create_map(
        *(item for criterion in CRITERIA for item in (lit(criterion), f"_{criterion}"))
    )
    predictions = scored.select(
        *replies.columns, explode(probabilities).alias("criterion", "pass_probability")
    )
    return predictions.withColumn("predicted", col("pass_probability") > 0.5)


def _train_softmax(
    tickets: DataFrame, label_col: str, labels: Sequence[str], location: str
) -> None:
    estimator = LogisticRegression(family="multinomial", maxIter=12, regParam=0.05)
    with cached(with_features(tickets.select("terms", label_col))) as examples:
        TermClassifier.fit(examples, label_col, labels, estimator).save(location)
