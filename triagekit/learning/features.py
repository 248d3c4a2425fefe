"""Feature extraction for tickets. Text, categorical and numeric features are all encoded as terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    width_bucket,
)

from triagekit.functions.columns import ColumnOrName, as_column
from triagekit.operators.grading import (
    grade_relevance,
    grade_tone,
    extract_numbered_steps,
)
from triagekit.operators.priority import classify_priority
from triagekit.schemas import SCORE_COLUMNS

PRIORITY_INPUTS = (
    "subject",
    "description",
    "product",
    "issue_type",
    "sentiment",
    *SCORE_COLUMNS.values(),
)
REPLY_INPUTS = ("response_text", "product", "issue_type")

_REPLY_SIGNAL_COLUMNS = (
    "names_product",
    "names_issue",
    "contextual_relevance",
    "has_exclamation",
    "has_emoji",
    "has_contraction",
    "professional_tone",
)


def tokenize_texts(*texts: ColumnOrName) -> Column:
    """Tokenize into lowercase runs of Unicode letters. Digits are dropped, as numbers and ids carry no signal."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(r"\p{L}+"), 0)


def categorical_terms(**values: ColumnOrName) -> Column:
    """Encode each value as a ``name=value`` term. Null is treated as its own category."""
    terms = (
        concat_ws("=", lit(name), as_column(value).cast("string"))
        for name, value in values.items()
    )
    return array(*terms)


def with_description_terms(tickets: DataFrame) -> DataFrame:
    """Add the tokenized description as ``terms``."""
    return tickets.withColumn("terms", tokenize_texts("description"))


def with_priority_terms(tickets: DataFrame) -> DataFrame:
    """Add ``terms`` for the priority model: text tokens, categories, sentiment and the rule-based classification."""
    classified = classify_priority(
        tickets.select(struct("*").alias("_ticket"), *PRIORITY_INPUTS)
    )
    score_buckets = {
        name: width_bucket(name, lit(0.0), lit(1.0), lit(4))
        for name in SCORE_COLUMNS.values()
    }
    category_terms = categorical_terms(
        product="product",
        issue_type="issue_type",
        sentiment="sentiment",
        rule="priority",
        cell=concat_ws("/", "sentiment", "impact"),
        **score_buckets,
    )
    return classified.select(
        "_ticket.*",
        concat(tokenize_texts("subject", "description"), category_terms).alias("terms"),
    )


def with_reply_terms(tickets: DataFrame) -> DataFrame:
    """Add ``terms`` for the grading models: reply tokens, plus step count, relevance and tone signals."""
    signal_terms = categorical_terms(
        steps=size(extract_numbered_steps("response_text")),
        **{name: name for name in _REPLY_SIGNAL_COLUMNS},
    )
    graded = grade_tone(
        grade_relevance(tickets.select(struct("*").alias("_ticket"), *REPLY_INPUTS))
    )
    return graded.select(
        "_ticket.*",
        concat(tokenize_texts("response_text"), signal_terms).alias("terms"),
    )
