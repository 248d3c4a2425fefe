"""Rule-based priority classification from ticket impact and customer sentiment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, struct, when

from triagekit.functions.columns import ColumnOrName, as_column, translate
from triagekit.functions.text import has_phrase, lower_or_empty
from triagekit.operators.rows import get_latest_tickets, with_computed
from triagekit.operators.sentiment import STRONG_NEGATIVE_CUES
from triagekit.schemas import PRIORITIES

NO_IMPACT = "INFO"


@dataclass(frozen=True)
class PriorityRules:
    """Rules for assigning ticket priority.

    Attributes:
        impact_cues: Phrases that identify each impact class, most severe class first.
        matrix: For each sentiment, the priority of each impact class, followed by that of ``NO_IMPACT``.
        anger_cues: Description phrases that escalate a NEGATIVE ticket to HIGH regardless of impact.
    """

    impact_cues: Mapping[str, Sequence[str]]
    matrix: Mapping[str, Sequence[str]]
    anger_cues: Sequence[str]


DEFAULT_RULES = PriorityRules(
    impact_cues={
        "SEVERE": (
            "security incident",
            "breach",
            "revenue",
            "financial loss",
            "business continuity",
            "cancel* our contract",
        ),
        "PRODUCTION": ("production", "outage", "unavailable", "customer facing"),
        "TECHNICAL": (
            "config*",
            "performance",
            "timeout",
            "timeouts",
            "timing out",
            "error",
            "errors",
            "fail*",
            "workaround",
        ),
    },
    matrix={
        "NEGATIVE": ("HIGH", "HIGH", "MEDIUM", "NORMAL"),
        "MIXED": ("HIGH", "MEDIUM", "MEDIUM", "NORMAL"),
        "NEUTRAL": ("HIGH", "MEDIUM", "MEDIUM", "NORMAL"),
        "POSITIVE": ("MEDIUM", "MEDIUM", "NORMAL", "NORMAL"),
    },
    anger_cues=STRONG_NEGATIVE_CUES,
)


def classify_priority(
    df: DataFrame,
    subject: ColumnOrName = "subject",
    description: ColumnOrName = "description",
    sentiment: ColumnOrName = "sentiment",
    rules: PriorityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``impact``, ``priority`` and ``priority_reasoning``. Priority is null for an unknown sentiment."""
    sentiment = as_column(sentiment)
    texts = struct(
        lower_or_empty(subject).alias("subject"),
        lower_or_empty(description).alias("description"),
    )
    impact_cases = (
        when(has_phrase(cues, "_texts.subject", "_texts.description"), name)
        for name, cues in rules.impact_cues.items()
    )
    signals = struct(
        coalesce(*impact_cases, lit(NO_IMPACT)).alias("impact"),
        (
            (sentiment == "NEGATIVE")
            & has_phrase(rules.anger_cues, "_texts.description")
        ).alias("angry"),
    )
    impact = col("_signals.impact")
    is_angry = col("_signals.angry")
    priority_lookup = {
        f"{sentiment_label}/{impact_label}": priority
        for sentiment_label, priorities in rules.matrix.items()
        for impact_label, priority in zip(
            [*rules.impact_cues, NO_IMPACT], priorities, strict=True
        )
    }
    reasoning = concat_ws(
        " ",
        concat(
            lit("Sentiment is "), sentiment, lit(" and impact is "), impact, lit(".")
        ),
        when(is_angry, "The customer uses strong language."),
    )
    priority = when(is_angry, "HIGH").otherwise(
        translate(concat(sentiment, lit("/"), impact), priority_lookup)
    )
    return (
        with_computed(with_computed(df, "_texts", texts), "_signals", signals)
        .withColumns(
            {"impact": impact, "priority": priority, "priority_reasoning": reasoning}
        )
        .drop("_texts", "_signals")
    )


def find_rule_disagreements(
    tickets: DataFrame, rules: PriorityRules = DEFAULT_RULES
) -> DataFrame:
    """Return warehouse tickets whose stored priority is ``under`` or ``over`` the rule-based priority."""
    classified_df = classify_priority(
        tickets.withColumnRenamed("priority", "model_priority"), rules=rules
    )
    priority_ranks = {name: rank for rank, name in enumerate(PRIORITIES)}
    rank_diff = translate("model_priority", priority_ranks) - translate(
        "rule_priority", priority_ranks
    )
    return (
        get_latest_tickets(
            classified_df,
            "sentiment",
            "impact",
            "model_priority",
            col("priority").alias("rule_priority"),
        )
        .filter(rank_diff != 0)
        .withColumn("direction", when(rank_diff > 0, "under").otherwise("over"))
        .drop("processed_at")
    )
