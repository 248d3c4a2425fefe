"""Lexicon-based sentiment scoring: a free, deterministic fallback when no model is available."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from triagekit.functions.columns import ColumnOrName
from triagekit.functions.text import count_phrases, lower_or_empty
from triagekit.operators.records import attach
from triagekit.operators.rows import with_computed
from triagekit.schemas import SENTIMENTS


@dataclass(frozen=True)
class Lexicon:
    """Negative and positive cue phrases, keyed by weight."""

    negative: Mapping[int, Sequence[str]]
    positive: Mapping[int, Sequence[str]]


# Phrases typical of angry, disappointed, content and delighted customers.
STRONG_NEGATIVE_CUES = (
    "outrageous",
    "unacceptable",
    "immediately",
    "switching providers",
)
DEFAULT_LEXICON = Lexicon(
    negative={
        3: STRONG_NEGATIVE_CUES,
        2: ("hoped for better", "a bit puzzled", "not quite right"),
    },
    positive={
        2: ("generally pleased", "works well", "small question", "minor"),
        3: ("excellent", "love", "transformed", "amazing", "perfect"),
    },
)


def score_sentiment(
    df: DataFrame, text: ColumnOrName, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Add ``sentiment_result``: a label and four scores that sum to 1.

    Offsetting negative and positive weights count toward MIXED, the remainder counts toward the dominant
    polarity, and NEUTRAL always has weight 1. The label with the highest weight is chosen, with ties
    broken in the order MIXED, NEGATIVE, POSITIVE, NEUTRAL.
    """
    normalized = with_computed(df, "_text", lower_or_empty(text))
    weight_sums = struct(
        _sum_cue_weights(lexicon.negative).alias("negative"),
        _sum_cue_weights(lexicon.positive).alias("positive"),
    )
    negative = col("_sums.negative")
    positive = col("_sums.positive")
    overlap = least(negative, positive)
    weights = {
        "MIXED": 2 * overlap,
        "NEGATIVE": negative - overlap,
        "POSITIVE": positive - overlap,
        "NEUTRAL": lit(1),
    }
    max_weight = greatest(*weights.values())
    total_weight = negative + positive + 1
    return attach(
        with_computed(normalized, "_sums", weight_sums),
        "sentiment_result",
        Sentiment=coalesce(
            *(when(weight == max_weight, label) for label, weight in weights.items())
        ),
        SentimentScore=struct(
            *(
                (weights[label] / total_weight).alias(label.title())
                for label in SENTIMENTS
            )
        ),
    ).drop("_text", "_sums")


def _sum_cue_weights(cues_by_weight: Mapping[int, Sequence[str]]) -> Column:
    return sum(
        (
            weight * count_phrases(cues, "_text")
            for weight, cues in cues_by_weight.items()
        ),
        lit(0),
    )
