"""Train a toxicity lexicon and its logistic regression coefficients from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, length

from triagekit.llm.batches import iter_text_bytes, make_text_udf, slice_texts_by_bytes
from triagekit.llm.frames import bounded_sample
from triagekit.llm.lexicon import SUFFIX_WILDCARD
from triagekit.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    split_words,
    build_term_matcher,
)
from triagekit.session import set_default_arrow_batch_size
from triagekit.workspace import materialize, scratch

EXAMPLES_PER_CLASS = 30_000
MAX_TERMS = 20_000

# Minimum ratio of a term's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 8
_VOTES_PER_DOCUMENT = 4
_MIN_VOTES = 2
_MAX_TERM_LENGTH = 40
_STEM_LENGTHS = (5, 7)
_REGULARIZATION_STRENGTH = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Extend ``base_model`` by training on ``docs`` and their ``labels`` (``doc_id``, ``toxic``).

    Samples up to ``examples_per_class`` documents from each class by id hash, and learns up to
    ``max_terms`` terms and as many allowlisted words. Null labels are ignored, conflicting labels
    resolve to toxic, and rows are deduplicated. Returns ``base_model`` unchanged if either class
    has no examples.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    with scratch(docs.sparkSession):
        valid_labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
        deduped_labels_df = materialize(
            valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
            "labels",
        )
        label_counts = _class_sizes(deduped_labels_df)
        if len(label_counts) < 2:
            return base_model
        samples = (
            bounded_sample(
                deduped_labels_df.filter(col("toxic") == toxic),
                "doc_id",
                total,
                examples_per_class,
            )
            for toxic, total in label_counts.items()
        )
        sampled_df = docs.select("doc_id", "text").join(
            broadcast(reduce(DataFrame.union, samples)), "doc_id"
        )
        examples_df = materialize(
            sampled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
            "examples",
        )
        sample_sizes = _class_sizes(examples_df)
        if len(sample_sizes) < 2:
            return base_model

        word_counts_df = materialize(
            _count_words_by_class(examples_df, _extract_candidate_terms), "words"
        )
        lift = (col("toxic") / sample_sizes[True]) / (
            (col("clean") + 0.5) / sample_sizes[False]
        )
        word_stats_df = word_counts_df.withColumn("lift", lift)
        terms = _select_terms(examples_df, word_stats_df, max_terms) | dict(
            base_model.terms
        )
        model = replace(
            base_model,
            terms=terms,
            harmless=base_model.harmless
            | _build_allowlist(word_stats_df, terms, max_terms),
        )
        class_weights = {
            toxic: max(1.0, total / examples_per_class)
            for toxic, total in label_counts.items()
        }
        return replace(
            model, curve=_fit_logistic_regression(examples_df, model, class_weights)
        )


def _class_sizes(df: DataFrame) -> dict[bool, int]:
    return dict(df.groupBy("toxic").count().collect())


def _extract_candidate_terms(text: bytes) -> list[str]:
    """Return a text's distinct words and their stems, which pool the counts of rare inflections."""
    words = set(split_words(text))
    return [
        *words,
        *(
            word[:size] + SUFFIX_WILDCARD
            for size in _STEM_LENGTHS
            for word in words
            if len(word) >= size
        ),
    ]


def _count_words_by_class(
    examples_df: DataFrame, extract_words: Callable[[bytes], Iterable[str]]
) -> DataFrame:
    """Count how often ``extract_words`` returns each ``word`` for ``toxic`` and for ``clean`` examples."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_texts_by_bytes(batch["text"], 8 * 2**20)
        ):
            counts_by_class = {True: Counter(), False: Counter()}
            for toxic, text in zip(
                chunk["toxic"].to_pylist(), iter_text_bytes(chunk["text"]), strict=True
            ):
                counts_by_class[toxic].update(extract_words(text))
            for toxic, counts in counts_by_class.items():
                if counts:
                    labels = np.full(len(counts), toxic)
                    yield pa.record_batch(
                        {
                            "word": list(counts),
                            "toxic": labels,
                            "documents": list(counts.values()),
                        }
                    )

    partial_counts_df = examples_df.select("toxic", "text").mapInArrow(
        count_partition, "word string, toxic boolean, documents long"
    )
    totals = expr("sum(if(toxic, documents, 0)) AS toxic"), expr(
        "sum(if(toxic, 0, documents)) AS clean"
    )
    return (
        partial_counts_df.filter(length("word") <= _MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(*totals)
    )


def _select_terms(
    examples_df: DataFrame, word_stats_df: DataFrame, limit: int
) -> dict[str, float]:
    """Select the terms that predict toxicity, weighted by a conservative estimate of their precision.

    Every rare word in a heavily duplicated toxic text looks predictive. Each text therefore votes only
    for its few highest-weighted words, which keeps the rest out of the lexicon. Among a word and its
    stems, the vote goes to the highest weight, with ties broken in favour of the most specific.
    """
    weight = ((col("toxic") - 1) / (col("toxic") + col("clean") + 1)).alias("weight")
    candidates_df = word_stats_df.filter(
        (col("toxic") >= _MIN_VOTES) & (col("lift") >= _MIN_LIFT)
    )
    weights = dict(
        candidates_df.select("word", weight)
        .orderBy(desc("weight"), "word")
        .limit(limit)
        .collect()
    )

    def get_top_terms(text: bytes) -> list[str]:
        matched_terms = weights.keys() & _extract_candidate_terms(text)
        best_by_stem: dict[str, str] = {}
        for term in sorted(
            matched_terms,
            key=lambda term: (
                -weights[term],
                term.endswith(SUFFIX_WILDCARD),
                -len(term),
                term,
            ),
        ):
            best_by_stem.setdefault(term[: min(_STEM_LENGTHS)], term)
        return list(best_by_stem.values())[:_VOTES_PER_DOCUMENT]

    selected_df = _count_words_by_class(
        examples_df.filter("toxic"), get_top_terms
    ).filter(col("toxic") >= _MIN_VOTES)
    return {row.word: weights[row.word] for row in selected_df.collect()}


def _build_allowlist(
    word_stats_df: DataFrame, terms: dict[str, float], limit: int
) -> frozenset[str]:
    """Return the most frequent words in clean documents that falsely match as a misspelled or inflected term."""
    matcher = build_term_matcher(terms)

    def is_fuzzy_match(word: bytes) -> bool:
        return word.decode() not in terms and matcher.match(word.decode()) is not None

    benign_df = word_stats_df.filter(f"clean > 0 AND lift < {_MIN_LIFT / 2}").filter(
        ~col("word").endswith(SUFFIX_WILDCARD)
    )
    false_positives_df = benign_df.filter(
        make_text_udf(is_fuzzy_match, "boolean")("word")
    )
    return frozenset(
        row.word
        for row in false_positives_df.orderBy(desc("clean"), "word")
        .limit(limit)
        .collect()
    )


def _fit_logistic_regression(
    examples_df: DataFrame, model: ToxicityModel, class_weights: dict[bool, float]
) -> tuple[float, float, float]:
    """Fit a logistic regression to examples with hits by Newton's method, L2-regularised towards ``model.curve``."""
    scored_df = score_toxicity(examples_df, model).join(
        examples_df.select("doc_id", "toxic"), "doc_id"
    )
    table = (
        scored_df.select("doc_id", "toxic", "evidence", "n_words")
        .toArrow()
        .sort_by("doc_id")
    )
    table = table.filter(table["evidence"].to_numpy() > 0)
    labels, evidence, n_words = (
        table[name].to_numpy() for name in ("toxic", "evidence", "n_words")
    )
    features = np.column_stack(
        [np.ones(len(labels)), np.log(evidence), np.log(n_words)]
    )
    weights = np.where(labels, class_weights[True], class_weights[False])
    weights /= min(class_weights.values())
    coefficients = np.zeros(3)
    for _ in range(30):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (
            weights * (probs - labels)
        ) + _REGULARIZATION_STRENGTH * (coefficients - model.curve)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _REGULARIZATION_STRENGTH * np.eye(3)
        coefficients -= np.linalg.solve(hessian, gradient)
    return tuple(coefficients.tolist())
