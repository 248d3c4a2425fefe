"""Fact-check each sentence of a reply against the knowledge base for the ticket's product and issue type.

The knowledge base consists of the glossary and playbooks. It can confirm a step and detect advice that is
unsafe or meant for another product or issue. Verifying any other claim requires a model; see
:func:`triagekit.inference.tasks.verify_with_model`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from triagekit.functions.columns import ColumnOrName
from triagekit.functions.text import has_words, null_to_empty, spaced_words
from triagekit.operators.grading import TOOL_WORDS, glossary_phrases, with_glossary
from triagekit.operators.joins import lookup_join
from triagekit.operators.rows import with_computed

VERDICTS = ("supported", "unverified", "refuted", "misapplied", "unsafe")

_STEP_NUMBER_PATTERN = r"\A[ \t]*\d+[.)] "


def check_statements(
    replies: DataFrame,
    terms: DataFrame,
    catalog: DataFrame,
    key: Sequence[str] = ("ticket_id", "processed_at"),
    verify: Callable[[DataFrame], DataFrame] = lambda sentences: sentences,
) -> DataFrame:
    """Count each reply's technical ``statements``, in total and by verdict, and add ``factually_accurate``.

    The flag is false if any statement is refuted, misapplied or unsafe, or if there are no statements.
    Otherwise it is null if any is unverified, and true only if all are supported. ``verify`` may resolve
    the sentences that :func:`classify_sentences` leaves unresolved. Duplicate rows are counted once.
    """
    verdict_counts = [count_if(col("verdict") == name).alias(name) for name in VERDICTS]
    is_inaccurate = expr("refuted + misapplied + unsafe > 0 OR statements = 0")
    classified_df = verify(classify_sentences(replies, terms, catalog, key))
    totals = classified_df.groupBy(*key).agg(
        count("verdict").alias("statements"), *verdict_counts
    )
    return totals.withColumn(
        "factually_accurate",
        when(is_inaccurate, False).when(col("unverified") == 0, True),
    )


def classify_sentences(
    replies: DataFrame, terms: DataFrame, catalog: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per ``sentence`` of each reply, with the first matching ``verdict``.

    - ``unsafe``: it contains advice that must never be given.
    - ``supported``: it is in the playbook for the ticket's product and issue type.
    - ``misapplied``: it is in another playbook instead, or mentions a term specific to other products.
    - ``unverified``: it is part of a numbered step, or mentions a term or a tool.
    - Null: nothing marks it as technical, as with a greeting.

    Each ``misapplied`` check is skipped if the ticket has no playbook or no terms, respectively, to compare with.
    """

    def contains_any(phrases: ColumnOrName) -> Column:
        return exists(phrases, lambda phrase: col("words").contains(phrase))

    steps = catalog.select(
        "product", "issue_type", explode(array_compact("playbook")).alias("step")
    )
    step_sentences = steps.withColumn(
        "words", explode(transform(_split_sentences("step"), spaced_words))
    )
    step_sentences = step_sentences.filter(has_words(col("words")))
    playbooks = step_sentences.groupBy("product", "issue_type").agg(
        collect_set("words").alias("playbook")
    )
    products_with_terms = terms.select(
        "product", lit(True).alias("has_terms")
    ).distinct()
    enriched_replies = lookup_join(
        with_glossary(replies, terms), playbooks, ["product", "issue_type"]
    )
    sentences = _explode_sentences(
        lookup_join(enriched_replies, products_with_terms, ["product"])
    )
    flagged_df = lookup_join(
        sentences,
        step_sentences.select("words", lit(True).alias("in_a_playbook")).distinct(),
        ["words"],
    )

    tool_phrases = array(*(lit(f" {tool} ") for tool in TOOL_WORDS))
    initial_verdict = (
        when(contains_any("unsafe_phrases"), "unsafe")
        .when(array_contains("playbook", col("words")), "supported")
        .when(col("in_a_playbook") & col("playbook").isNotNull(), "misapplied")
    )
    is_technical = col("numbered") | col("in_a_playbook") | contains_any(tool_phrases)
    assessed_df = with_computed(
        flagged_df,
        "facts",
        struct(initial_verdict.alias("settled"), is_technical.alias("technical")),
    )

    # Use each glossary phrase's first word as the join key, so unresolved sentences are compared only with candidates.
    phrases = glossary_phrases(terms).filter("NOT unsafe").select("phrase").distinct()
    phrase_index = phrases.withColumn("word", substring_index(trim("phrase"), " ", 1))
    unresolved_words = when(
        col("facts.settled").isNull(), array_distinct(split(trim("words"), " "))
    )
    contains_term = col("words").contains(col("phrase"))
    is_other_product_term = (
        contains_term
        & col("has_terms")
        & ~array_contains("safe_phrases", col("phrase"))
    )
    term_verdict = when(bool_or(is_other_product_term), "misapplied").when(
        col("technical") | bool_or(contains_term), "unverified"
    )
    return (
        lookup_join(
            assessed_df.select(
                "*", "facts.*", explode_outer(unresolved_words).alias("word")
            ),
            phrase_index,
            ["word"],
        )
        .groupBy(
            *key,
            "product",
            "issue_type",
            "position",
            "sentence",
            "settled",
            "technical",
        )
        .agg(coalesce("settled", term_verdict).alias("verdict"))
        .drop("settled", "technical")
    )


def _explode_sentences(replies: DataFrame) -> DataFrame:
    """Explode ``response_text`` into one row per sentence. A reply with no sentences yields one row with nulls."""

    def parse_line(line: Column) -> Column:
        is_numbered = line.rlike(_STEP_NUMBER_PATTERN).alias("numbered")
        sentences = _split_sentences(regexp_replace(line, _STEP_NUMBER_PATTERN, ""))
        return transform(
            sentences,
            lambda sentence: struct(trim(sentence).alias("sentence"), is_numbered),
        )

    all_sentences = flatten(
        transform(split(null_to_empty("response_text"), r"[\r\n]+"), parse_line)
    )
    non_empty_sentences = F.filter(all_sentences, lambda part: part["sentence"] != "")
    exploded_df = replies.select(
        "*", posexplode_outer(non_empty_sentences).alias("position", "part")
    ).select("*", "part.*")
    return with_computed(exploded_df, "words", spaced_words("sentence"))


def _split_sentences(line: ColumnOrName) -> Column:
    return split(line, r"(?<=[.!?])\s+")
