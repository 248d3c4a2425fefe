"""Rule-based reply graders. Grades are computed per row and are never null: inconclusive cases are false.

The graders read ``response_text``, ``product`` and ``issue_type``, and add a grade column along with
supporting evidence columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    exists,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)

from triagekit.functions.columns import ColumnOrName, evaluate_once
from triagekit.functions.text import (
    WORD_CHARACTER,
    WORD_END,
    has_phrase,
    has_words,
    lower_or_empty,
    null_to_empty,
    spaced_words,
    tokenize_words,
)
from triagekit.operators.catalog import MIN_STEPS, MAX_STEPS
from triagekit.operators.joins import lookup_join
from triagekit.operators.rows import with_computed
from triagekit.schemas import CRITERIA

SLANG = ("gonna", "wanna", "hey", "awesome", "no worries")
# Contraction suffixes (after the apostrophe), and the stems for which "'s" is not a possessive.
CONTRACTION_ENDINGS = ("t", "re", "ve", "ll", "d", "m")
S_CONTRACTION_STEMS = ("it", "that", "there", "here", "what", "who", "he", "she", "let")
# Keywords that mark a troubleshooting step as specific, regardless of product.
TOOL_WORDS = ("console", "log", "logs", "metric", "metrics", "command", "commands")
MIN_ISSUE_WORD_LENGTH = 4

_TOOL_PATTERN = f" (?:{'|'.join(TOOL_WORDS)}) "
_EMOJI_PATTERN = r"[\x{2600}-\x{27BF}\x{1F300}-\x{1FAFF}]"
# Matching the apostrophe first and using a lookbehind is much faster than trying a match at every word.
_CONTRACTION_PATTERN = (
    rf"'(?:(?<={WORD_CHARACTER}.)(?:{'|'.join(CONTRACTION_ENDINGS)})"
    rf"|(?<=(?<!{WORD_CHARACTER})(?:{'|'.join(S_CONTRACTION_STEMS)}).)s){WORD_END}"
)


def extract_numbered_steps(reply: ColumnOrName) -> Column:
    """Extract the lines of a reply that start with a list number such as ``1. `` or ``1) ``."""
    return regexp_extract_all(
        concat(lit("\n"), null_to_empty(reply)), lit(r"\n([ \t]*\d+[.)] [^\n]*)"), 1
    )


def glossary_phrases(terms: DataFrame) -> DataFrame:
    """Return ``product``, ``unsafe`` and the normalized ``phrase`` for each glossary term that contains words."""
    return terms.select(
        "product", "unsafe", spaced_words("term").alias("phrase")
    ).filter(has_words(col("phrase")))


def with_glossary(replies: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``safe_phrases`` and ``unsafe_phrases``, combining product-specific and general glossary terms."""
    safe_phrases = collect_set(when(~col("unsafe"), col("phrase"))).alias("safe")
    unsafe_phrases = collect_set(when(col("unsafe"), col("phrase"))).alias("unsafe")
    product_phrases = (
        glossary_phrases(terms)
        .groupBy("product")
        .agg(struct(safe_phrases, unsafe_phrases).alias("_own"))
    )
    general_phrases = product_phrases.filter("product IS NULL").select("_own").scalar()
    phrase_exprs = (
        f"array_union(coalesce(_own.{kind}, array()), coalesce(_general.{kind}, array())) AS {kind}_phrases"
        for kind in ("safe", "unsafe")
    )
    return (
        lookup_join(replies, product_phrases, ["product"])
        .withColumn("_general", general_phrases)
        .selectExpr(*replies.columns, *phrase_exprs)
    )


def grade_relevance(replies: DataFrame) -> DataFrame:
    """Grade relevance: the reply must mention the product and at least one keyword from the issue type."""
    return _grade_relevance(_with_words(replies)).drop("_words")


def grade_accuracy(replies: DataFrame, terms: DataFrame) -> DataFrame:
    """Grade accuracy by proxy: the reply must use a safe glossary term for its product and no unsafe terms."""
    return _grade_accuracy(with_glossary(_with_words(replies), terms)).drop(
        "_words", "safe_phrases", "unsafe_phrases"
    )


def grade_tone(replies: DataFrame) -> DataFrame:
    """Grade tone: the reply must contain words and no exclamation marks, emoji, slang or contractions."""
    reply = col("_reply")
    evidence = {
        "has_exclamation": reply.contains("!"),
        "has_emoji": (octet_length(reply) > length(reply))
        & reply.rlike(_EMOJI_PATTERN),
        "has_slang": has_phrase(SLANG, "_reply"),
        "has_contraction": replace(reply, lit("’"), lit("'")).rlike(
            _CONTRACTION_PATTERN
        ),
    }
    is_professional = has_words(reply) & ~expr(" OR ".join(evidence))
    evidence_df = with_computed(
        replies, "_reply", lower_or_empty("response_text")
    ).withColumns(evidence)
    return evidence_df.withColumn("professional_tone", is_professional).drop("_reply")


def grade_guidance(replies: DataFrame, terms: DataFrame) -> DataFrame:
    """Grade guidance: the reply must have two or three numbered steps, each naming a tool or safe glossary term."""
    return _grade_guidance(with_glossary(replies, terms)).drop(
        "safe_phrases", "unsafe_phrases"
    )


def grade_replies(replies: DataFrame, terms: DataFrame) -> DataFrame:
    """Add all four grades, tokenizing each reply and joining the glossary only once."""
    prepared_df = _with_words(with_glossary(replies, terms))
    return grade_tone(
        _grade_guidance(_grade_accuracy(_grade_relevance(prepared_df)))
    ).selectExpr(*replies.columns, *CRITERIA)


def _with_words(replies: DataFrame) -> DataFrame:
    return with_computed(replies, "_words", spaced_words("response_text"))


def _grade_relevance(replies: DataFrame) -> DataFrame:
    reply = col("_words")

    def is_keyword_in_reply(word: Column) -> Column:
        return (length(word) >= MIN_ISSUE_WORD_LENGTH) & reply.contains(
            concat(lit(" "), word, lit(" "))
        )

    evidence = {
        "names_product": evaluate_once(
            spaced_words("product"),
            lambda product: has_words(product) & reply.contains(product),
        ),
        "names_issue": exists(tokenize_words("issue_type"), is_keyword_in_reply),
    }
    return replies.withColumns(evidence).withColumn(
        "contextual_relevance", expr("names_product AND names_issue")
    )


def _grade_accuracy(replies: DataFrame) -> DataFrame:
    def count_matches(phrases_col: str) -> Column:
        return size(
            F.filter(phrases_col, lambda phrase: col("_words").contains(phrase))
        )

    evidence = {
        "safe_terms": count_matches("safe_phrases"),
        "unsafe_terms": count_matches("unsafe_phrases"),
    }
    return replies.withColumns(evidence).withColumn(
        "technical_accuracy", expr("safe_terms > 0 AND unsafe_terms = 0")
    )


def _grade_guidance(replies: DataFrame) -> DataFrame:
    def is_specific(step: Column) -> Column:
        return step.rlike(_TOOL_PATTERN) | exists(
            "safe_phrases", lambda phrase: step.contains(phrase)
        )

    steps = transform(extract_numbered_steps("response_text"), spaced_words)
    has_valid_step_count = col("step_count").between(MIN_STEPS, MAX_STEPS)
    return (
        with_computed(replies, "_steps", steps)
        .withColumns(
            {
                "step_count": size("_steps"),
                "specific_steps": size(F.filter("_steps", is_specific)),
            }
        )
        .withColumn(
            "actionable_guidance",
            has_valid_step_count & (col("specific_steps") == col("step_count")),
        )
        .drop("_steps")
    )
