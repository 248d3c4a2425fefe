"""Word and phrase matching.

A word is a maximal run of a-z and 0-9 after lowercasing. Phrases match consecutive words, ignoring
case, punctuation and whitespace. In a phrase, ``*`` is a wildcard for any word suffix.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    upper,
    when,
)

from triagekit.functions.columns import ColumnOrName, as_column, evaluate_once

# Java's POSIX classes cover ASCII only.
WORD_CHARACTER = r"\p{Alnum}"
WORD_END = r"(?!\p{Alnum})"
_WORD_SEPARATOR = r"\P{Alnum}+"
_ALPHABET = string.ascii_lowercase + string.digits

_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_or_empty(text: ColumnOrName) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(null_to_empty(text))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def normalize_key(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text for use as a key. Return null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim spaces and uppercase a label."""
    return upper(trim(text))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Return null for other input, such as ``NaN`` or ``0,5``."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def tokenize_words(text: ColumnOrName) -> Column:
    """Split the text into an array of lowercase words. Return an empty array for null."""
    return array_remove(split(lower_or_empty(text), _WORD_SEPARATOR), "")


def spaced_words(text: ColumnOrName) -> Column:
    """Join and pad the text's words with single spaces, so that ``contains`` can match whole phrases."""
    # Matching whole segments between punctuation takes far fewer steps than matching every word.
    segments = regexp_extract_all(
        lower_or_empty(text), lit(f"[{_ALPHABET}](?:[{_ALPHABET} ]*[{_ALPHABET}])?"), 0
    )
    return evaluate_once(
        concat(lit(" "), array_join(segments, " "), lit(" ")),
        lambda padded: when(
            padded.contains("  "), regexp_replace(padded, "  +", " ")
        ).otherwise(padded),
    )


def has_words(text: ColumnOrName) -> Column:
    """Check whether lowercase text contains at least one word."""
    return as_column(text).rlike(WORD_CHARACTER)


def count_phrases(phrases: Iterable[str], *columns: str) -> Column:
    """Count phrase matches, including overlapping ones, in columns normalized with :func:`lower_or_empty`."""
    counts = (
        f"if({prefilter}, regexp_count(text, {pattern}), 0)"
        for prefilter, pattern in _build_phrase_matchers(phrases)
    )
    return expr(
        f"aggregate(array({', '.join(columns)}), 0, (total, text) -> {' + '.join(['total', *counts])})"
    )


def has_phrase(phrases: Iterable[str], *columns: str) -> Column:
    """Check whether any phrase occurs in any of the columns, which must be normalized with :func:`lower_or_empty`."""
    predicates = (
        f"{prefilter} AND text RLIKE {pattern}"
        for prefilter, pattern in _build_phrase_matchers(phrases)
    )
    return expr(
        f"exists(array({', '.join(columns)}), text -> {' OR '.join(predicates) or 'false'})"
    )


def _build_phrase_matchers(phrases: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield two SQL fragments per phrase: a cheap prefilter on ``text`` that rejects most rows, and the exact regex.

    The regex starts with a literal prefix so the engine can skip ahead to candidate matches. Use
    the matchers inside a SQL lambda: inlining a few dozen of them into generated code produces a
    method too large for the JVM to compile.
    """
    for phrase in phrases:
        tokens = re.findall(r"[a-z0-9]+\*?", phrase.lower())
        if not tokens:
            continue
        stems = [token.rstrip("*") for token in tokens]
        suffix_pattern = (
            _WORD_SEPARATOR.join(tokens)
            .removeprefix(stems[0])
            .replace("*", WORD_CHARACTER + "*")
        )
        pattern = (
            f"{stems[0]}(?<!{WORD_CHARACTER}{stems[0]})(?={suffix_pattern}{WORD_END})"
        )
        yield f"contains(text, '{max(stems, key=len)}')", f"r'{pattern}'"
