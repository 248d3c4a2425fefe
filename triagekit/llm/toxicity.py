"""Lexicon-based toxicity scoring, with fuzzy matching for misspellings and context-dependent weights."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.batches import cache_per_worker, make_text_udf
from triagekit.llm.lexicon import TermMatcher, max_edit_distance

DEFAULT_TOXICITY_THRESHOLD = 0.3
# Common English insults that seed the lexicon before training.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
)
# Words that signal reported speech or discussion of a term, in English, German, French and Spanish.
REPORTING_CUES = frozenset(
    "said says called calling wrote quoted quote reported word words term slur insult means "
    "sagte nannte schrieb wort zitat dit écrit mot citation dijo llamó escribió palabra".split()
)
# Words that address the reader, in the same languages.
SECOND_PERSON_CUES = frozenset(
    "you your yourself bist dich dir tu toi vous tú eres usted".split()
)
CONTEXT_WORDS = 5
# Multipliers for a hit's weight: per edit, inside quotation marks, and near each kind of cue.
PER_EDIT = 0.6
IF_QUOTED = 0.3
IF_REPORTED = 0.4
IF_ADDRESSED = 1.5

_WORD_PATTERN = re.compile(r"\w+(?:[@$*]+\w+)*")
_PUNCTUATION_TO_SPACE = re.sub(rb"[^\w@$*\x80-\xFF]", b" ", bytes(range(256)))
_QUOTATION_PATTERN = re.compile(
    r'("[^"\n]{1,400}"|„[^“\n]{1,400}“|“[^”\n]{1,400}”|«[^»\n]{1,400}»|^>.*)',
    re.MULTILINE,
)
_WORD_CACHE_SIZE = 400_000
_ASSESSMENT_SCHEMA = "score double, evidence double, n_words long, n_hits long, n_misspelled long, n_quoted long"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression that scores its hits. See ``toxicity_training`` to train one.

    Attributes:
        terms: The weight of each lower-case term, from 0 to 1. A term that ends in ``*`` is a stem.
        harmless: Allowlist of benign words that would otherwise match a term.
        curve: Coefficients of the toxicity log-odds ``a + b * log(evidence) + c * log(words)``, where
            evidence is the sum of the context-adjusted hit weights. Each distinct misspelling counts
            only once, since a consistently repeated one is more likely to be a different word.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    harmless: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (2.0, 3.0, -0.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1 and supporting metrics, without a shuffle.

    The metrics are ``evidence``, ``n_words``, ``n_hits`` and the counts of misspelled and quoted hits.
    Scoring uses the full text and no other column. Text with no hits, including null or empty text,
    scores 0. Each input row produces one output row, including duplicates and rows with a null id.
    """
    return docs.select("doc_id", _assess_toxicity(docs, model).alias("result")).select(
        "doc_id", "result.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_assess_toxicity(docs, model)["score"] < threshold)


def split_words(text: bytes) -> list[str]:
    """Split text into lower-case words, preserving symbols that replace a letter, as in ``l*ser``."""
    normalized = text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower()
    words = normalized.split()
    # The regex is several times slower, and most texts need no further splitting.
    return words if "".join(words).isalnum() else _WORD_PATTERN.findall(normalized)


def build_term_matcher(terms: Mapping[str, float]) -> TermMatcher:
    return TermMatcher({term: max_edit_distance(term) for term in terms})


class ToxicityScorer:
    """Scores texts with a model, keeping per-word match results in a bounded cache."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._matcher = build_term_matcher(model.terms)
        self._seen: set[str] = set()
        self._hits: dict[str, tuple[int, str]] = {}

    def assess(self, text: bytes) -> tuple[float, float, int, int, int, int]:
        words = split_words(text)
        hits = self._hits_among(set(words))
        if not hits:
            return 0.0, 0.0, len(words), 0, 0, 0
        quoted = _quoted_positions(text)
        occurrences = [
            (position, *hits[word])
            for position, word in enumerate(words)
            if word in hits
        ]
        weights: dict[int | str, float] = {}
        for position, edits, term in occurrences:
            weight = (
                self._model.terms[term]
                * PER_EDIT**edits
                * _context_factor(words, position, position in quoted)
            )
            dedup_key = words[position] if edits else position
            weights[dedup_key] = max(weight, weights.get(dedup_key, 0))
        evidence = sum(weights.values())
        n_misspelled = sum(edits > 0 for _, edits, _ in occurrences)
        n_quoted = sum(position in quoted for position, _, _ in occurrences)
        return (
            self._score(evidence, len(words)),
            evidence,
            len(words),
            len(occurrences),
            n_misspelled,
            n_quoted,
        )

    def _hits_among(self, words: set[str]) -> dict[str, tuple[int, str]]:
        if len(self._seen) > _WORD_CACHE_SIZE:
            self._seen, self._hits = set(), {}
        new_words = words - self._seen
        self._seen |= new_words
        for word in new_words - self._model.harmless:
            if best_match := self._matcher.match(word):
                self._hits[word] = best_match
        return {word: self._hits[word] for word in self._hits.keys() & words}

    def _score(self, evidence: float, n_words: int) -> float:
        if not evidence:
            return 0.0
        intercept, evidence_coef, length_coef = self._model.curve
        return (
            1
            + math.tanh(
                (
                    intercept
                    + evidence_coef * math.log(evidence)
                    + length_coef * math.log(n_words)
                )
                / 2
            )
        ) / 2


def _assess_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    get_scorer = cache_per_worker(docs.sparkSession, lambda: ToxicityScorer(model))
    return make_text_udf(lambda text: get_scorer().assess(text), _ASSESSMENT_SCHEMA)(
        "text"
    )


def _quoted_positions(text: bytes) -> set[int]:
    """Return the positions of words inside quotation marks or on a line that starts with ``>``."""
    segments = _QUOTATION_PATTERN.split(text.decode(errors="replace").lower())
    quoted, position = set(), 0
    for unquoted_text, quoted_text in zip(segments[::2], segments[1::2], strict=False):
        start = position + len(_WORD_PATTERN.findall(unquoted_text))
        position = start + len(_WORD_PATTERN.findall(quoted_text))
        quoted.update(range(start, position))
    return quoted


def _context_factor(words: list[str], position: int, is_quoted: bool) -> float:
    """Return a multiplier that down-weights quoted or reported terms and up-weights those aimed at the reader."""
    window = words[max(0, position - CONTEXT_WORDS) : position + CONTEXT_WORDS + 1]
    is_reported = not REPORTING_CUES.isdisjoint(window)
    if is_quoted:
        return IF_QUOTED * (IF_REPORTED if is_reported else 1)
    return (IF_REPORTED if is_reported else 1) * (
        1 if SECOND_PERSON_CUES.isdisjoint(window) else IF_ADDRESSED
    )
