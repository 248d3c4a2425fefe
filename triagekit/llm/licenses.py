"""Licence detection: compile templates with optional and variable regions into word-level automata.

The template syntax follows the SPDX licence list:

- ``<<beginOptional>>...<<endOptional>>`` marks a region that can be omitted entirely. Regions can be nested.
- ``<<var;name="...";match="...">>`` marks a variable region. ``match`` is either ``|``-separated phrases or a
  wildcard: ``.{2,5}`` matches two to five words, and ``.+`` or ``.*`` matches up to ``MAX_WILDCARD_WORDS``.

All other text is mandatory and must match word for word. A word is a sequence of ASCII letters, digits
and non-ASCII characters. ASCII punctuation, whitespace and case are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from triagekit.llm.batches import make_text_udf
from triagekit.llm.license_templates import TEMPLATES

MAX_WILDCARD_WORDS = 40

_NORMALIZATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)
_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(r'var;(?:.*;)?\s*match="(.*)"', re.DOTALL)
_BOUNDED_WILDCARDS = {
    ".+": f".{{1,{MAX_WILDCARD_WORDS}}}",
    ".*": f".{{0,{MAX_WILDCARD_WORDS}}}",
}
_ANY_WORD = b""
_SCAN_RESULT_SCHEMA = "n_words long, covered_words long, matches array<struct<label: string, start: long, end: long>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Match the ``(label, template)`` pairs against the full text of each document, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``matches`` in text order and ``covered_words``, the number of words
    inside a match. Each match has a ``label`` and word offsets ``start`` (inclusive) and ``end`` (exclusive).
    All templates that match at the same position are reported, ordered by ``end`` and then ``label``.

    Produces one output row per input row, including duplicates and rows with a null id. Null or empty
    text has no words and no matches. Runtime is linear in the text length.
    """
    automata = [(label, TemplateAutomaton(template)) for label, template in templates]
    mandatory_words = frozenset().union(
        *(automaton.mandatory for _, automaton in automata)
    )

    def scan_text(text: bytes) -> tuple:
        words = split_words(text)
        present_words = mandatory_words.intersection(words)
        matches = sorted(
            {
                (start, end, label)
                for label, automaton in automata
                if automaton.mandatory <= present_words
                for start, end in automaton.find(words)
            }
        )
        covered_positions = {
            position for start, end, _ in matches for position in range(start, end)
        }
        return (
            len(words),
            len(covered_positions),
            [(label, start, end) for start, end, label in matches],
        )

    return docs.select(
        "doc_id", make_text_udf(scan_text, _SCAN_RESULT_SCHEMA)("text").alias("scan")
    ).select("doc_id", "scan.*")


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) with one state per template word and no epsilon transitions.

    Attributes:
        mandatory: The words that must appear in every matching text.
    """

    def __init__(self, template: str):
        self._moves: list[dict[bytes, list[int]]] = [{}]
        self.mandatory: set[bytes] = set()
        end_states, optional_stack = {0}, []
        for index, part in enumerate(_TAG_PATTERN.split(template)):
            if index % 2 == 0:
                words = split_words(part.encode())
                end_states = self._append(end_states, words)
                if not optional_stack:
                    self.mandatory.update(words)
            elif part.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif variable_match := _VARIABLE_PATTERN.fullmatch(part):
                end_states = self._append_replaceable(end_states, variable_match[1])
            else:
                raise ValueError(f"unexpected <<{part}>> in a licence template")
        if optional_stack:
            raise ValueError("an optional region of a licence template is not closed")
        if not self.mandatory:
            raise ValueError("a licence template needs mandatory wording")
        self._accepting = end_states

    def find(self, words: Iterable[bytes]) -> list[tuple[int, int]]:
        """Return the matching spans, preferring the earliest start and then the longest match."""
        end_by_start: dict[int, int] = {}
        # Maps each active state to the earliest start that reaches it; entries stay ordered by start.
        active_states: dict[int, int] = {}
        initial_transitions = self._moves[0]
        for position, word in enumerate(words):
            if not (
                active_states
                or word in initial_transitions
                or _ANY_WORD in initial_transitions
            ):
                continue
            current_states, active_states = active_states | {0: position}, {}
            for state, start in current_states.items():
                transitions = self._moves[state]
                for next_state in transitions.get(word, []) + transitions.get(
                    _ANY_WORD, []
                ):
                    active_states.setdefault(next_state, start)
            if starts := [
                start
                for state, start in active_states.items()
                if state in self._accepting
            ]:
                end_by_start[starts[0]] = position + 1
        return list(end_by_start.items())

    def _append(self, end_states: set[int], words: Iterable[bytes]) -> set[int]:
        """Append a chain of states for ``words`` after ``end_states`` and return the new end states."""
        for word in words:
            new_state = len(self._moves)
            self._moves.append({})
            for end_state in end_states:
                self._moves[end_state].setdefault(word, []).append(new_state)
            end_states = {new_state}
        return end_states

    def _append_replaceable(self, end_states: set[int], pattern: str) -> set[int]:
        bounds = re.fullmatch(
            r"\.\{(\d+),(\d+)\}", _BOUNDED_WILDCARDS.get(pattern, pattern)
        )
        if not bounds:
            return set().union(
                *(
                    self._append(end_states, split_words(phrase.encode()))
                    for phrase in pattern.split("|")
                )
            )
        states_by_word_count = [end_states]
        for _ in range(int(bounds[2])):
            states_by_word_count.append(
                self._append(states_by_word_count[-1], [_ANY_WORD])
            )
        return set().union(*states_by_word_count[int(bounds[1]) :])
