"""Fuzzy term matching using a Levenshtein automaton intersected with a lexicon trie."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

# A trailing wildcard marks a prefix term, which matches every word that starts with it.
SUFFIX_WILDCARD = "*"

# Label of the edge from a prefix to its wildcard node. Never equal to a real character.
_REST = ""
_DEAD, _START = 0, 1
_STATE_LIMIT = 80_000


def max_edit_distance(term: str) -> int:
    """Return a term's edit limit. Prefix and short terms get 0, as one edit would cause too many false positives."""
    return (
        0
        if len(term) < 5 or term.endswith(SUFFIX_WILDCARD)
        else 1 if len(term) < 9 else 2
    )


class TermMatcher:
    """Matches words against all terms at once, allowing up to ``max_edits_by_term[term]`` edits at any position.

    Allowing edits near the root would make every search visit most of the trie. However, a match has
    either at most half of its edits in the first half of the term, or fewer than half in the second.
    Each word is therefore scanned forward and backward with a tighter initial edit limit, without
    missing any match. Based on Mihov and Schulz, "Fast Approximate Search in Large Dictionaries" (2004).
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        forward, backward = [], []
        for term, max_edits in max_edits_by_term.items():
            if term.endswith(SUFFIX_WILDCARD):
                forward.append(
                    _TriePath(term, [*term[:-1], _REST], max_edits, 0, max_edits)
                )
                continue
            forward.append(
                _TriePath(term, term, max_edits, len(term) // 2, max_edits // 2)
            )
            if max_edits:
                backward.append(
                    _TriePath(
                        term,
                        term[::-1],
                        max_edits,
                        (len(term) - 1) // 2,
                        (max_edits - 1) // 2,
                    )
                )
        self._forward = _LevenshteinAutomaton(forward)
        self._backward = _LevenshteinAutomaton(backward)

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(distance, term)`` for the nearest term within its edit limit, or None if there is no match.

        Ties are broken alphabetically. An empty word never matches.
        """
        forward = self._forward.nearest(word)
        backward = self._backward.nearest(word[::-1])
        return min(forward, backward) if forward and backward else forward or backward


class _TriePath(NamedTuple):
    """A term's path in the trie. Up to ``strict_depth``, the edit limit is ``strict_edits`` instead of ``edits``."""

    term: str
    labels: Sequence[str]
    edits: int
    strict_depth: int
    strict_edits: int


class _LevenshteinAutomaton:
    """Levenshtein automaton over a trie.

    A state is the set of trie nodes reachable from the input so far, each with its minimum number of
    insertions, deletions and substitutions. A branch is pruned once that number exceeds what any term
    below it allows at that depth. States are built lazily and cached up to a limit, so matching a word
    usually costs one lookup per character regardless of lexicon size.
    """

    def __init__(self, paths: Sequence[_TriePath]):
        self._children: list[dict[str, int]] = [{}]
        self._allowance = [max((path.strict_edits for path in paths), default=0)]
        self._edits = {path.term: path.edits for path in paths}
        self._terms: dict[int, str] = {}
        # Wildcard nodes of prefix terms, which consume any number of characters at no edit cost.
        self._endings: set[int] = set()
        for path in paths:
            node = 0
            for depth, label in enumerate(path.labels, 1):
                node = self._children[node].setdefault(label, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._allowance.append(0)
                max_edits = (
                    path.strict_edits if depth <= path.strict_depth else path.edits
                )
                self._allowance[node] = max(self._allowance[node], max_edits)
                if label == _REST:
                    self._endings.add(node)
            self._terms[node] = path.term
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        if len(self._moves) > _STATE_LIMIT:
            self._forget_states()
        state = _START if word else _DEAD
        transitions = self._moves
        for char in word:
            next_state = transitions[state].get(char)
            if next_state is None:
                next_state = transitions[state][char] = self._step(state, char)
            if next_state == _DEAD:
                return None
            state = next_state
        return self._nearest[state]

    def _step(self, state: int, char: str) -> int:
        frontier = []
        for node, edits in self._members[state]:
            frontier.append((node, edits + (node not in self._endings)))
            frontier.extend(
                (child, edits + (label != char))
                for label, child in self._children[node].items()
            )
        return self._state_of(frontier)

    def _state_of(self, stack: list[tuple[int, int]]) -> int:
        """Get or create the state for the given trie nodes and their descendants reachable by deletions."""
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                stack.extend(
                    (child, edits + (child not in self._endings))
                    for child in self._children[node].values()
                )
        members = tuple(sorted(min_edits.items()))
        if members not in self._numbers:
            self._numbers[members] = len(self._members)
            self._members.append(members)
            self._moves.append({})
            matches = [
                (edits, self._terms[node])
                for node, edits in members
                if node in self._terms
            ]
            self._nearest.append(
                min(
                    (match for match in matches if match[0] <= self._edits[match[1]]),
                    default=None,
                )
            )
        return self._numbers[members]

    def _forget_states(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._members: list[tuple] = []
        self._moves: list[dict[str, int]] = []
        self._nearest: list[tuple[int, str] | None] = []
        self._state_of([])
        self._state_of([(0, 0)])
