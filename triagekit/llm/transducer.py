"""Byte-pair merging as a left-to-right transducer with bounded lookahead.

For a proof that a merge list has such a bound, see Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

Merge = tuple[int, int, int]


def compute_lookahead(merges: Sequence[Merge]) -> int:
    """Return an upper bound on the number of trailing symbols whose tokens further input can change.

    ``merges`` are ``(left, right, merged)`` ids in priority order. Tokens are final to the left of a
    boundary that starts at the end of the input. A merge shifts the boundary left by the length of its
    left token if its right token may start there. Merges apply in order, so each can only extend the
    shifts of earlier ones. The longest such chain is the bound.

    Raises ValueError unless each merged token is defined once and before use, as BPE training ensures.
    """
    merged_ids = {merged for _, _, merged in merges}
    lengths: dict[int, int] = {}
    # Maximum boundary shift for each token, given that the token starts at the boundary.
    max_shift: dict[int, int] = {}
    for left, right, merged in merges:
        if merged in lengths or any(
            part in merged_ids and part not in lengths for part in (left, right)
        ):
            raise ValueError(
                "the merges are not in the order in which their tokens arise"
            )
        lengths[merged] = lengths.get(left, 1) + lengths.get(right, 1)
        max_shift[left] = max_shift[merged] = max(
            max_shift.get(left, 0), max_shift.get(right, 0) + lengths.get(left, 1)
        )
    return max(max_shift.values(), default=0)


class MergeTransducer:
    """Streaming BPE encoder that produces the same tokens as merging the entire input at once.

    It buffers only the tokens that end within the last ``lookahead`` symbols read, so memory usage
    depends on the merge list and not on the input length.
    """

    def __init__(self, merges: Sequence[Merge]):
        self.lookahead = compute_lookahead(merges)
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._lengths: dict[int, int] = {}
        for left, right, merged in merges:
            self._lengths[merged] = self._lengths.get(left, 1) + self._lengths.get(
                right, 1
            )

    def tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Read symbols in chunks and yield each token as soon as it is known to be final."""
        symbols = iter(symbols)
        chunk_size = self.lookahead + 1
        window: list[int] = []
        while len(chunk := list(islice(symbols, chunk_size))) == chunk_size:
            window += chunk
            emitted = 0
            for token in self._merge(window):
                end = emitted + self._lengths.get(token, 1)
                if end > len(window) - self.lookahead:
                    break
                emitted = end
                yield token
            del window[:emitted]
        yield from self._merge(window + chunk)

    def _merge(self, window: list[int]) -> list[int]:
        """Apply the highest-priority merge, leftmost first on ties, until no merge applies."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._merged)
        tokens = list(window)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (best_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(best_rank)
            tokens[index] = merged = self._merged[best_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge_rank)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), no_merge_rank)
        return tokens
