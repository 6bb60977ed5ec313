"""Check which pieces of a BPE vocabulary can be adjacent in a tokenization.

A sequence of pieces is the BPE tokenization of its text if and only if the same holds for every
adjacent pair (Berglund and van der Merwe, 2023). A left-to-right search restricted to such pairs
therefore reproduces the BPE segmentation without holding the whole text in memory.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from typing import NamedTuple

NO_MERGE_SCORE = -inf
ADJACENCY_CACHE_SIZE = 1 << 15


class MergeState(NamedTuple):
    """One stage of merging a piece: its first and last symbols, and the next merge's score."""

    first: str
    last: str
    due: float


def merge_stages(scores: Mapping[str, float], piece: str) -> list[MergeState]:
    """Return the stages that merge a piece from its characters, or [] if it is unreachable."""
    symbols, stages = list(piece), []
    while True:
        pair_scores = [scores.get(a + b, NO_MERGE_SCORE) for a, b in pairwise(symbols)]
        best_score = max(pair_scores, default=NO_MERGE_SCORE)
        stages.append(MergeState(symbols[0], symbols[-1], best_score))
        if best_score == NO_MERGE_SCORE:
            return stages if len(symbols) == 1 else []
        idx = pair_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


def make_adjacency_check(scores: Mapping[str, float]) -> Callable[[str, str], bool]:
    """Return a predicate for whether a piece can follow another; "" denotes the start of a text.

    The merge whose result scores highest in ``scores`` is applied first, leftmost on ties. A piece
    that is unreachable by merging cannot follow anything. Without scores, as in a unigram model,
    any piece can follow any other.
    """
    if not scores:
        return lambda left, right: True
    get_stages = lru_cache(ADJACENCY_CACHE_SIZE)(partial(merge_stages, scores))

    @lru_cache(ADJACENCY_CACHE_SIZE)
    def can_follow(left: str, right: str) -> bool:
        if not left or not get_stages(right):
            return bool(get_stages(right))
        left_stages = iter(get_stages(left))
        right_stages = iter(get_stages(right))
        left_state = next(left_stages)
        right_state = next(right_stages)
        while True:
            boundary_score = scores.get(
                left_state.last + right_state.first, NO_MERGE_SCORE
            )
            if boundary_score > left_state.due and boundary_score >= right_state.due:
                return False
            if left_state.due == right_state.due == NO_MERGE_SCORE:
                return True
            if left_state.due >= right_state.due:
                left_state = next(left_stages)
            else:
                right_state = next(right_stages)

    return can_follow
