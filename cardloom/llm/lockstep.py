"""Vectorized streaming Viterbi search that advances a batch of segments one character per step.

Each segment occupies one lane, which stores scores only for a window as wide as the longest piece.
After every character, the backpointers of the surviving paths are traced until they converge, and
the token ids up to that boundary are committed. The vocabulary is an array-backed trie. Its last
node is the empty string, which serves as both the root and the target of a failed lookup (-1).
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from cardloom.llm.merge_order import NO_MERGE_SCORE, MergeState, merge_stages
from cardloom.llm.text_arrays import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

KEY_BITS = 32
# Vectorization is not worth its overhead below this many lanes. The remaining lanes are streamed
# individually from their last commit.
MIN_LANES = 32


@dataclass(frozen=True)
class Trie:
    """Array-backed vocabulary trie and its merge table.

    Each node has an incoming edge, a token id (-1 if it is not a piece), a score and merge stages.
    """

    edges: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    stage_offsets: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    dues: np.ndarray
    merges: np.ndarray
    merge_scores: np.ndarray

    @classmethod
    def of(
        cls,
        prefixes: Mapping[str, tuple],
        merge_scores: Mapping[str, float],
        unknown_score: int,
    ) -> "Trie":
        """Build a model's trie; pieces unreachable by its merges are treated as prefixes only."""
        texts = list(dict.fromkeys([*prefixes, *"".join(prefixes), ""]))
        nodes = {text: node for node, text in enumerate(texts)}
        ids_and_scores, stages = [], []
        for text in texts:
            piece = prefixes.get(text)
            piece_stages = (
                merge_stages(merge_scores, text) if piece and merge_scores else []
            )
            is_piece = piece and (piece_stages or not merge_scores)
            ids_and_scores.append(
                (piece[1][0], piece[0]) if is_piece else (-1, unknown_score)
            )
            stages.append(piece_stages or [MergeState(text, text, NO_MERGE_SCORE)])
        merges = {
            nodes[text[:split]] << KEY_BITS | nodes[text[split:]]: score
            for text, score in merge_scores.items()
            for split in range(1, len(text))
            if text[split:] in nodes
        }
        flat_stages = [
            (nodes[first], nodes[last], score)
            for piece_stages in stages
            for first, last, score in piece_stages
        ]
        return cls(
            np.array(
                [nodes[text[:-1]] << KEY_BITS | ord(text[-1]) for text in texts[:-1]]
            ),
            *map(np.array, zip(*ids_and_scores)),
            lengths_to_offsets(list(map(len, stages)))[:-1],
            *map(np.array, zip(*flat_stages)),
            merges=np.array(list(merges), np.int64),
            merge_scores=np.array([*merges.values(), NO_MERGE_SCORE]),
        )


class LockstepSearch:
    """Batch encoder for non-empty segments of any length.

    ``stream`` must run the same search on a single text.
    """

    def __init__(
        self,
        trie: Trie,
        window: int,
        fallback: Callable[[str], tuple[int, ...]],
        stream: Callable[[str], Iterable[list[int]]],
    ):
        self._trie = trie
        self._window = window
        self._fall_back = fallback
        self._stream = stream
        self._edges = pd.Index(trie.edges)
        self._merges = pd.Index(trie.merges)
        self._packed = build_binary_array(
            trie.ids.astype(np.int32), np.arange(len(trie.ids) + 1)
        )
        self._can_grow = np.isin(np.arange(len(trie.ids)), trie.edges >> KEY_BITS)
        self._can_grow[-1] = False

    def encode(self, segments: list[str]) -> list[bytes]:
        """Return the token ids of each segment, packed as 32-bit integers."""
        code_points = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(list(map(len, segments)))
        is_end = np.zeros(len(code_points), bool)
        nodes = np.zeros(len(code_points), np.int64)
        for _, ends, committed in self.commits(code_points, offsets):
            is_end[ends], nodes[ends] = True, committed

        ends = np.flatnonzero(is_end)
        path_nodes = nodes[ends]
        bounds = np.searchsorted(ends, offsets)
        is_unknown = self._trie.ids[path_nodes] < 0
        unknown_codes, inverse = np.unique(
            code_points[ends[is_unknown]], return_inverse=True
        )
        path_nodes[is_unknown] = len(self._packed) + inverse
        fallback_ids = [
            np.array(self._fall_back(chr(code)), np.int32).tobytes()
            for code in unknown_codes
        ]
        packed = pa.concat_arrays([self._packed, pa.array(fallback_ids, pa.binary())])
        ids, id_offsets = flatten_binary_array(packed.take(path_nodes))
        encoded = (
            build_binary_array(ids, id_offsets[bounds])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

        n_committed = np.maximum(np.append(0, ends + 1)[bounds[1:]] - offsets[:-1], 0)
        for lane in np.flatnonzero(n_committed < np.diff(offsets)):
            remaining_ids = chain.from_iterable(
                self._stream(segments[lane][n_committed[lane] :])
            )
            encoded[lane] += np.fromiter(remaining_ids, np.int32).tobytes()
        return encoded

    def commits(self, code_points: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (characters read, end positions, trie nodes) as path steps are committed."""
        trie = self._trie
        root = len(self._trie.ids) - 1
        ring_size = self._window + 1
        bases = offsets[:-1] - 1
        sizes = np.diff(offsets)
        length_bits = ring_size.bit_length()
        # A path's rank packs its score into the high bits and its last step's length into the low.
        ranks = np.zeros((ring_size, len(sizes)), np.int64)
        last_nodes = np.full_like(ranks, root)
        back_lengths, back_nodes = np.zeros((2, len(code_points)), np.int32)
        active = np.arange(len(sizes))
        n_committed = np.zeros_like(sizes)
        n_read = 0
        lanes = nodes = lengths = np.empty(0, np.int64)
        while len(active) >= MIN_LANES:
            n_read += 1
            lanes = np.append(lanes, active)
            lengths = np.append(lengths + 1, np.ones_like(active))
            nodes = np.append(nodes, np.full_like(active, root))
            nodes = self._edges.get_indexer(
                nodes << KEY_BITS | code_points[bases[lanes] + n_read]
            )
            slot = n_read % ring_size
            prev_idx = (n_read - lengths) % ring_size * len(sizes) + lanes

            # A single character is always a valid step; BPE picks it only if no longer one is valid.
            is_valid = lengths == 1
            multi_char = np.flatnonzero(~is_valid & (trie.ids[nodes] >= 0))
            is_valid[multi_char] = self._can_follow(
                last_nodes.take(prev_idx[multi_char]), nodes[multi_char]
            )
            path_scores = (ranks.take(prev_idx) >> length_bits) + trie.scores[nodes]
            candidate_ranks = np.where(
                is_valid, path_scores << length_bits | lengths, np.iinfo(np.int64).min
            )
            ranks[slot] = np.iinfo(np.int64).min
            np.maximum.at(ranks[slot], lanes, candidate_ranks)
            best = np.flatnonzero(candidate_ranks == ranks[slot][lanes])
            last_nodes[slot, lanes[best]], positions = (
                nodes[best],
                bases[lanes[best]] + n_read,
            )
            back_lengths[positions], back_nodes[positions] = lengths[best], nodes[best]

            extendable = np.flatnonzero(self._can_grow[nodes] & (sizes[lanes] > n_read))
            lanes = lanes[extendable]
            nodes = nodes[extendable]
            lengths = lengths[extendable]
            ends = _find_convergence_points(
                back_lengths, bases + n_read, lanes, lengths
            )[active]
            last_commit, n_committed[active] = (bases + n_committed)[
                active
            ], ends - bases[active]
            while len(pending := np.flatnonzero(ends > last_commit)):
                ends = ends[pending]
                last_commit = last_commit[pending]
                yield n_read, ends, back_nodes[ends]
                ends = ends - back_lengths[ends]
            active = active[sizes[active] > n_read]

    def _can_follow(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> np.ndarray:
        """Return whether BPE builds each adjacent pair without merging across its boundary."""
        trie = self._trie
        allowed = np.ones(len(left_nodes), bool)
        pairs = np.arange(len(left_nodes))
        left = trie.stage_offsets[left_nodes]
        right = trie.stage_offsets[right_nodes]
        while len(pairs):
            left_score = trie.dues[left]
            right_score = trie.dues[right]
            merge_idx = self._merges.get_indexer(
                trie.lasts[left] << KEY_BITS | trie.firsts[right]
            )
            boundary_score = trie.merge_scores[merge_idx]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            allowed[pairs[is_merged]] = False
            is_pending = ~is_merged & (
                np.maximum(left_score, right_score) > NO_MERGE_SCORE
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pairs = pairs[is_pending]
            left = left[is_pending]
            right = right[is_pending]
        return allowed


def _find_convergence_points(
    back_lengths: np.ndarray,
    positions: np.ndarray,
    lanes: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each lane's last position shared by its best path and all partial-match paths."""
    convergence = positions.copy()
    lanes_with_matches = np.flatnonzero(np.bincount(lanes))
    cursors = np.append(positions[lanes] - lengths, positions[lanes_with_matches])
    lanes = np.append(lanes, lanes_with_matches)
    while len(lanes):
        np.minimum.at(convergence, lanes, cursors)
        ahead = np.flatnonzero(cursors > convergence[lanes])
        cursors[ahead] -= back_lengths[cursors[ahead]]
        is_unconverged = np.zeros(len(positions), bool)
        is_unconverged[lanes[ahead]] = True
        unconverged = np.flatnonzero(is_unconverged[lanes])
        lanes = lanes[unconverged]
        cursors = cursors[unconverged]
    return convergence
