"""Split word sequences into tiles, one set per octave of periods, and find repeats in each tile.

Word i *matches* under period q if it equals word i + q. In the octave of periods q to 2q - 1, every
run has at least ``step`` consecutive matches, so placing a boundary every ``step`` words guarantees
that each run touches one. A tile spans ``step`` words before a boundary and ``step`` words plus one
period after it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of words compared on one side of a boundary before its tile is accepted as a candidate.
N_PROBES = 8


@dataclass(frozen=True)
class RepetitionRule:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` times the minimal period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run must hold its period at least twice.")

    def step(self, min_period: int) -> int:
        """Return the distance between boundaries for the octave starting at ``min_period``."""
        return max(
            self.min_words - (2 * min_period - 1), (self.min_repeats - 1) * min_period
        )

    def tile_words(self, min_period: int) -> int:
        """Return the octave's tile size in words. A tile at the end of a text may be shorter."""
        return 2 * self.step(min_period) + 2 * min_period - 1


def find_candidate_tiles(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RepetitionRule
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each octave's minimum period and its candidate tiles' document indices and starts.

    ``word_ids`` holds the encoded words of several texts, delimited by ``offsets``. A tile can only
    contain part of a run if, under some period, half a step of words on one side of its boundary
    all match. Tiles where a few probes rule this out are pruned, with no false negatives.
    """
    n_words, min_period = np.diff(offsets), 1
    padded = np.pad(word_ids, (0, n_words.max(initial=0)), constant_values=-1)
    while (
        is_long_enough := n_words >= max(rule.min_words, rule.min_repeats * min_period)
    ).any():
        step = rule.step(min_period)
        n_tiles = (n_words - min_period) // step * is_long_enough
        doc_indices = np.repeat(np.arange(len(n_words)), n_tiles)
        tile_starts = (
            np.arange(len(doc_indices)) - (np.cumsum(n_tiles) - n_tiles)[doc_indices]
        ) * step
        boundaries = offsets[doc_indices] + tile_starts + step
        half_step = (step + 1) // 2
        shifted_windows = np.lib.stride_tricks.sliding_window_view(
            padded[min_period:], min_period
        )

        is_candidate = np.zeros(len(doc_indices), bool)
        for probe_starts in (boundaries - half_step, boundaries):
            matches = np.flatnonzero(
                shifted_windows[probe_starts] == padded[probe_starts, None]
            )
            tiles = matches // min_period
            periods = matches % min_period + min_period
            is_viable = (
                probe_starts[tiles] + half_step + periods
                <= offsets[doc_indices[tiles] + 1]
            )
            for probe in np.linspace(
                half_step - 1, 1, min(half_step - 1, N_PROBES), dtype=np.int64
            ):
                tiles = tiles[is_viable]
                periods = periods[is_viable]
                is_viable = (
                    padded[probe_starts[tiles] + probe]
                    == padded[probe_starts[tiles] + probe + periods]
                )
            is_candidate[tiles[is_viable]] = True
        yield min_period, doc_indices[is_candidate], tile_starts[is_candidate]
        min_period *= 2


def find_tile_repeats(
    word_ids: list[int], min_period: int, step: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, start, end) for periods with ``step`` consecutive matches at the boundary.

    Two Z-functions measure how far each period in the octave extends after and before the boundary.
    A period that is itself a repetition of a shorter block is skipped, as that block's tile covers it.
    """
    suffix = word_ids[step:]
    max_period = min(2 * min_period - 1, len(suffix))
    z_forward = z_function(suffix, max_period)
    reversed_ids = [
        *word_ids[step - 1 :: -1],
        -1,
        *word_ids[step + max_period - 1 :: -1],
    ]
    z_backward = z_function(reversed_ids, step + 1 + max_period - min_period)

    multiples = set()
    for block_size in range(1, max_period // 2 + 1):
        if z_forward[block_size] >= block_size and block_size not in multiples:
            multiples.update(
                range(
                    2 * block_size,
                    min(block_size + z_forward[block_size], max_period) + 1,
                    block_size,
                )
            )
    for period in range(min_period, max_period + 1):
        n_before = z_backward[step + 1 + max_period - period]
        if n_before + z_forward[period] >= step and period not in multiples:
            yield period, step - n_before, step + z_forward[period]


def z_function(items: list[int], max_shift: int) -> list[int]:
    """Return the common prefix length of ``items`` and ``items[shift:]`` for shifts 1 to ``max_shift``."""
    items = [*items, None]
    lengths, left, right = [0] * (max_shift + 1), 0, 0
    for shift in range(1, max_shift + 1):
        if shift < right and lengths[shift - left] < right - shift:
            lengths[shift] = lengths[shift - left]
            continue
        left, right = shift, max(shift, right)
        while items[right] == items[right - left]:
            right += 1
        lengths[shift] = right - left
    return lengths
