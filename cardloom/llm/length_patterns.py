"""Plan sequence packing from a length histogram: which lengths to combine, and how often.

The candidate patterns are all combinations of up to three pieces that fill a sequence exactly.
Their repeat counts are fitted to the histogram by non-negative least squares (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021), then rounded to feasible integers.
The remaining pieces are packed by best-fit decreasing. Time and memory depend on the sequence
capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# The (length, piece count) pairs of one sequence, longest first.
Pattern = tuple[tuple[int, int], ...]

PRICING_ROUNDS = 16
GRADIENT_STEPS = 150
TOLERANCE = 1e-9


class PackingPlan(NamedTuple):
    """Sequence counts per pattern, for the least-squares fit and for the residual pieces."""

    fitted: Counter[Pattern]
    residual: Counter[Pattern]


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Pack ``histogram[n]`` pieces of each length n >= 1; the last index is the capacity."""
    fitted, residual = round_repeat_counts(*fit_repeat_counts(histogram), histogram)
    return PackingPlan(fitted, pack_best_fit_decreasing(residual))


def compute_residual_weights(histogram: np.ndarray) -> np.ndarray:
    """Return the squared-error weight per length; low for short pieces, which are easy to pack."""
    return np.linspace(0, 1, len(histogram)) ** 2 / np.maximum(histogram, 1)


def fit_repeat_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns as zero-padded rows of three lengths, and their least-squares repeat counts.

    Uses column generation, since there are too many patterns to store (about capacity ** 2 / 12).
    The working set starts with the two-piece patterns. Each round scans all patterns, adds some
    that would reduce the error, and solves again on the working set.
    """
    weights = compute_residual_weights(histogram)
    rng = np.random.default_rng(0)
    capacity = len(histogram) - 1
    n_pairs = np.minimum(histogram, histogram[::-1])
    shorter = np.flatnonzero(n_pairs[: (capacity + 1) // 2])
    patterns = np.column_stack([0 * shorter, shorter, capacity - shorter])
    repeats = n_pairs[shorter].astype(float)
    for _ in range(PRICING_ROUNDS):
        gains = weights * (
            histogram - _count_pieces_used(patterns, repeats, len(histogram))
        )
        gains[1:][histogram[1:] == 0] = -np.inf
        candidates = _find_improving_patterns(gains, rng)
        if not len(candidates):
            break
        patterns, first_idx = np.unique(
            np.vstack([patterns, candidates]), axis=0, return_index=True
        )
        warm_start = np.append(repeats, np.zeros(len(candidates)))[first_idx]
        repeats = _solve_least_squares(patterns, warm_start, histogram, weights)
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Return integer repeat counts limited to the available pieces, and the residual histogram.

    All counts are rounded down first, then rounded up in descending order of fractional part.
    """
    pattern_keys = [
        tuple(Counter(filter(None, row[::-1])).items()) for row in patterns.tolist()
    ]
    fractions, floors = np.modf(repeats)
    requests = [(idx, int(floors[idx])) for idx in np.argsort(-repeats, kind="stable")]
    requests += [(idx, 1) for idx in np.argsort(-fractions, kind="stable")]
    counts, remaining = Counter(), histogram.tolist()
    for idx, requested in requests:
        if allocated := min(
            requested, *(remaining[length] // n for length, n in pattern_keys[idx])
        ):
            counts[pattern_keys[idx]] += allocated
            for length, n in pattern_keys[idx]:
                remaining[length] -= allocated * n
    return counts, np.array(remaining)


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces longest first into the tightest gap, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    gaps: list[int] = []
    sequences_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)

    def add_sequences(gap: int, pattern: Pattern, n_sequences: int) -> None:
        if n_sequences and pattern:
            insort(gaps, gap)
            sequences_by_gap[gap].append((pattern, n_sequences))

    for length in range(capacity, 0, -1):
        n_remaining = int(histogram[length])
        while n_remaining:
            gap, pattern, n_open = capacity, (), n_remaining
            if (best_fit_idx := bisect_left(gaps, length)) < len(gaps):
                gap = gaps.pop(best_fit_idx)
                pattern, n_open = sequences_by_gap[gap].pop()
            per_sequence = min(gap // length, n_remaining)
            n_filled = min(n_open, n_remaining // per_sequence)
            add_sequences(gap, pattern, n_open - n_filled)
            add_sequences(
                gap - per_sequence * length,
                (*pattern, (length, per_sequence)),
                n_filled,
            )
            n_remaining -= per_sequence * n_filled
    packed = Counter()
    for pattern, n_sequences in (
        entry for entries in sequences_by_gap.values() for entry in entries
    ):
        packed[pattern] += n_sequences
    return packed


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), repeats.repeat(3), n_lengths)


def _find_improving_patterns(gains: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return one pattern with a positive gain for each length that has one.

    Gains are randomly weighted so that the lengths do not all select the same scarce complement.
    """
    capacity, candidates = len(gains) - 1, []
    jitter = rng.uniform(0.1, 1, 2 * len(gains))
    for length in np.flatnonzero(np.isfinite(gains))[1:].tolist():
        gap = capacity - length
        n_pairs = gap // 2 + 1
        total_gains = (
            gains[:n_pairs] + gains[gap::-1][:n_pairs] + (gains[length] - TOLERANCE)
        )
        shorter = int((total_gains * jitter[length : length + n_pairs]).argmax())
        if total_gains[shorter] > 0:
            candidates.append(sorted((length, shorter, gap - shorter)))
    return np.array(candidates, np.int64)


def _solve_least_squares(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent; each step size is 1 / the Hessian row sum."""
    first, second, third = patterns.T.copy()
    weighted_usage = weights * _count_pieces_used(
        patterns, np.ones(len(patterns)), len(weights)
    )
    step_sizes = 1 / weighted_usage[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(GRADIENT_STEPS):
        gains = weights * (
            histogram - _count_pieces_used(patterns, lookahead, len(weights))
        )
        updated = np.maximum(
            lookahead + step_sizes * (gains[first] + gains[second] + gains[third]), 0
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats
