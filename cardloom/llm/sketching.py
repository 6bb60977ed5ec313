"""Fast similarity sketches of word shingles (Dahlgaard, Knudsen and Thorup, 2017).

Each round hashes every shingle into one of ``t`` bins, with a value larger than any from earlier
rounds, and each bin keeps its minimum. A text is finished once all its bins are filled, so long
texts need only one round. Rounds ``t`` to ``2t - 1`` each target a single bin, which guarantees
that no bin stays empty. Two sketches match in a bin with probability equal to the Jaccard
similarity, and the number of matching bins obeys Chernoff bounds as with independent MinHashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cardloom.llm.text_arrays import (
    GOLDEN_GAMMA,
    Words,
    build_binary_array,
    mix64,
    lengths_to_offsets,
    slice_text_batches,
)

SKETCH_SCHEMA = "doc_id BIGINT, digest BINARY, n_shingles BIGINT, buckets ARRAY<BIGINT>, bitmap BINARY"
EMPTY_BIN = np.uint64(2**64 - 1)
ROUND_BITS = 16
MIN_BITMAP_BITS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding for near-duplicate detection.

    With the default banding, the false negative rate (no shared band) is about one in eight million
    for pairs at exactly 80 percent similarity, and one in fifteen billion at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    bins_per_band: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.bins_per_band) < 1:
            raise ValueError(
                "Shingle length, bands and bins per band must be positive."
            )
        if not 0 < self.percent <= 100 or 2 * self.n_bins >= 1 << ROUND_BITS:
            raise ValueError(
                "The percentage must lie in (0, 100] and the bins be under 32,768."
            )

    @property
    def n_bins(self) -> int:
        return self.bands * self.bins_per_band


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, deduplicated per text, and the text index of each hash."""
    hashes, is_shingle = words.windows(width)
    is_shingle[words.word_offsets[:-1][np.diff(words.word_offsets) > 0]] = True
    hashes = hashes[is_shingle]
    text_indices = words.owners[is_shingle]
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(words.word_offsets)))
    ):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], text_indices[is_first]


def compute_minhash_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values for each set. Only empty sets have empty bins."""
    sketches = np.full((n_sets, n_bins), EMPTY_BIN)
    is_active = np.bincount(set_indices, minlength=n_sets) > 0
    for round_idx, salt in enumerate(
        mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(hashes):
            break
        salted = mix64(hashes ^ salt)
        bins = (
            (salted % np.uint64(n_bins)).view(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = np.uint64(round_idx << 64 - ROUND_BITS) | salted >> np.uint64(
            ROUND_BITS
        )
        np.minimum.at(sketches.ravel(), set_indices * n_bins + bins, values)
        is_active[is_active] = (sketches[is_active] == EMPTY_BIN).any(axis=1)
        in_active_set = is_active[set_indices]
        hashes = hashes[in_active_set]
        set_indices = set_indices[in_active_set]
    return sketches


def compute_lsh_buckets(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each sketch to a bucket. Different bands collide only by chance."""
    banded = sketches.reshape(len(sketches), bands, -1)
    buckets = np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA
    for bin_idx in range(banded.shape[2]):
        buckets = mix64(buckets ^ banded[:, :, bin_idx])
    return buckets.view(np.int64)


def build_parity_bitmaps(
    hashes: np.ndarray, set_indices: np.ndarray, set_sizes: np.ndarray
) -> pa.Array:
    """Build a bitmap per set, sized at two to four bits per element; each element flips one bit.

    Shared elements flip the same bits, so the Hamming distance is at most the size of the symmetric
    difference. This prunes pairs with no false negatives (Sandes, Teodoro and Melo, 2020).
    """
    widths = 1 << np.ceil(np.log2(np.maximum(2 * set_sizes, MIN_BITMAP_BITS))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(widths)
    bit_positions = offsets[set_indices] + (
        hashes.view(np.int64) & (widths[set_indices] - 1)
    )
    parity_bits = np.bincount(bit_positions, minlength=offsets[-1]).astype(np.uint8) & 1
    return build_binary_array(np.packbits(parity_bits, bitorder="little"), offsets // 8)


def sketch_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map batches of ``doc_id`` and ``text`` to batches with ``SKETCH_SCHEMA``."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"], lower=True)
        hashes, text_indices = hash_shingles(words, rule.shingle_words)
        shingle_counts = np.bincount(text_indices, minlength=len(batch))
        buckets = compute_lsh_buckets(
            compute_minhash_sketches(hashes, text_indices, len(batch), rule.n_bins),
            rule.bands,
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * rule.bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": _compute_digests(words),
                "n_shingles": shingle_counts,
                "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
                "bitmap": build_parity_bitmaps(hashes, text_indices, shingle_counts),
            }
        )


def shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each ``text`` to its ``digest`` and its list of hashed ``shingles``."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"], lower=True)
        hashes, text_indices = hash_shingles(words, width)
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
        yield pa.record_batch({"digest": _compute_digests(words), "shingles": shingles})


def _compute_digests(words: Words) -> pa.Array:
    texts = (words.data[start:end] for start, end in pairwise(words.byte_offsets))
    return pa.array([hashlib.sha256(text).digest()[:16] for text in texts], pa.binary())
