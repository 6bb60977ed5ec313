"""Vectorized text processing on flat NumPy arrays, avoiding per-word Python loops in tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

# Intermediate arrays use roughly 40x the memory of the input text.
MAX_SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
LONG_WORD_BYTES = 32
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_as_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty values."""
    return (
        coalesce(col(col_name).cast("string"), lit("")).cast("binary").alias(col_name)
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session of ``df``, unless one is already configured.

    Spark's default allows up to 64 MB. Each batch is copied several times, off-heap and in each
    Python worker, and those buffers outlive the task. The setting is read at query execution time,
    so it must remain set on the session.
    """
    conf = df.sparkSession.conf
    if not conf.get(BATCH_SETTING, None):
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return df


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    col_name: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to ``max_bytes`` of text, or a single oversized row."""
    for batch in batches:
        byte_ends = np.cumsum(
            pc.binary_length(batch[col_name]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(byte_ends):
            limit = (byte_ends[start - 1] if start else 0) + max_bytes
            end = max(start + 1, int(np.searchsorted(byte_ends, limit, "right")))
            yield batch.slice(start, end - start)
            start = end
    # Python workers are reused across tasks and would otherwise retain the batch memory.
    pa.default_memory_pool().release_unused()


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets delimiting each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_binary_array`. ``offsets`` are measured in elements of ``data``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def count_flags_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true flags between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Positions and hashes of the words in a batch of texts, split on ASCII whitespace."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words and hash them. ``lower`` first lowercases ASCII A-Z only."""
        data, offsets = flatten_binary_array(texts)
        if lower:
            data = data + ((data - np.uint8(ord("A"))) < 26) * np.uint8(32)
        in_word = np.pad((data != ord(" ")) & ((data - np.uint8(ord("\t"))) > 4), 1)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        word_offsets = np.searchsorted(starts, offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        return cls(
            data,
            offsets,
            starts,
            ends,
            word_offsets,
            text_indices,
            _hash_byte_ranges(data, starts, ends),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-gram at each word, and whether it fits in its text."""
        remaining = self.word_offsets[1:][self.owners] - np.arange(len(self.hashes))
        hashes = self.hashes.copy()
        for step in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        return mix64(hashes), remaining >= width


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    padded = np.pad(data, (0, 8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    for offset in range(0, LONG_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        mask = LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        hashes[active] = mix64(
            hashes[active] ^ (uint64_view[starts[active] + offset] & mask)
        )
    for word_idx in np.flatnonzero(lengths > LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : ends[word_idx]]
        )
    return hashes


class CachingSegmentEncoder:
    """Encodes texts segment by segment, caching the result for each distinct segment.

    Tokenizers never merge across certain boundaries, and the segments between them repeat often.
    ``encode_fn`` maps a list of uncached segments to the packed ids of each. The cache is cleared
    whenever it exceeds ``max_bytes``, which affects performance but not results.
    """

    ENTRY_BYTES = 130

    def __init__(
        self, encode_fn: Callable[[list[bytes]], list[bytes]], max_bytes: int = 48 << 20
    ):
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        can_cut: np.ndarray,
        *extra_splits: np.ndarray
    ) -> pa.Array:
        """Return each text's packed ids. ``can_cut[a, b]`` allows a split between bytes a and b."""
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = can_cut.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[np.concatenate([offsets, *extra_splits])] = True
        split_offsets = np.flatnonzero(is_split)
        segments = build_binary_array(data, split_offsets).dictionary_encode()
        encoded = pa.array(self._look_up(segments.dictionary), pa.large_binary())
        ids, id_offsets = flatten_binary_array(encoded.take(segments.indices))
        return build_binary_array(
            ids, id_offsets[np.searchsorted(split_offsets, offsets)]
        )

    def _look_up(self, distinct_segments: pa.Array) -> list[bytes]:
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, segments))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for idx, ids in zip(
            cache_misses, self._encode([segments[idx] for idx in cache_misses])
        ):
            encoded[idx] = self._known[segments[idx]] = ids
            self._bytes += self.ENTRY_BYTES + len(segments[idx]) + len(ids)
        return encoded
