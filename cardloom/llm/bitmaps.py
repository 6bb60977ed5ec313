"""Vectorised operations on batches of compressed bitmaps of integers below 65,536.

A bitmap is split into 16-bit words, and only the non-zero words are stored, each with its word
index. A member therefore costs between two bits (dense bitmap) and four bytes (sparse bitmap).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardloom.llm.text_arrays import build_binary_array, flatten_binary_array

WORD_SHIFT, PLACE_BITS = 4, 12
IN_WORD = (1 << WORD_SHIFT) - 1
IN_BITMAP = (1 << PLACE_BITS) - 1
MEMBER_BITS = WORD_SHIFT + PLACE_BITS
STORED_WORD_DTYPE = np.dtype([("place", "<u2"), ("bits", "<u2")])


class Bitmaps(NamedTuple):
    """The words of a batch of bitmaps, sorted by address: bitmap id, then word index."""

    addresses: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, bitmap_ids: np.ndarray, members: np.ndarray) -> "Bitmaps":
        """Build bitmaps from parallel arrays of bitmap ids and members."""
        words = np.uint16(1) << (members & IN_WORD).astype(np.uint16)
        return cls._merged(bitmap_ids << PLACE_BITS | members >> WORD_SHIFT, words)

    @classmethod
    def union(cls, batches: Iterable["Bitmaps"]) -> "Bitmaps":
        """Merge batches, ORing the bitmaps that share an id."""
        return cls._merged(*map(np.concatenate, zip(*batches)))

    @classmethod
    def unpacked(cls, values: pa.Array) -> "Bitmaps":
        """Deserialise the output of :meth:`packed`, using array positions as bitmap ids."""
        data, offsets = flatten_binary_array(values)
        bitmap_ids = np.repeat(
            np.arange(len(values)), np.diff(offsets) // STORED_WORD_DTYPE.itemsize
        )
        records = data.view(STORED_WORD_DTYPE)
        return cls(bitmap_ids << PLACE_BITS | records["place"], records["bits"].copy())

    @classmethod
    def _merged(cls, addresses: np.ndarray, words: np.ndarray) -> "Bitmaps":
        order = np.argsort(addresses, kind="stable")
        addresses = addresses[order]
        group_starts = np.flatnonzero(np.diff(addresses, prepend=-1))
        return cls(
            addresses[group_starts], np.bitwise_or.reduceat(words[order], group_starts)
        )

    def owners(self) -> np.ndarray:
        """Return the bitmap id of each word."""
        return self.addresses >> PLACE_BITS

    def renumbered(self, bitmap_ids: np.ndarray) -> "Bitmaps":
        """Assign a new bitmap id to each word, ORing the bitmaps that end up sharing an id."""
        return self._merged(
            bitmap_ids << PLACE_BITS | self.addresses & IN_BITMAP, self.words
        )

    def popcounts(self, n_bitmaps: int) -> np.ndarray:
        """Return the cardinality of each bitmap."""
        return np.bincount(
            self.owners(), np.bitwise_count(self.words), n_bitmaps
        ).astype(np.int64)

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of bitmap ids and members; the inverse of :meth:`of`."""
        bits = np.unpackbits(self.words.view(np.uint8), bitorder="little")
        set_bits = np.flatnonzero(bits.view(bool))
        addresses = self.addresses[set_bits >> WORD_SHIFT]
        return (
            addresses >> PLACE_BITS,
            (addresses & IN_BITMAP) << WORD_SHIFT | set_bits & IN_WORD,
        )

    def packed(self, n_bitmaps: int) -> pa.Array:
        """Serialise each bitmap to one binary value."""
        records = np.empty(len(self.words), STORED_WORD_DTYPE)
        records["place"], records["bits"] = self.addresses & IN_BITMAP, self.words
        offsets = np.searchsorted(
            self.addresses, np.arange(n_bitmaps + 1) << PLACE_BITS
        )
        return build_binary_array(records.view("<u4"), offsets)
